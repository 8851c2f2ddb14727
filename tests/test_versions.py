"""Comparing table versions, rechecking keys after a refresh, and reading only
files that deleted keys can be in."""

import os
from collections import Counter

import pytest

from tests.conftest import data_root
from wholesail import jobs, schema
from wholesail.catalog import fresh_folder, read_warehouse
from wholesail.sources import layouts


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_curve_lets_every_column_skip_files(spark, odd):
    lines = read_warehouse(spark, odd)["lineitem"]
    stored = layouts.write_along_curve(lines, fresh_folder(spark, "curve-test"), jobs.LINE_FILTERS, 64)
    assert Counter(map(str, stored.collect())) == Counter(map(str, lines.collect()))
    shares = {r.column_name: r.share_read for r in layouts.skipping_report(stored, jobs.LINE_FILTERS).collect()}
    # A filter on any one of the columns skips most files.
    assert shares.keys() == set(jobs.LINE_FILTERS) and max(shares.values()) < 0.5
