"""The stages of the corpus pipeline on small tables made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row_no string, size string, rest string"


def documents(spark, rows):
    full = [(i, text, "en", source, len(text or ""), "a", "b", "c") for i, text, source in rows]
    return spark.createDataFrame(full, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Labels for a few texts, one of them without a document."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = spark.createDataFrame([(k, k % 2) for k in range(8)] + [(None, 1), (99, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_one_document_of_each_group_stays(spark):
    same, other = prose(1, 80), prose(2, 80)
    near = same + " end"
    rows = [(5, same, "a"), (3, near, "a"), (9, other, "b"), (4, None, "a"), (6, "", None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 9]


def test_repeated_and_null_ids_are_documents_of_their_own(spark):
    same, other, third = (prose(k, 80) for k in range(3))
    rows = [(5, same, "a"), (5, same, "a"), (5, other, "a"), (None, third, "b"), (None, same, "b")]
    docs = documents(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(5, same), (5, other), (None, third)])


def test_mix_takes_repeated_rows_one_by_one(spark):
    text = prose(4, 50)
    docs = documents(spark, [(1, text, "a")] * 4 + [(2, None, "a"), (3, " ", None)])
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in mixed] == [(1, text, len(text))] * 4


@pytest.mark.parametrize("rows", [[], [(k % 6 or None, [None, "", " \n", prose(k, 40), "w " * 60_000][k % 5], ["a", None][k % 2]) for k in range(20)]])
def test_every_stage_takes_empty_and_odd_tables(spark, folder, rows):
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert found.count() <= 3 * len(rows)
    tokens = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert len(tokens) == len(rows) and all(r.exact for r in tokens)
