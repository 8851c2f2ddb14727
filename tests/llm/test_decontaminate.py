"""Benchmark passages in texts, against a search for every window."""

import os
import re

import pytest

from wholesail.llm import decontaminate
from wholesail.llm.decontaminate import benchmark_hits, without_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


def expected(texts, items, window=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - window, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (run := tuple(w[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[run]
        out.append((len(w), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("block", [decontaminate.BLOCK_WORDS, 300])
def test_documents(spark, monkeypatch, block):
    """Also with items cut to pieces and spread over several automata."""
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = benchmark_hits(docs, items).select("text", "n_words", "n_hit", "items", "spans").collect()
    got = [(r.n_words, r.n_hit, r["items"]) for r in found]
    assert got == expected([r.text for r in found], [(r.item_id, r.text) for r in items.collect()])
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in found)
    assert any(r.n_hit for r in found)


def test_short_items_overlaps_and_odd_rows(spark):
    # Texts made up for the test; single letters stand for words.
    items = [(1, "a b c"), (2, "A, b. C!"), (3, "c d e f"), (4, "x"), (5, ""), (6, None), (7, "e f c d"), (None, "g g")]
    texts = ["a b c d e f", "a b", "b c a b c", "x x", "x", "", None, "c d e", "g g g", "f c d e f c d", "a b c " * 3000]
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in (3, 4):
        found = benchmark_hits(docs, benchmark, window=window).collect()
        want = expected([r.text for r in found], [("" if i is None else i, t) for i, t in items], window)
        assert [(r.n_words, r.n_hit, r["items"]) for r in found] == want
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in benchmark_hits(docs, benchmark.limit(0)).collect()} == {0}


def test_cut_spans(spark):
    docs = spark.createDataFrame([(1, "Keep é this. A b, C d! And that"), (2, "a b c d e"), (3, None)], "id int, text string")
    hits = benchmark_hits(docs, spark.createDataFrame([(1, "a b c d")], "item_id int, text string"), window=4)
    clean = {r.id: r.text for r in without_hits(hits, min_words=4).collect()}
    assert clean == {1: "Keep é this. ! And that", 3: None}
