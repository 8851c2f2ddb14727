"""Spelling variants on rows worked out by hand, and the trie against all pairs."""

import random
from itertools import combinations

from wholesail.llm import spelling
from wholesail.llm.spelling import near_words, one_edit, spelling_variants


def test_forms_and_roots(spark):
    texts = ["Harbour " * 200, "harbor? harbor! " * 10 + "harbors harbors", None, "", "harbours-HARBOURS"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(df, min_length=6).collect()}
    assert found == {
        "harbour": (None, "harbour", 200, 2, None),
        "harbor": ("harbour", "harbour", 20, 2, 200),
        "harbors": ("harbor", "harbour", 2, 2, 20),
        "harbours": ("harbour", "harbour", 2, 2, 200),
    }
    assert spelling_variants(df.limit(0)).count() == 0


def test_all_near_pairs_are_found(spark, monkeypatch):
    """Words of few letters, so that many have equal counts; some are long."""
    monkeypatch.setattr(spelling, "NODE_WORDS", 20)
    monkeypatch.setattr(spelling, "SHARE_WORDS", 100)
    rng = random.Random(4)
    words = {"".join(rng.choices("abvé", k=rng.randint(1, 6))) for _ in range(500)}
    words |= {"a" * n for n in (255, 256, 257, 300)} | {"a" * 255 + "b", "𝄞a"}
    df = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    found = [(r.word, r.near) for r in near_words(df).collect()]
    expected = {p for a, b in combinations(words, 2) if one_edit(a, b) for p in ((a, b), (b, a))}
    assert len(found) == len(expected) and set(found) == expected


def test_one_edit():
    assert all(one_edit(*p) for p in (("abc", "abd"), ("abc", "ac"), ("", "a"), ("ab", "aab")))
    assert not any(one_edit(*p) for p in (("abc", "abc"), ("abc", "acb"), ("abc", "a"), ("abcd", "bcde")))
