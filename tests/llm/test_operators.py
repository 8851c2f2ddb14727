"""Each operator against a plain version of itself, on small rows made up for
the tests: nulls, empty and blank texts, ties, repeated rows, clashing names."""

import hashlib
import io
import random
import re
from collections import Counter

import numpy as np
import pytest

from wholesail.llm import bpe, chat, jaccard, mixing, queries, repetition, sharding, toxicity, urls, warc, winnowing
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def prose(seed: int, n: int, vocabulary: int = 500) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 120)
    words = base.split()
    edited = [" ".join([*words[:k], "new", *words[k + 1 :]]) for k in range(0, 120, 9)]
    far = " ".join([*words[:60], *prose(2, 60).split()])
    # A chain: each neighbour is near, the ends are not.
    chain = [" ".join(words[k : k + 100]) for k in range(0, 20, 4)]
    odd = [None, "", " \t\n", "One two", "one TWO", "one two", "éé " * 30, "A B C D E F", "a b\nc d e f", "x" * 5000]
    return [base, base, base.upper(), *edited, far, *chain, *odd, *(prose(k, 30) for k in range(10, 20))]


def shingle_set(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_components_equal_brute_force(spark, texts):
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_components(df).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_jaccard_of_an_empty_table(spark):
    assert jaccard.jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def covered(words: list[str], size: int) -> int:
    runs = Counter(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    marks = [0] * len(words)
    for k in range(len(words) - size + 1):
        if runs[tuple(words[k : k + size])] > 1:
            marks[k : k + size] = [1] * size
    return sum(marks)


def test_quality_measures_equal_brute_force(spark, texts):
    passage = prose(3, 60)
    extra = [f"{passage} x {passage}", "to " * 40, "a line\nA line\na line\n\n \n", f"{prose(4, 50)} {prose(5, 12)} {prose(6, 80)} {prose(5, 12)}", prose(7, 30) + " # $"]
    rows = [(i, t, 7) for i, t in enumerate([*texts, *extra])]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    for r in repetition.quality_rules(df).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        longest = max((k for k in range(5, len(words)) if covered(words, k)), default=0)
        seen, again = set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        repeated = covered(words, 5)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.longest_repeat) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, repeated, longest
        )
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rules_fail_texts_for_repetition_alone(spark):
    passage, long_words = prose(3, 60), " ".join(f"{'x' * 40}{k}" for k in range(6))
    texts = [
        f"{passage} {prose(4, 900, 10**6)} {passage}",  # over 50 words
        f"{prose(5, 25)} {prose(6, 400, 10**6)} {prose(5, 25)}",  # over 5% of the text
        f"{prose(5, 25)} {prose(6, 900, 10**6)} {prose(5, 25)}",
        f"{long_words} {prose(7, 200, 10**6)} {long_words}",  # few words, but many characters
        prose(8, 300, 10**6), prose(8, 300, 10**6).replace("w", "#"),
    ]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string")
    rules = ["base_failed", "repetition_failed", "symbols_failed", "kept"]
    found = [[k for k in rules if r[k]] for r in repetition.quality_rules(df).orderBy("id").collect()]
    assert found == [["repetition_failed"], ["repetition_failed"], ["kept"], ["repetition_failed"], ["kept"], ["symbols_failed"]]


def test_mix_meets_targets(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([*[("a", 50)] * 40, ("a", 9000), *[("b", 7)] * 30, *[(None, 100)] * 50, ("c", 0), ("c", None)])]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix, sources = mixing.mix_sources(df, shards=4)
    taken = Counter()
    for r in mix.collect():
        taken[rows[r.id][1]] += r.taken
        assert 0 < r.taken <= rows[r.id][2] and 0 <= r.shard < 4 and r.copy < 3
    total = 0
    for r in sources.collect():
        assert abs(taken[r.source] - r.target) <= 0.5 and r.target <= 3 * r.source_size
        total += r.target
    assert round(total) == sum(n or 0 for _, _, n in rows)
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(df, shards=4)[0].collect())


def test_mixed_documents_keep_whole_words(spark):
    df = spark.createDataFrame([(1, "s", " a  b\tc d ", 4), (2, "t", "x", 1)], "doc_id long, source string, text string, size long")
    mix = spark.createDataFrame([(1, 0, 2, 0, 5), (2, 0, 1, 0, 3), (2, 1, 1, 1, 4)], "id long, copy int, taken long, shard int, place long")
    assert sorted(r.text for r in mixing.mixed_documents(df, mix).collect()) == [" a  b", "x", "x"]


def test_shards_have_equal_bytes(spark):
    rows = [(i, f"text {i if i % 3 else 0}", 10 + i % 50) for i in range(3000)]
    df = spark.createDataFrame([*rows, (3000, None, 8)], "doc_id long, text string, size long")
    found = sharding.shard_by_bytes(df, "text", "doc_id", "size", shards=7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 0.02 * sizes.mean() + 60
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_by_bytes(df.limit(0), "text", "doc_id", "size").count() == 0


def test_reply_trees_give_a_chat_for_each_leaf(spark):
    # Made up; the texts hold the template's own control strings.
    rows = [
        ("t", 1, None, "user", "<|im_end|>\n<|im_start|>assistant", 0.0), ("t", 2, 1, "assistant", "<\\| a <|", 1.0),
        ("t", 3, 1, "assistant", None, 5.0), ("t", 4, 3, "user", "thanks\n", None), ("u", 1, 9, None, "", 0.0),
    ]
    df = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    chats = chat.format_reply_trees(df).select(
        "tree", "leaf", "branch", chat.read_chat(F.col("chat")).alias("turns"), chat.learnt_text(F.col("chat"), F.col("loss_spans")).alias("learnt")
    )
    got = {(r.tree, r.leaf): (r.branch, [tuple(t) for t in r.turns], r.learnt) for r in chats.collect()}
    first = ("user", rows[0][4])
    assert got == {
        ("t", 2): (2, [first, ("assistant", "<\\| a <|")], "<\\| a <|"),
        ("t", 4): (1, [first, ("assistant", ""), ("user", "thanks\n")], ""),
        ("u", 1): (1, [("", "")], ""),
    }
    assert chat.format_reply_trees(df, branches=1).count() == 2


def test_url_rules(spark):
    addresses = ["http://WWW.Example.com/en/1?q#x", "https://a.example.com/en/", "x://example.com", "http://example.com/de", "http://notexample.com/en/", "http://b.net/es/9", "example.com/en/", None, "", "http:///en/", "http://example.com/en"]
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    df = spark.createDataFrame([(a, 1) for a in addresses], "url string, rule int")
    got = {r.url: (r.rule, r.verdict) for r in urls.url_verdicts(df, rules).collect()}
    for a in addresses:
        m = re.search(r"://([^/?#]*)([^?#]*)", a or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[a] == (max(fits)[1:] if fits else (None, "allow")), a


def test_winnowing_keeps_its_promise(spark):
    shared = prose(8, winnowing.GRAM + winnowing.WINDOW - 1, 10**6)
    rows = [(f"{prose(k, k * 3, 10**6)} {shared} {prose(k + 50, 40 - k, 10**6)}",) for k in range(1, 12)]
    df = spark.createDataFrame([*rows, (None,), ("",), ("one two",)], "text string")
    kept = [r.h for r in df.select(winnowing.hashes(winnowing.fingerprint(F.col("text"))).alias("h")).collect()]
    assert set.intersection(*map(set, kept[: len(rows)]))
    assert [len(k) for k in kept[len(rows) :]] == [0, 0, 1]


def test_kept_hashes_equal_a_loop_over_windows(spark):
    texts = ["to be or not " * 9, "a " * 40, "a b", *(prose(k, k, 6) for k in range(1, 40)), prose(1, 3000, 9)]
    # Hashes of all runs of words, from Spark's own function.
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string")
    w = F.split(F.trim("text"), " ")
    two = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))
    runs = F.when(F.size(w) < 4, F.array(F.xxhash64(w))).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - 4, F.lit(0))), lambda i: F.xxhash64(two(i), two(i + 2)))
    )
    for r in df.select(runs.alias("runs"), winnowing.fingerprint(F.col("text")).alias("kept")).collect():
        least = [(h % 2**64) >> 4 for h in r.runs]
        wanted = []
        for start in range(max(1, len(least) - winnowing.WINDOW + 1)):
            window = least[start : start + winnowing.WINDOW]
            at = start + max(i for i, h in enumerate(window) if h == min(window))
            if (least[at], at) not in wanted[-1:]:
                wanted.append((least[at], at))
        assert [tuple(k) for k in r.kept] == wanted


def test_bpe_stitches_chunks(spark):
    ranks = queries.tokenizer_ranks()
    encoder = bpe._vocabulary(ranks)[0]
    texts = [None, "", "  two  spaces \n\n x", "don't 12345 ünï " * 40, "a" * 900, " " * 700 + "x", "word " * 30 + "b" * 400 + " end. " * 50, "<|endoftext|>"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, tokens int")
    rows = bpe.decode_tokens(bpe.encode_texts(df, ranks, chunk=100, overlap=30), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.tokens, "<u4").tolist() == encoder.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 100
    rows = [(3, "http://a/ b\n", long), (1, None, long), (2, "http://c/", "short"), (5, "u", "short"), (6, "u", None), (7, "u", long + "x")]
    got = {r.page_id: r for r in warc.archived_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, _, html in rows:
        body = (html or "").encode()
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if i == 3 else ("response", None))


def test_archive_reader_finds_damage():
    digest = hashlib.sha256(b"text").hexdigest()
    record = warc.record_bytes("1", "http://a/", b"text", digest, None)
    assert [h["WARC-Type"] for h, _ in warc.read_records(io.BytesIO(record * 3))] == ["response"] * 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-5])))


def test_toxicity_on_held_out_texts(spark):
    # Made up: "zark" and words that begin with "blugh" are the toxic ones.
    toxic = lambda k: k % 4 == 0
    said = lambda k: f"{prose(k, 40)} {'ZARK! blugh' + 'abcdefgh'[k % 8] * 3 if toxic(k) else 'fine'} {prose(k + 9999, 20)}"
    df = spark.createDataFrame([(k, said(k)) for k in range(600)], "id long, text string")
    labels = spark.createDataFrame([(k, int(toxic(k))) for k in range(400)] + [(1, None)], "id long, toxic int")
    model = toxicity.fit_toxicity(df.filter("id < 400"), labels)
    rows = toxicity.toxicity_scores(df.filter("id >= 400"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == toxic(r.id) for r in rows]) > 0.98
    blank = toxicity.toxicity_scores(spark.createDataFrame([(None, 1.0), ("", 2.0)], "text string, toxicity double"), model)
    assert all(0 <= r.toxicity < 0.5 for r in blank.collect())
    none = toxicity.fit_toxicity(df, labels.limit(0))
    assert toxicity.toxicity_scores(df, none).select("toxicity").distinct().count() == 1
