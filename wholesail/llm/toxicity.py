"""Toxicity scores by weak supervision.

1. From a bounded sample of labelled texts, terms (words and beginnings of
   words) that stand out in toxic texts are put into lexicons.
   Harmless words that begin like a toxic stem become its exceptions.
2. Each lexicon, and each of a few patterns, is a voter. All texts that may be
   learnt from are reduced to counts of vote combinations, from which a
   generative model estimates how often each voter is right and how strongly
   voters repeat each other.
3. The model gives each vote combination a probability of being toxic. A linear
   classifier over the terms learns these probabilities and scores all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wholesail.llm.tables import in_small_batches, stored
from wholesail.llm.words import NOT_LETTERS, Words, mix, text_slices

STEMS = (4, 5, 6, 7, 8)
# Whole words are in the first lexicon, beginnings of words in the others.
WORD_LISTS = 1
LEXICONS = WORD_LISTS + len(STEMS)
PATTERNS = ("shouting", "exclamations")
VOTERS = LEXICONS + len(PATTERNS)


@dataclass
class ToxicityModel:
    """Sorted term hashes, the lexicon and weight of each, the bias, and the
    sorted hashes of words that no stem applies to."""

    terms: np.ndarray
    lexicon: np.ndarray
    weights: np.ndarray
    bias: float
    exceptions: np.ndarray


def terms_of(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(word, term hash, lexicon)`` of whole words and of word beginnings."""
    hashes = words.hashes()
    yield np.arange(len(hashes)), hashes, np.zeros(len(hashes), np.int64)
    for k, length in enumerate(STEMS):
        longer = np.flatnonzero(words.ends - words.starts > length)
        yield longer, mix(words.hashes(length)[longer] + np.uint64(length)), np.full(len(longer), WORD_LISTS + k)


def _term_counts(texts: DataFrame) -> DataFrame:
    """In how many texts, and toxic texts, each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for at, words in text_slices(batch.column("text"), NOT_LETTERS):
                for word, hashes, lexicon in terms_of(words):
                    text = words.text_of[word]
                    order = np.lexsort((text, hashes))
                    text, hashes, lexicon = text[order], hashes[order], lexicon[order]
                    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(text)]
                    text, hashes, lexicon = text[new], hashes[new], lexicon[new]
                    at_term = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
                    if len(at_term):
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(hashes[at_term].astype(np.int64)),
                                pa.array(lexicon[at_term]),
                                pa.array(np.add.reduceat(toxic[at + text].astype(np.int64), at_term)),
                                pa.array(np.diff(np.append(at_term, len(hashes)))),
                            ],
                            names=["term", "lexicon", "toxic", "texts"],
                        )

    counted = texts.select("text", "toxic").mapInArrow(count, "term long, lexicon long, toxic long, texts long")
    return counted.groupBy("term", "lexicon").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))


def _stem_words(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """In how many texts, and clean texts, each word under a toxic stem occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for at, words in text_slices(batch.column("text"), NOT_LETTERS):
                whole, text_of = words.hashes(), words.text_of
                under = [word[_among(hashes, model.terms)] for word, hashes, x in terms_of(words) if x.min(initial=LEXICONS) >= WORD_LISTS]
                under = np.unique(np.concatenate(under))
                pairs = np.unique(np.stack([whole[under], text_of[under].astype(np.uint64)]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[0].astype(np.int64)), pa.array(toxic[at + pairs[1].astype(np.int64)])], names=["word", "toxic"]
                )

    return texts.select("text", "toxic").mapInArrow(count, "word long, toxic long").groupBy("word").agg(
        F.count("*").alias("texts"), F.count_if(F.col("toxic") == 0).alias("clean")
    )


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _hits(words: Words, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """``(text, term index)`` pairs, each once."""
    found = []
    if len(model.terms):
        text_of, whole = words.text_of, words.hashes()
        for word, hashes, lexicon in terms_of(words):
            hit = np.flatnonzero(_among(hashes, model.terms))
            hit = hit[(lexicon[hit] < WORD_LISTS) | ~_among(whole[word[hit]], model.exceptions)]
            found.append(text_of[word[hit]] * len(model.terms) + np.searchsorted(model.terms, hashes[hit]))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // max(1, len(model.terms)), pairs % max(1, len(model.terms))


def _votes(words: Words, text: np.ndarray, term: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """A bit per voter for each text."""
    votes = np.zeros(len(words.first) - 1, np.int64)
    np.bitwise_or.at(votes, text, np.int64(1) << model.lexicon[term])
    counts = [np.append(0, np.cumsum(x))[words.bounds] for x in (
        (words.data >= 65) & (words.data <= 90), (words.data | 32 >= 97) & (words.data | 32 <= 122), words.data == 33)]
    capitals, letters, marks = (np.diff(x) for x in counts)
    votes |= (capitals * 10 > letters * 3).astype(np.int64) << LEXICONS
    votes |= (marks * 20 > np.diff(words.first)).astype(np.int64) << (LEXICONS + 1)
    return votes


def label_model(patterns: np.ndarray, counts: np.ndarray, rates: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability of the toxic class for each vote pattern.

    Starts from the voters' rates in labelled texts (``rates[class, voter]``)
    and alternates between the patterns' posteriors and the rates, prior and
    correlations that these imply. A voter that repeats others within a class
    counts the less for it.
    """
    votes = (patterns[:, None] >> np.arange(VOTERS)) & 1
    weight = np.ones(VOTERS)
    posterior = np.zeros(len(patterns))
    for _ in range(rounds):
        likely = [
            (weight * (votes * np.log(rates[c]) + (1 - votes) * np.log(1 - rates[c]))).sum(1) for c in (0, 1)
        ]
        new = 1 / (1 + np.exp(np.clip(likely[0] - likely[1] + np.log((1 - prior) / prior), -500, 500)))
        if np.abs(new - posterior).max(initial=0) < 1e-6:
            break
        posterior = new
        repeats = np.zeros((VOTERS, VOTERS))
        for c, share in ((0, 1 - posterior), (1, posterior)):
            mass = counts * share
            rates[c] = (mass @ votes + 0.5) / (mass.sum() + 1)
            off = votes - rates[c]
            cov = (off * mass[:, None]).T @ off / (mass.sum() + 1)
            spread = np.sqrt(rates[c] * (1 - rates[c]))
            repeats += np.clip(cov / np.outer(spread, spread), 0, 1) / 2
        np.fill_diagonal(repeats, 0)
        weight = 1 / (1 + repeats.sum(1))
        prior = float(np.clip((counts @ posterior + 1) / (counts.sum() + 2), 1e-6, 0.5))
    return posterior


def _linear(rows: list[np.ndarray], target: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 rows with soft targets, by Newton steps."""
    row, term = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    times = lambda w: np.bincount(row, w[term], len(rows)) + w[size]
    back = lambda r: np.append(np.bincount(term, r[row], size), r.sum())
    w, ridge = np.zeros(size + 1), np.append(np.full(size, 0.1), 1e-3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(times(w), -30, 30)))
        curve = counts * np.maximum(p * (1 - p), 1e-6)
        step = _solve(lambda v: back(curve * times(v)) + ridge * v, back(counts * (target - p)) - ridge * w, back(curve) + ridge)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return w[:size], float(w[size])


def _solve(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """``x`` with ``product(x) = wanted`` by conjugate gradients, which never need
    the whole matrix."""
    x, left = np.zeros(len(wanted)), wanted.copy()
    scaled = left / diagonal
    way, size = scaled, left @ scaled
    for _ in range(2 * len(wanted)):
        if np.abs(left).max() < 1e-9:
            break
        ahead = product(way)
        far = size / (way @ ahead)
        x, left = x + far * way, left - far * ahead
        scaled = left / diagonal
        size, before = left @ scaled, size
        way = scaled + size / before * way
    return x


def fit_toxicity(texts: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """Learn from ``texts`` (id, text) and ``labels`` (id, toxic 0 or 1).

    The lexicons and the classifier use at most ``max_labelled`` labelled
    texts, those with the smallest hash of their id; the label model counts
    the votes on all ``texts``. No other limit applies. Labels other than 0 and 1 are ignored.
    Without labels of both classes every text gets the same score.
    """
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("id").isNotNull()).groupBy("id").agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    chosen = stored(chosen, "toxicity-sample")  # bounded by max_labelled, so it may be broadcast
    texts, none = in_small_batches(texts), np.zeros(0, np.uint64)
    n, n_toxic = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = min((n_toxic + 0.5) / (n + 1), 0.45)
    empty = ToxicityModel(none, np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))), none)
    if not 0 < n_toxic < n:
        return empty
    k, m, base = F.col("toxic"), F.col("texts"), F.lit(n_toxic / n)
    rate = k / m
    # How much likelier the counts are at the term's own rate; far more than
    # the best of a million unrelated terms would reach by chance.
    gain = k * F.log(rate / base) + F.when(k < m, (m - k) * F.log((1 - rate) / (1 - base))).otherwise(0)
    best = (
        _term_counts(texts.join(F.broadcast(chosen), "id"))
        .filter((k > 0) & (rate > F.greatest(base, F.lit(0.5))) & (gain > 14))
        .select("term", "lexicon").collect()  # only terms of several toxic texts among the labelled ones
    )
    best = sorted({r.term % (1 << 64): r.lexicon for r in best}.items())
    if not best:
        return empty
    model = ToxicityModel(np.array([t for t, _ in best], np.uint64), np.array([x for _, x in best]), np.zeros(len(best)), 0.0, none)
    harmless = (
        _stem_words(texts.join(F.broadcast(chosen), "id"), model)
        .filter((F.col("clean") >= 2) & (F.col("clean") * 5 >= F.col("texts")))
        .select("word").collect()
    )
    model.exceptions = np.array(sorted(r.word % (1 << 64) for r in harmless), np.uint64)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").fill_null(-1).to_numpy(zero_copy_only=False)
            for at, words in text_slices(batch.column("text"), NOT_LETTERS):
                text, term = _hits(words, model)
                votes = _votes(words, text, term, model)
                bounds = np.searchsorted(text, np.arange(len(votes) + 1))
                label = toxic[at : at + len(votes)]
                terms = [term[a:b].astype(np.int32).tobytes() if y >= 0 else b"" for a, b, y in zip(bounds, bounds[1:], label)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(votes), pa.array(label, pa.int64()), pa.array(terms, pa.binary())], names=["votes", "toxic", "terms"]
                )

    voted = (
        texts.join(F.broadcast(chosen), "id", "left").select("text", "toxic")
        .mapInArrow(vote, "votes long, toxic long, terms binary").groupBy("votes", "toxic", "terms").count()
    )
    voted = stored(voted, "toxicity-votes")
    patterns = voted.groupBy("votes").agg(F.sum("count").alias("n")).orderBy("votes").collect()
    rows = voted.filter("toxic >= 0").orderBy("votes", "toxic", "terms").collect()
    votes = np.array([r.votes for r in rows])
    toxic, counts = np.array([r.toxic for r in rows]), np.array([float(r["count"]) for r in rows])
    bits = (votes[:, None] >> np.arange(VOTERS)) & 1
    rates = np.array([((counts * (toxic == c)) @ bits + 0.5) / ((counts * (toxic == c)).sum() + 1) for c in (0, 1)])
    keys = np.array([r.votes for r in patterns])
    posterior = label_model(keys, np.array([float(r.n) for r in patterns]), rates, share)
    terms = [np.frombuffer(r.terms, np.int32) for r in rows]
    model.weights, model.bias = _linear(terms, posterior[np.searchsorted(keys, votes)], counts, len(best))
    return model


def toxicity_scores(df: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``df`` with a score from 0 to 1 for each text. Null and empty texts
    get the score of a text without any term. A column that has the score's
    name is replaced."""
    own = [f for f in df.schema.fields if f.name != score_column]
    keep = [f.name for f in own]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in text_slices(batch.column(text_column), NOT_LETTERS):
                text, term = _hits(words, model)
                n = len(words.first) - 1
                total = model.bias + np.bincount(text, model.weights[term], minlength=n)
                rows = batch.slice(at, n).select(keep)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-total)))], names=[*keep, score_column])

    return in_small_batches(df.select(keep)).mapInArrow(score, T.StructType([*own, T.StructField(score_column, T.DoubleType())]))
