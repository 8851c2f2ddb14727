"""Quality rules on repetition inside a text, from a suffix array over words.

Suffixes are sorted by doubling the compared length; only those that still
tie are sorted again, so ordinary prose is settled after a few words. The
common prefix of neighbours in that order gives, for every position, the
longest run of words from there that occurs elsewhere in the text. The union
of these runs is what repetition covers; the longest run is the longest
repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wholesail.llm.tables import in_small_batches
from wholesail.llm.words import Words, mix, text_slices

SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "longest_repeat"]
VERDICTS = ["base_failed", "repetition_failed", "symbols_failed", "kept"]


def quality_rules(
    df: DataFrame,
    text_column: str = "text",
    min_words: int = 10,
    window: int = 5,
    max_repeat_percent: int = 20,
    max_passage: int = 50,
    long_passage: int = 20,
    max_passage_percent: int = 5,
    max_symbol_percent: int = 10,
) -> DataFrame:
    """``df`` with the measures of each text, and which rules it fails.

    * ``base_failed``: fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` of them in passages of at least ``window`` words
      that occur again.
    * ``repetition_failed``: more than that percentage of the characters in such
      passages, or a longest repeated passage that has over ``max_passage`` words,
      or at least ``long_passage`` words and over ``max_passage_percent`` of the text.
    * ``symbols_failed``: over ``max_symbol_percent`` symbols ``#*$%&|<>`` per
      hundred words.

    ``kept`` texts fail none of them. A null text counts as one without words.
    Columns of ``df`` that have the name of a result column are replaced.
    """
    names = [*MEASURES]
    own = [f for f in df.schema.fields if f.name not in {*names, *VERDICTS}]
    schema = T.StructType([*own, *(T.StructField(n, T.LongType()) for n in names)])
    keep = [f.name for f in own]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in text_slices(batch.column(text_column), fold=False):
                rows = batch.slice(at, len(words.first) - 1).select(keep)
                found = measures(words, window)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(found[n], pa.int64()) for n in names)], names=[*keep, *names]
                )

    n, longest = F.col("n_words"), F.col("longest_repeat")
    too_long = (longest > max_passage) | ((longest >= long_passage) & (longest * 100 > n * max_passage_percent))
    return (
        in_small_batches(df.select(keep))
        .mapInArrow(measure, schema)
        .withColumns({
            "base_failed": (n < min_words) | (F.col("n_repeat_words") * 100 > n * max_repeat_percent),
            "repetition_failed": (F.col("repeat_chars") * 100 > F.col("word_chars") * max_repeat_percent) | too_long,
            "symbols_failed": F.col("n_symbols") * 100 > n * max_symbol_percent,
        })
        .withColumn("kept", ~F.col("base_failed") & ~F.col("repetition_failed") & ~F.col("symbols_failed"))
    )


def measures(words: Words, window: int) -> dict[str, np.ndarray]:
    n_texts = len(words.first) - 1
    per_text = lambda x: np.add.reduceat(np.append(x, 0), words.first[:-1])[:n_texts] * (np.diff(words.first) > 0)
    # Continuation bytes of UTF-8 don't begin a character.
    begins = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    symbols = np.append(0, np.cumsum(SYMBOLS[words.data]))
    repeats = repeated_runs(words, window)
    longest = np.zeros(n_texts, np.int64)
    np.maximum.at(longest, words.text_of, repeats)
    covered, chars = _covered(repeats), begins[words.ends] - begins[words.starts]
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(chars),
        "n_symbols": np.diff(symbols[words.bounds]),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": per_text(covered),
        "repeat_chars": per_text(chars * covered),
        "longest_repeat": longest,
    }


def _covered(runs: np.ndarray) -> np.ndarray:
    """1 for each word that lies in a run; run ``i`` starts at word ``i``."""
    edge = np.zeros(len(runs) + 1, np.int64)
    at = np.flatnonzero(runs)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + runs[at], -1)
    return (np.cumsum(edge[:-1]) > 0).astype(np.int64)


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text, by text."""
    data, n_texts = words.data, len(words.first) - 1
    ends = np.union1d(np.flatnonzero(data == 10), words.bounds[1:])
    starts = np.append(0, ends)[:-1]
    starts = starts + ((starts < len(data)) & (np.append(data, 0)[starts] == 10) & ~np.isin(starts, words.bounds[:-1]))
    starts = np.minimum(starts, ends)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(words.bounds, starts, "right") - 1
    key = mix(words.span_hashes(starts, ends) + mix(text.astype(np.uint64)))
    _, first = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[first] = False
    return np.bincount(text[again], minlength=n_texts)


def repeated_runs(words: Words, least: int) -> np.ndarray:
    """For each word, the length of the longest run of words from there that
    also starts elsewhere in the same text; 0 if under ``least``."""
    n = len(words.starts)
    runs = np.zeros(n, np.int64)
    if n < 2:
        return runs
    text = words.text_of
    own = words.hashes() + mix(text.astype(np.uint64) + np.uint64(1 << 40))
    last = np.repeat(words.first[1:], np.diff(words.first))
    rank = np.zeros(n + 1, np.int64)
    open_ = np.arange(n)
    key = own
    length = 1
    # Ranks start at 1 and leave room for all members of a tie; 0 is "past
    # the end of the text".
    base = np.ones(n, np.int64)
    while len(open_):
        order = np.argsort(base * (n + 1) + key if length > 1 else key)
        b, k = base[order], key[order]
        new = np.ones(len(order), bool)
        new[1:] = (b[1:] != b[:-1]) | (k[1:] != k[:-1])
        at = np.flatnonzero(new)
        place = np.arange(len(order))
        tie_start = np.maximum.accumulate(np.where(np.append(True, b[1:] != b[:-1]), place, 0))
        group_start = np.repeat(at, np.diff(np.append(at, len(order))))
        value = b + group_start - tie_start
        rank[open_[order]] = value
        tied = np.repeat(np.diff(np.append(at, len(order))) > 1, np.diff(np.append(at, len(order))))
        open_ = open_[order][tied]
        base = rank[open_]
        beyond = open_ + length
        key = np.where(beyond < last[open_], rank[np.minimum(beyond, n)], 0)
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n] - 1] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    common = _common_prefix(own, last, a, b, least)
    np.maximum.at(runs, a, common)
    np.maximum.at(runs, b, common)
    return runs


def _common_prefix(own: np.ndarray, last: np.ndarray, a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Words that runs from ``a`` and ``b`` have in common, 0 if under
    ``least``; by hashes of ever shorter blocks."""
    common = np.zeros(len(a), np.int64)
    near = np.flatnonzero(own[a] == own[b])
    a, b = a[near], b[near]
    room = last[np.maximum(a, b)] - np.maximum(a, b)
    near, a, b, room = (x[room >= least] for x in (near, a, b, room))
    blocks = [own]
    while (2 << len(blocks)) <= room.max(initial=0) * 2:
        half = 1 << (len(blocks) - 1)
        x = blocks[-1]
        if len(x) <= half:
            break
        blocks.append(mix(x[:-half] * np.uint64(0x9E3779B97F4A7C15) + x[half:]))
    got = np.zeros(len(a), np.int64)
    for level in range(len(blocks) - 1, -1, -1):
        x, size = blocks[level], 1 << level
        fits = got + size <= room
        i, j = a[fits] + got[fits], b[fits] + got[fits]
        equal = x[i] == x[j]
        got[np.flatnonzero(fits)[equal]] += size
    common[near] = np.where(got >= least, got, 0)
    return common
