"""Passages of benchmark items in training texts, found with a generalised
suffix automaton.

The automaton holds every run of words of the items. Reading a text word by
word, it knows the longest run ending here that some item has; where that
reaches a window of an item, the words of the window are hit. Only stretches
whose every group of three words occurs in some item are read this way, as no
others can hold a window; a table of bits tells them apart beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wholesail.llm.tables import in_small_batches, stored
from wholesail.llm.words import NOT_LETTERS, mix, text_slices

# Words of items in one automaton, about, which bounds what a worker holds. Each
# automaton reads all texts once. A longer item is cut into overlapping pieces.
BLOCK_WORDS = 100_000

_FILTER_BITS = 22
_MEASURES = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def benchmark_hits(
    df: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10,
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """``df`` with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    Words are runs of letters and digits, any non-ASCII character being a
    letter, with A-Z lower-cased. A window is ``window`` consecutive words of an
    item, or all words of a shorter item. ``n_hit`` counts the words of a text
    that lie in a window; ``spans`` are the stretches they form, as word numbers
    from 0, the end excluded; ``items`` are the ids, as text and in its order,
    of the items with a window there. Null and empty texts have no words; items
    without words match nothing; equal items all count. Columns of ``df`` with
    one of these names are replaced.
    """
    measures = T.StructType.fromDDL(_MEASURES)
    own = [f for f in df.schema.fields if f.name not in measures.names]
    found = in_small_batches(df).select(*(F.col(f"`{f.name}`") for f in own))
    none = [F.lit(0).cast("long"), F.lit(0).cast("long"), F.array().cast("array<string>"), F.array().cast(measures["spans"].dataType)]
    pieces = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    pieces = stored(pieces.mapInArrow(_item_words(window), "item string, words binary"), "benchmark-words")
    total = pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = total // (8 * BLOCK_WORDS) + 1
    found = found.select("*", *(c.alias(n) for c, n in zip(none, measures.names)))
    schema = T.StructType([*own, *measures.fields])
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    for k in range(blocks):
        # One block is about a megabyte, whatever the size of the benchmark.
        rows = pieces.filter(block == k).collect()
        items = df.sparkSession.sparkContext.broadcast(tuple((r.item or "", bytes(r.words)) for r in rows))
        found = found.mapInArrow(_read_texts(items, text_column, window, measures), schema)
    return found


def without_hits(hits: DataFrame, text_column: str = "text", min_words: int = 10, max_percent: int = 50) -> DataFrame:
    """Texts of :func:`benchmark_hits` cleared of the benchmark: those with more
    than ``max_percent`` of their words hit are left out, from the others spans
    of at least ``min_words`` words are cut. The measures are dropped."""
    names = T.StructType.fromDDL(_MEASURES).names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column).to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                spans = [s for s in spans if s["end"] - s["start"] >= min_words]
                if spans:
                    _, words = next(text_slices(pa.array([texts[i]]), NOT_LETTERS))
                    raw, at, kept = texts[i].encode(), 0, []
                    for s in spans:
                        kept.append(raw[at : words.starts[s["start"]]])
                        at = words.ends[s["end"] - 1]
                    texts[i] = b"".join([*kept, raw[at:]]).decode()
            place = batch.schema.get_field_index(text_column)
            yield batch.set_column(place, text_column, pa.array(texts, pa.string())).drop_columns(names)

    clean = hits.filter(F.col("n_hit") * 100 <= F.col("n_words") * max_percent)
    return clean.mapInArrow(cut, T.StructType([f for f in hits.schema.fields if f.name not in names]))


def _item_words(window: int):
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("item").to_pylist()
            for at, words in text_slices(batch.column("text"), NOT_LETTERS):
                hashes = words.hashes()
                rows = [
                    (items[at + i], hashes[start : min(start + BLOCK_WORDS + window - 1, last)].tobytes())
                    for i, (first, last) in enumerate(zip(words.first[:-1], words.first[1:]))
                    for start in range(first, max(last - window + 1, first + (last > first)), BLOCK_WORDS)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
                    names=["item", "words"],
                )

    return hash_words


class Automaton:
    """A suffix automaton of several word sequences.

    State ``s`` stands for runs of words that end at the same places; the
    longest has ``length[s]`` words, and ``link[s]`` holds the longest ones that
    end at more places. ``marks[s]`` has the windows among the runs of ``s``:
    their length and the items they are from. ``marked[s]`` is ``s`` itself or
    the next state on its links that has marks, 0 if none has."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.marks: dict[int, dict[int, set[str]]] = {}
        sequences = [(item, np.frombuffer(words, np.uint64)) for item, words in items]
        for _, words in sequences:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        for item, words in sequences:
            size = min(window, len(words))
            for matched, state in self.read(words.tolist()):
                if matched >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.marks.setdefault(state, {}).setdefault(size, set()).add(item)
        self.marked = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.marks else self.marked[self.link[state]]
        # Bits for all groups of words that a window consists of.
        self.least = min((min(window, len(w)) for _, w in sequences), default=window)
        self.group = min(3, self.least)
        self.bits = np.zeros(1 << _FILTER_BITS, bool)
        for _, words in sequences:
            self.bits[_groups(words, self.group)] = True

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the run that ends with ``word``, after ``last``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            other = self.next[state][word]
            direct = self.length[other] == self.length[state] + 1
            self.link[new] = other if direct else self._split(state, word, other)
        return new

    def _split(self, state: int, word: int, other: int) -> int:
        """Part the runs of ``other`` that continue ``state`` from longer ones."""
        part = self._add(self.length[state] + 1, dict(self.next[other]), self.link[other])
        self.link[other] = part
        while state >= 0 and self.next[state].get(word) == other:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def read(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the length of the longest run that ends there and
        is in some sequence, and its state."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            following = self.next[state].get(word)
            state, matched = (0, 0) if following is None else (following, matched + 1)
            yield matched, state

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """``(end, length, items)`` of each window that occurs in ``words``."""
        for end, (matched, state) in enumerate(self.read(words), 1):
            state = self.marked[state]
            while state:
                for size, items in self.marks[state].items():
                    if size <= matched:
                        yield end, size, items
                state = self.marked[self.link[state]]

    def stretches(self, words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words of one text that may hold a window."""
        last = len(words) - self.group + 1
        likely = np.zeros(max(last, 0) + 2, bool)
        if last > 0:
            likely[1:-1] = self.bits[_groups(words, self.group)] & (text_of[:last] == text_of[self.group - 1 :])
        edges = np.flatnonzero(likely[1:] != likely[:-1]).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] > self.least - self.group].tolist():
            # Groups of neighbouring texts may touch.
            cuts = np.flatnonzero(np.diff(text_of[start : end + self.group - 1])) + start + 1
            bounds = [start, *cuts.tolist(), end + self.group - 1]
            yield from zip(bounds[:-1], bounds[1:])


def _groups(words: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)]
    return mix(total) >> np.uint64(64 - _FILTER_BITS)


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, bytes], ...], window: int) -> Automaton:
    return Automaton(items, window)


def _read_texts(items, text_column: str, window: int, measures: T.StructType):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items.value, window)
        for batch in batches:
            for at, words in text_slices(batch.column(text_column), NOT_LETTERS):
                rows = batch.slice(at, len(words.first) - 1)
                found = _measure(automaton, words, rows)
                for name, values in found.items():
                    place = rows.schema.get_field_index(name)
                    rows = rows.set_column(place, rows.schema.field(place), values.cast(rows.schema.field(place).type))
                yield rows

    return read


def _measure(automaton: Automaton, words, rows: pa.RecordBatch) -> dict[str, pa.Array]:
    """The measures of some texts, with what earlier automata found in them."""
    hashes, text_of = words.hashes(), words.text_of
    edge = np.zeros(len(hashes) + 1, np.int64)
    hit_items = [set(x) for x in rows.column("items").to_pylist()]
    for first, spans in zip(words.first.tolist(), rows.column("spans").to_pylist()):
        for s in spans:
            edge[first + s["start"]] += 1
            edge[first + s["end"]] -= 1
    for start, end in automaton.stretches(hashes, text_of):
        for upto, size, items in automaton.windows(hashes[start:end].tolist()):
            edge[start + upto - size] += 1
            edge[start + upto] -= 1
            hit_items[text_of[start]] |= items
    hit = np.append(np.cumsum(edge[:-1]) > 0, False)
    total = np.append(0, np.cumsum(hit))
    # A span ends with its text, even if the next text begins with one.
    begins = np.zeros(len(hit), bool)
    begins[words.first] = True
    before = np.append(False, hit[:-1])
    starts = np.flatnonzero(hit & (~before | begins))
    ends = np.flatnonzero(before & (~hit | begins))
    spans = [[] for _ in hit_items]
    for start, end in zip(starts.tolist(), ends.tolist()):
        first = int(words.first[text_of[start]])
        spans[text_of[start]].append({"start": start - first, "end": end - first})
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return {
        "n_words": pa.array(np.diff(words.first), pa.int64()),
        "n_hit": pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()),
        "items": pa.array([sorted(x) for x in hit_items], pa.list_(pa.string())),
        "spans": pa.array(spans, kind),
    }
