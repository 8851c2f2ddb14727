"""Groups of spelling variants: words that differ by one letter, searched in a
trie over letter-group counts.

The letters of a word are counted in 21 groups. One inserted, deleted or
replaced letter raises at most one count by one and lowers at most one other by
one. So in a trie whose levels are the counts, a search that may once step to a
count one higher and once to a count one lower meets every near word, and few
others; those it meets are verified letter by letter.

The first levels of the trie deal the words to tasks: each word goes to the
node of its own counts, and as a query to the nodes that the budget can reach
from there. Below, each task searches depth first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.tables import in_small_batches, stored

# Letters are grouped by code point modulo 21, which keeps the frequent letters
# of Latin scripts apart. The groups are the trie's levels, here each by one of
# its letters; frequent letters come first, as their counts differ most.
LEVEL_LETTERS = "eniaortshludcmpgbfkqj"
LEVELS = len(LEVEL_LETTERS)
LEVEL_OF = np.argsort([ord(c) % LEVELS for c in LEVEL_LETTERS])

# Words that a task searches at a time, about, and most words of one node among
# them: a fuller trie is dealt out by more of its levels. Words with equal counts
# on all levels stay together.
SHARE_WORDS = 20_000
NODE_WORDS = 10_000

# Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000


def spelling_variants(
    df: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2, times: int = 10
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of all texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased, that have at least ``min_length`` letters and occur ``n`` >=
    ``min_count`` times. Near words differ by exactly one inserted, deleted or
    replaced letter; ``n_near`` counts them. A word's ``form`` is its most
    frequent near word (of equally frequent ones the first in code-point order)
    if that occurs at least ``times`` as often as the word, else null;
    ``form_n`` is its count. ``root`` is where following forms ends, the word
    itself if it has none. Null and empty texts have no words; repeated texts
    count as often as they are there; other columns are ignored.
    """
    counted = word_counts(df, text_column, min_length).filter(F.col("n") >= min_count)
    words = stored(counted, "words")
    near = near_words(words)
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    )
    of_best = -F.col("best.order")
    usual = of_best >= F.col("n") * times
    forms = stored(
        words.join(best, "word", "left").select(
            "word", "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"),
            F.when(usual, of_best).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(forms.filter("form is not null").select("word", "form"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def word_counts(df: DataFrame, text_column: str = "text", min_length: int = 7) -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` letters
    occurs in all texts."""
    letters = re.compile(r"[a-zÀ-ÿ]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes lower-case A-Z only.
                found.update(letters.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) >= COUNTED_WORDS:
                    yield _counts(found)
                    found = Counter()
        yield _counts(found)

    return in_small_batches(df.select(text_column)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of near words of a stored table
    ``word, n``, in both directions. Words are unique."""
    depth = 2
    prefixes = stored(words.mapInArrow(_vectors, "counts binary"), "letter-counts")
    while depth < LEVELS:
        node = F.substring("counts", 1, depth)
        if (prefixes.groupBy(node).count().agg(F.max("count")).first()[0] or 0) <= NODE_WORDS:
            break
        depth += 1

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = letter_counts(batch.column("word").to_pylist())[:, :depth]
            for spent, steps in _reachable(depth):
                at = np.flatnonzero((own + steps >= 0).all(axis=1))
                node = (own[at] + steps).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [_rows_as_binary(node), *batch.take(pa.array(at)).columns, pa.array(np.full(len(at), spent, np.int8))],
                    names=["node", "word", "n", "spent"],
                )

    dealt = words.select("word", "n").mapInArrow(visits, "node binary, word string, n long, spent byte")
    # Several nodes make a share. Shares are few bytes but long work, so their
    # number is set here and not left to be merged by size.
    shares = words.count() // SHARE_WORDS + 1
    dealt = dealt.withColumn("share", F.pmod(F.xxhash64("node"), F.lit(shares))).repartition(shares, "share")
    return dealt.groupBy("share").applyInArrow(_search_below, "word string, near string, near_n long")


def letter_counts(words: list[str]) -> np.ndarray:
    """A row per word: how many of its letters belong to each level."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return np.bincount(word * LEVELS + LEVEL_OF[points % LEVELS], minlength=len(words) * LEVELS).reshape(-1, LEVELS)


def _rows_as_binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    offsets = pa.py_buffer(np.arange(0, (len(rows) + 1) * width, width, dtype=np.int32)[: len(rows) + 1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(rows.tobytes())])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = letter_counts(batch.column("word").to_pylist()).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([_rows_as_binary(counts)], names=["counts"])


def _reachable(depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Ways to spend the budget on the first levels: how much of it goes, and
    the change of each count. Of two near words, the one that first has the
    lower count asks for the other, so the surplus always goes first."""
    unit = np.eye(depth, dtype=np.int16)
    yield 0, np.zeros(depth, np.int16)
    for i in range(depth):
        yield 1, unit[i]
    for i, j in combinations(range(depth), 2):
        yield 2, unit[i] - unit[j]


def _search_below(table: pa.Table) -> pa.Table:
    """Near words below the given nodes of the trie. Words that came with
    their whole budget are the ones below a node; all words ask."""
    words, n, spent = table["word"].to_pylist(), table["n"].to_numpy(), table["spent"].to_numpy()
    counts = (letter_counts(words) & 255).astype(np.uint8)
    below = np.flatnonzero(spent == 0)
    nodes = table["node"].combine_chunks().dictionary_encode()
    root = nodes.indices.to_numpy().astype(np.int64)
    depth = len(nodes.dictionary[0].as_py())
    # Level by level, the children of all nodes as sorted keys (node, count).
    children, node = [], root[below]
    for level in range(depth, LEVELS):
        keys, node = np.unique(node * 256 + counts[below, level], return_inverse=True)
        children.append(keys)
    # Words with equal counts take the same way, so they go as one.
    same = np.hstack([root[:, None].view(np.uint8), spent[:, None].view(np.uint8), counts])
    _, one, group = np.unique(same.view(f"V{same.shape[1]}")[:, 0], return_index=True, return_inverse=True)
    of_group, sizes = np.argsort(group, kind="stable"), np.bincount(group)
    starts, levels = np.cumsum(sizes) - sizes, counts[one].T.astype(np.int64)

    def descend(level: int, query: np.ndarray, node: np.ndarray, surplus: int, deficit: int) -> Iterator[tuple]:
        if not len(query):
            return
        if level == LEVELS:
            yield query, node, deficit - surplus
            return
        keys, own = children[level - depth], levels[level][query]
        for step in (0, 1, -1):
            left = surplus - (step == 1), deficit - (step == -1)
            if min(left) < 0 or (step == -1 and surplus):
                continue
            wanted = node * 256 + (own + step & 255)
            child = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = np.flatnonzero(keys[child] == wanted)
            yield from descend(level + 1, query[found], child[found], *left)

    leaves = _Leaves(words, below, node)
    near = []
    for budget, left in ((0, (1, 1)), (1, (0, 1)), (2, (0, 0))):
        asking = np.flatnonzero(spent[one] == budget) if len(below) else below
        for query, leaf, longer in descend(depth, asking, root[one][asking], *left):
            asked = of_group[_ranges(starts[query], sizes[query])]
            a, b = leaves.likely(asked, np.repeat(leaf, sizes[query]), longer)
            near += [(i, j) for i, j in zip(a.tolist(), b.tolist()) if one_edit(words[i], words[j])]
    a, b = np.array(near, np.int64).reshape(-1, 2).T
    both = np.concatenate([a, b]), np.concatenate([b, a])
    column = table["word"].combine_chunks()
    return pa.table({"word": column.take(pa.array(both[0])), "near": column.take(pa.array(both[1])), "near_n": n[both[1]]})


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class _Leaves:
    """The words in the leaves of a trie, found by one half of their letters:
    one changed letter leaves the first or the last half as it was."""

    def __init__(self, words: list[str], below: np.ndarray, leaf: np.ndarray):
        self.leaf = np.full(len(words), -1)
        self.leaf[below] = leaf
        self.halves = _halves(words, 0)
        self.tables = []
        for longer in (0, 1):
            halves = self.halves if not longer else _halves(words, longer)
            for side in (0, 1):
                keys = self._key(halves[side][below], leaf)
                order = np.argsort(keys)
                self.tables.append((keys[order], below[order], halves[0]))

    @staticmethod
    def _key(half: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        return half ^ leaf * 0x1E3779B97F4A7C15

    def likely(self, query: np.ndarray, leaf: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word of its leaf that agree in a half."""
        found = []
        for side in (0, 1):
            keys, members, first_half = self.tables[2 * longer + side]
            wanted = self._key(self.halves[side][query], leaf)
            start = np.searchsorted(keys, wanted)
            size = np.searchsorted(keys, wanted, "right") - start
            a, its_leaf = np.repeat(query, size), np.repeat(leaf, size)
            b = members[_ranges(start, size)]
            keep = self.leaf[b] == its_leaf
            if side:
                keep &= self.halves[0][a] != first_half[b]
            # Words with equal counts ask for each other; once is enough.
            if not longer:
                keep &= (self.leaf[a] != its_leaf) | (a < b)
            found.append((a[keep], b[keep]))
        return tuple(map(np.concatenate, zip(*found)))


def _halves(words: list[str], longer: int) -> np.ndarray:
    """Hashes of the first and the last half of each word, as long as those of
    a word with ``longer`` letters less."""
    size = [max(len(w) - longer, 0) // 2 for w in words]
    first = np.fromiter((hash(w[:k]) for w, k in zip(words, size)), np.int64, len(words))
    last = np.fromiter((hash(w[len(w) - k :]) for w, k in zip(words, size)), np.int64, len(words))
    return np.stack([first, last])


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter tells the two
    words apart."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1 :] == b[at + (len(a) == len(b)) :]


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that begins at a word ends.
    Each round doubles the steps taken, and forms grow ever more frequent, so
    a few rounds do."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots
