"""Exact Jaccard join of texts on word shingles, with a token-group matrix.

1. One pass hashes the shingles of every text. Packed by hash range, they are
   shuffled once to find the shingles that at least two texts have. A text
   that shares too few of its shingles with anyone can have no partner and
   leaves the search here; usually that is most of them.
2. Texts with equal shingle sets become one. Each remaining text is compared
   with the one leading text that shares most of its rarest shingles; texts so
   linked form a group of similar texts.
3. The matrix says which groups hold a shingle: their token unions. For each
   text and each group that it isn't in, the overlap of the text with the
   group's union bounds its overlap with any member. Only groups that reach
   the required overlap are opened and their members compared exactly.

So a group of thousands of near copies costs a comparison for each copy, not
for each pair, yet no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.components import components
from wholesail.llm.tables import in_small_batches, small_side, stored
from wholesail.llm.words import mix, shingles, text_slices

# Text bytes per hash range; each has about a million shingles.
RANGE_BYTES = 6_000_000

# Shingles that are packed together, about, and texts at most, which fit 16 bits
# with those of the next slice.
PACK_SHINGLES, PACK_TEXTS = 250_000, 30_000

_PACKED = "part long, salt long, tokens binary, places binary, ids binary, sizes binary, marks binary"
_SHARED = "id long, token long, n long, mark_a long, mark_b long"


def jaccard_components(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, shingle: int = 5
) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``df``.

    Two texts are linked when 100 times the size of the intersection of their
    shingle sets is at least ``percent`` times that of the union. The
    component is named by its smallest id. Words are runs of anything but
    ASCII white space, with A-Z lower-cased; a text with fewer than
    ``shingle`` words has its whole sequence as one shingle. Null, empty and
    blank texts have no shingles and are linked with nothing. Ids are long
    and unique; other columns are ignored.
    """
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = stored(_shared_shingles(texts, shingle), "shared-shingles")
    sizes = found.filter("token is null").select("id", "n", "mark_a", "mark_b")
    sets = ["n", "mark_a", "mark_b"]
    classes = sizes.filter("n > 0").groupBy(sets).agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    several = classes.filter("copies > 1").drop("copies")
    copies = stored(
        sizes.join(several, sets).select("id", "first_id").filter("id <> first_id"), "equal-sets"
    )
    docs = _candidates(found, sizes, copies, percent)
    links = _group_links(docs, percent)
    groups = components(links.select("a", "b"))
    more = _links_between_groups(docs, groups, percent)
    linked = links.union(more).union(copies.select(F.col("first_id").alias("a"), F.col("id").alias("b")))
    named = components(linked).withColumnRenamed("node", "id")
    return sizes.join(named, "id", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def _shared_shingles(texts: DataFrame, shingle: int) -> DataFrame:
    """A row per text (size and two marks that tell sets apart), and a row for
    each shingle of a text that another text has too."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = total // RANGE_BYTES + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, tokens = [], [], []
        for batch in batches:
            own = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            for at, words in text_slices(batch.column("text")):
                place, hashes = shingles(words, shingle)
                places.append(place + sum(map(len, ids)))
                ids.append(own[at : at + len(words.first) - 1])
                tokens.append(hashes)
                if sum(map(len, tokens)) >= PACK_SHINGLES or sum(map(len, ids)) >= PACK_TEXTS:
                    yield packed_shingles(*map(np.concatenate, (ids, places, tokens)), ranges)
                    ids, places, tokens = [], [], []
        if ids:
            yield packed_shingles(*map(np.concatenate, (ids, places, tokens)), ranges)

    packed = in_small_batches(texts).mapInArrow(pack, _PACKED)
    return packed.groupBy("part", "salt").applyInArrow(_keep_shared, _SHARED)


def packed_shingles(ids: np.ndarray, place: np.ndarray, token: np.ndarray, ranges: int) -> pa.RecordBatch:
    """The different shingles of some texts, a row for each hash range that has
    any. Shingle ``token[i]`` is in text ``ids[place[i]]``.

    A row has the ids that occur in it and for each shingle the place of its id
    among them, from 1. Place 0 says that several of the texts have the shingle:
    it is known to be shared, so it is kept in part -1 with its texts."""
    order = np.argsort(token)
    token, place = token[order], place[order]
    again = token[1:] == token[:-1]
    tied = np.flatnonzero(np.append(again, False) | np.append(False, again))
    place[tied] = place[tied][np.lexsort((place[tied], token[tied]))]
    new = np.append(True, ~again | (place[1:] != place[:-1]))[: len(token)]
    token, place = token[new], place[new]

    order = np.argsort(place, kind="stable")
    sizes = np.bincount(place, minlength=len(ids))
    ends = np.cumsum(sizes)
    marks = []
    for seed in (1, 2):
        sums = np.append(np.uint64(0), np.cumsum(mix(token + np.uint64(seed << 50))[order], dtype=np.uint64))
        marks.append(sums[ends] - sums[ends - sizes])

    again = np.zeros(len(token) + 1, bool)
    again[1:-1] = token[1:] == token[:-1]
    several = again[1:] | again[:-1]
    first = several & ~again[:-1]
    salt = int(mix(ids[:1].astype(np.uint64))[0] >> np.uint64(2)) if len(ids) else 0
    rows = [(-1, salt, *_owned(token[several], place[several] + 1, ids), sizes.tobytes(), np.concatenate(marks).tobytes())]
    sent = ~several | first
    token, place = token[sent], np.where(first, 0, place + 1)[sent]
    cuts = np.searchsorted(token, np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64))
    bounds = np.concatenate([[0], cuts, [len(token)]])
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[part], bounds[part + 1])
        has = np.unique(place[own])
        has = has[has > 0]
        rows.append((part, 0, *_owned(token[own], np.searchsorted(has, place[own], "right"), ids[has - 1]), None, None))
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
    names = ["part", "salt", "tokens", "places", "ids", "sizes", "marks"]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)


def _owned(token: np.ndarray, place: np.ndarray, ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    return token.tobytes(), place.astype(np.uint16).tobytes(), ids.tobytes()


def _keep_shared(table: pa.Table) -> pa.Table:
    """Of one hash range, the shingles with two texts or more. Part -1 holds
    sizes and marks of texts, and shingles already known to be shared."""

    def column(name: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(x, kind) for x in table[name].to_pylist()]

    ids, places = column("ids", np.int64), column("places", np.uint16)
    token = np.concatenate(column("tokens", np.int64))
    # Where the place is 0, any id will do.
    owner = np.concatenate([np.append(i, 0)[p.astype(np.int64) - 1] for i, p in zip(ids, places)])
    if table["part"][0].as_py() < 0:
        marks = [m.reshape(2, -1) for m in column("marks", np.int64)]
        texts = [np.concatenate(x) for x in (ids, column("sizes", np.int64), [m[0] for m in marks], [m[1] for m in marks])]
    else:
        texts = [np.zeros(0, np.int64)] * 4
        known = np.concatenate(places) == 0
        order = np.argsort(token)
        token, owner, known = token[order], owner[order], known[order]
        same = np.zeros(len(token) + 1, bool)
        same[1:-1] = token[1:] == token[:-1]
        keep = (same[1:] | same[:-1]) & ~known
        token, owner = token[keep], owner[keep]
    none = pa.nulls(len(token), pa.int64())
    both = [(texts[0], owner), (pa.nulls(len(texts[0]), pa.int64()), token), *((x, none) for x in texts[1:])]
    chunks = [pa.chunked_array([pa.array(y, pa.int64()) if isinstance(y, np.ndarray) else y for y in x], pa.int64()) for x in both]
    return pa.table(chunks, names=["id", "token", "n", "mark_a", "mark_b"])


def _needed(n, m, percent: int):
    """Smallest overlap of linked sets with ``n`` and ``m`` shingles."""
    return F.ceil((n + m) * percent / (100 + percent) - 1e-9)


def _candidates(found: DataFrame, sizes: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """One row per distinct set that may have a partner: its shared shingles
    as ``tokens``, rarest first, and the leading text of each."""
    sets = sizes.join(small_side(copies.select("id")), "id", "left_anti").select("id", "n")
    enough = F.size("tokens") * 100 >= F.col("n") * percent
    shared = (
        found.filter("token is not null").groupBy("id").agg(F.collect_list("token").alias("tokens"))
    )
    docs = stored(shared.join(sets, "id").filter(enough), "texts-with-shared-shingles")
    # Leading texts are the ones that share the largest part of themselves:
    # in a family of edited copies, the original.
    alone = 1 - F.size("tokens") / F.col("n")
    each = docs.select("id", alone.alias("alone"), F.explode("tokens").alias("token"))
    leaders = each.groupBy("token").agg(
        F.count("*").alias("texts"), F.min(F.struct("alone", "id")).alias("leader")
    )
    ranked = (
        each.select("id", "token")
        .join(leaders.filter("texts > 1"), "token")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "token", F.col("leader.id").alias("leader")))).alias("t"))
    )
    docs = ranked.join(docs.select("id", "n"), "id").select(
        "id",
        "n",
        F.size("t").cast("long").alias("shared"),
        F.col("t.token").alias("tokens"),
        # Linked sets must meet in this many of the rarest shingles; those
        # that nobody shares come first.
        F.slice("t", 1, F.greatest(F.lit(0), F.size("t") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1).cast("int")).alias("rare"),
    )
    return stored(docs.filter(F.col("shared") * 100 >= F.col("n") * percent), "join-candidates")


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are linked, by exact overlap."""
    a = docs.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("t_a"))
    b = docs.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("t_b"))
    both = F.size(F.array_intersect("t_a", "t_b"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .filter(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * percent)
        .select("a", "b")
    )


def _group_links(docs: DataFrame, percent: int) -> DataFrame:
    """Links between texts and the text that leads most of their rarest
    shingles."""
    leader = (
        docs.select("id", F.explode("rare.leader").alias("leader"))
        .filter("id <> leader")
        .groupBy("id", "leader")
        .count()
        .groupBy("id")
        .agg(F.max(F.struct("count", -F.col("leader"))).alias("best"))
    )
    pairs = leader.select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b"))
    return stored(_verified(pairs, docs, percent), "group-links")


def _links_between_groups(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between texts of different groups. The larger text is the query,
    so members need only share what two texts of their size would."""
    docs = docs.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        # A group's texts are split into classes of like size, five percent
        # wide, which makes the bounds tight.
        "group", F.struct(F.coalesce("component", "id").alias("root"), F.floor(F.log("n") * 20).alias("size"))
    )
    docs = stored(docs.drop("component"), "grouped-texts")
    members = docs.filter(F.col("shared") >= _needed(F.col("n"), F.col("n"), percent))
    # A linked pair meets in the rarest shingles of both, so these find the
    # groups to ask; very common shingles never bring texts together.
    index_size = F.greatest(F.lit(0), F.col("shared") - _needed(F.col("n"), F.col("n"), percent) + 1).cast("int")
    index = (
        members.select("group", "n", "shared", F.explode(F.slice("tokens", F.lit(1), index_size)).alias("token"))
        .groupBy("token", "group")
        .agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("shared").alias("most_shared"))
    )
    queries = docs.select(
        F.col("id").alias("query"), F.col("group.root").alias("own"), F.col("n").alias("n_query"),
        F.col("shared").alias("shared_query"), F.size("rare").alias("asked"), F.explode("rare.token").alias("token"),
    )
    smallest = F.greatest("least", F.ceil(F.col("n_query") * percent / 100 - 1e-9))
    needed = _needed(F.col("n_query"), smallest, percent)
    fits = (
        (F.col("group.root") != F.col("own"))
        & (F.col("least") <= F.col("n_query"))
        & (F.col("most") * 100 >= F.col("n_query") * percent)
        & (F.least("shared_query", "most_shared") >= needed)
    )
    asked = queries.join(index, "token").filter(fits).groupBy("query", "group").agg(F.min(needed).alias("needed"))
    asked = stored(asked, "groups-to-ask")
    # The token-group matrix of these groups: which shingles their unions hold.
    matrix = (
        members.join(asked.select("group").distinct(), "group", "left_semi")
        .select("group", F.explode("tokens").alias("token")).distinct()
    )
    # Shingles beyond the rarest may all be in the group; of the rarest, those
    # in its union are counted.
    bound = F.col("shared_query") - F.col("asked") + F.col("met")
    opened = (
        asked.join(queries, "query")
        .join(matrix, ["token", "group"])
        .groupBy("query", "n_query", "shared_query", "asked", "group", "needed")
        .agg(F.count("*").alias("met"))
        .filter(bound >= F.col("needed"))
    )
    pairs = opened.join(members.select("group", "id", "n", "shared"), "group").filter(
        (F.col("n") <= F.col("n_query"))
        & (F.least("shared", "shared_query") >= _needed(F.col("n"), F.col("n_query"), percent))
    )
    return stored(
        _verified(pairs.select(F.col("query").alias("a"), F.col("id").alias("b")), docs, percent), "links-between-groups"
    )
