"""Dealing rows into shards of near equal bytes by a histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id. Each
shard boundary is searched in this order: every round counts the exact bytes
below evenly spaced candidate boundaries, and takes the nearest one or looks
closer between the two around the target. A row is moved only once, when all
boundaries are known. Copies of a text lie side by side, so they share a shard
unless a boundary can't be met without parting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.tables import small_side, stored

# Bits of the key that one round looks at, and bits of each of its two parts.
STEP, PART = 10, 60


def shard_by_bytes(df: DataFrame, group: str, id_column: str, size: str, shards: int = 24, tolerance: float = 0.005) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard).

    Boundaries miss their target by at most ``tolerance`` of a shard, or by
    half a row where a single row is larger. Rows with equal ``group`` (null
    is a group too) stay together where that allows it. Rows that agree in
    group and id can't be parted. Columns named ``shard`` or ``slot`` are
    replaced. ``df`` should be a stored table, as each
    round reads it.
    """
    keys = [F.shiftrightunsigned(F.xxhash64(F.lit(7), c), 64 - PART) for c in (group, id_column)]
    # The rows' own columns are kept apart, so that no name can clash.
    keyed = df.select(F.struct(*df.columns).alias("row"), keys[0].alias("key_a"), keys[1].alias("key_b"), F.col(size).alias("size"))
    bounds = _boundaries(keyed.select("key_a", "key_b", "size"), "size", shards, tolerance)
    key = F.struct("key_a", "key_b")
    literal = F.array(*(F.struct(F.lit(a).cast("long").alias("key_a"), F.lit(b).cast("long").alias("key_b")) for a, b in bounds))
    shard = F.size(F.filter(literal, lambda bound: bound <= key)) if bounds else F.lit(0)
    # A shard's rows are numbered in runs that follow the id's hash, so that no
    # task has to sort a whole shard.
    dealt = keyed.withColumn("shard", shard).withColumn("run", F.shiftright("key_b", PART - 8))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy("shard", "run").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    order = Window.partitionBy("shard", "run").orderBy("key_b", "key_a")
    return (
        dealt.withColumn("slot", F.row_number().over(order) - 1)
        .join(small_side(stored(runs, "shard-runs")), ["shard", "run"])
        .withColumn("slot", F.col("slot") + F.col("before"))
        .select(*(F.col(f"row.{c}") for c in df.columns if c not in ("shard", "slot")), "shard", F.col("slot").cast("long").alias("slot"))
    )


def _boundaries(keyed: DataFrame, size: str, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """First key of each shard but the first."""
    total = keyed.agg(F.sum(size)).first()[0] or 0
    found: dict[int, tuple[int, int]] = {}
    # Boundaries still searched: the interval's leading bits, and bytes below.
    searched = {k: (0, 0) for k in range(1, shards)}
    for depth in range(0, 2 * PART, STEP):
        if not searched:
            break
        inside = F.lit(0) if depth == 0 else _leading(depth)
        wanted = sorted({prefix for prefix, _ in searched.values()})
        rows = (
            keyed.withColumn("inside", inside.cast("decimal(38,0)"))
            .filter(F.col("inside").isin(*wanted) if depth else F.lit(True))
            .groupBy("inside", _digit(depth).alias("bin")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n"))
            .collect()
        )
        bins: dict[int, list] = {}
        for r in sorted(rows, key=lambda r: r.bin):
            bins.setdefault(int(r.inside), []).append(r)
        still = {}
        for k, (prefix, below) in searched.items():
            target = total * k / shards
            for r in bins.get(prefix, []):
                if below + r.bytes >= target or r is bins[prefix][-1]:
                    break
                below += r.bytes
            else:
                found[k] = (1 << PART, 0)
                continue
            start = prefix << STEP | r.bin
            misses = (abs(target - below), abs(below + r.bytes - target))
            if min(misses) <= tolerance * total / shards or r.n == 1 or depth + STEP == 2 * PART:
                edge = start + (misses[1] < misses[0])
                edge <<= 2 * PART - depth - STEP
                found[k] = (edge >> PART, edge & ((1 << PART) - 1))
            else:
                still[k] = (start, below)
        searched = still
    return [found[k] for k in sorted(found)]


def _digit(depth: int) -> Column:
    part, at = ("key_a", depth) if depth < PART else ("key_b", depth - PART)
    return F.shiftright(part, PART - at - STEP).bitwiseAND(F.lit((1 << STEP) - 1))


def _leading(depth: int) -> Column:
    """The first ``depth`` bits of both parts as one number."""
    if depth <= PART:
        return F.shiftright("key_a", PART - depth)
    return F.col("key_a").cast("decimal(38,0)") * F.lit(1 << (depth - PART)).cast("decimal(19,0)") + F.shiftright("key_b", 2 * PART - depth)
