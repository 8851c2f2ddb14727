"""Join helpers.

Two kinds of join sides are broadcast by hand: the fixed-size dimension tables
(nation has 25 rows and region 5 at every scale), and keys that were counted and
found few. Every other join side grows with the data, so its strategy is left to
the optimiser, which with adaptive execution turns a join into a broadcast only
after measuring the side at run time
(``spark.sql.adaptive.autoBroadcastJoinThreshold``) and otherwise keeps a
shuffled join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# nation and region never grow with the scale factor.
FIXED_SIZE_TABLES = {"nation": 25, "region": 5}


def fixed_dimension(df: DataFrame) -> DataFrame:
    """Mark a nation or region derived frame for broadcast."""
    return F.broadcast(df)


def nations_in_region(nation: DataFrame, region: DataFrame, region_name: str) -> DataFrame:
    """``n_nationkey, n_name`` of the nations in the named region."""
    r = region.filter(F.col("r_name") == region_name).select("r_regionkey")
    return fixed_dimension(
        nation.join(fixed_dimension(r), nation.n_regionkey == r.r_regionkey).select(
            "n_nationkey", "n_name"
        )
    )


# Keys of one long each: some tens of megabytes on every executor at most.
FEW_KEYS = 1_000_000


def if_few(keys: DataFrame, most: int = FEW_KEYS) -> DataFrame:
    """Stored ``keys``, marked for broadcast if there are few, so that a large
    table joined with them isn't shuffled."""
    return F.broadcast(keys) if keys.limit(most + 1).count() <= most else keys


def filter_by_few(df: DataFrame, column: str, keys: DataFrame, most: int = FEW_KEYS) -> DataFrame:
    """``df`` without the rows that a later join of ``column`` with the single
    column of ``keys`` drops anyway, so that these aren't shuffled on the way
    there. With more than ``most`` keys, ``df`` stays as it is."""
    if keys.limit(most + 1).count() > most:
        return df
    return df.join(F.broadcast(keys.toDF("_few")), F.col(column) == F.col("_few"), "left_semi")
