"""Declared layout of the eight warehouse tables.

Every table has a fixed, declared schema: column names, Spark types, the
declared maximum length of text columns, which columns may hold nulls, the
primary key and the foreign keys. Loaders, sinks, checks and the generator
all take their rules from here, so the layout is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

# Load order: every parent comes before its children.
TABLES = (
    "region",
    "nation",
    "supplier",
    "part",
    "partsupp",
    "customer",
    "orders",
    "lineitem",
)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    nullable: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, T.StringType)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"wh_{self.child}.{','.join(self.columns)}"


def _c(name, dtype, max_length=None, nullable=False):
    return Column(name, dtype, max_length, nullable)


_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()

COLUMNS: dict[str, tuple[Column, ...]] = {
    "region": (
        _c("r_regionkey", _I),
        _c("r_name", _S, 25),
        _c("r_comment", _S, 152, nullable=True),
    ),
    "nation": (
        _c("n_nationkey", _I),
        _c("n_name", _S, 25),
        _c("n_regionkey", _I),
        _c("n_comment", _S, 152, nullable=True),
    ),
    "part": (
        _c("p_partkey", _L),
        _c("p_name", _S, 55),
        _c("p_mfgr", _S, 25),
        _c("p_brand", _S, 10),
        _c("p_type", _S, 25),
        _c("p_size", _I),
        _c("p_container", _S, 10),
        _c("p_retailprice", MONEY),
        _c("p_comment", _S, 23),
    ),
    "supplier": (
        _c("s_suppkey", _L),
        _c("s_name", _S, 25),
        _c("s_address", _S, 40),
        _c("s_nationkey", _I),
        _c("s_phone", _S, 15),
        _c("s_acctbal", MONEY),
        _c("s_comment", _S, 101),
    ),
    "partsupp": (
        _c("ps_partkey", _L),
        _c("ps_suppkey", _L),
        _c("ps_availqty", _I),
        _c("ps_supplycost", MONEY),
        _c("ps_comment", _S, 199),
    ),
    "customer": (
        _c("c_custkey", _L),
        _c("c_name", _S, 25),
        _c("c_address", _S, 40),
        _c("c_nationkey", _I),
        _c("c_phone", _S, 15),
        _c("c_acctbal", MONEY),
        _c("c_mktsegment", _S, 10),
        _c("c_comment", _S, 117),
    ),
    "orders": (
        _c("o_orderkey", _L),
        _c("o_custkey", _L),
        _c("o_orderstatus", _S, 1),
        _c("o_totalprice", MONEY),
        _c("o_orderdate", _D),
        _c("o_orderpriority", _S, 15),
        _c("o_clerk", _S, 15),
        _c("o_shippriority", _I),
        _c("o_comment", _S, 79),
    ),
    "lineitem": (
        _c("l_orderkey", _L),
        _c("l_partkey", _L),
        _c("l_suppkey", _L),
        _c("l_linenumber", _I),
        _c("l_quantity", MONEY),
        _c("l_extendedprice", MONEY),
        _c("l_discount", MONEY),
        _c("l_tax", MONEY),
        _c("l_returnflag", _S, 1),
        _c("l_linestatus", _S, 1),
        _c("l_shipdate", _D),
        _c("l_commitdate", _D),
        _c("l_receiptdate", _D),
        _c("l_shipinstruct", _S, 25),
        _c("l_shipmode", _S, 10),
        _c("l_comment", _S, 44),
    ),
}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "region": ("r_regionkey",),
    "nation": ("n_nationkey",),
    "part": ("p_partkey",),
    "supplier": ("s_suppkey",),
    "partsupp": ("ps_partkey", "ps_suppkey"),
    "customer": ("c_custkey",),
    "orders": ("o_orderkey",),
    "lineitem": ("l_orderkey", "l_linenumber"),
}

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("nation", ("n_regionkey",), "region", ("r_regionkey",)),
    ForeignKey("supplier", ("s_nationkey",), "nation", ("n_nationkey",)),
    ForeignKey("customer", ("c_nationkey",), "nation", ("n_nationkey",)),
    ForeignKey("partsupp", ("ps_partkey",), "part", ("p_partkey",)),
    ForeignKey("partsupp", ("ps_suppkey",), "supplier", ("s_suppkey",)),
    ForeignKey("orders", ("o_custkey",), "customer", ("c_custkey",)),
    ForeignKey("lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    ForeignKey(
        "lineitem", ("l_partkey", "l_suppkey"), "partsupp", ("ps_partkey", "ps_suppkey")
    ),
)


def struct_type(table: str, nullable: bool = True) -> T.StructType:
    """The table's Spark schema. Fields are nullable by default, since files
    as delivered may break NOT NULL; the checks report such rows."""
    return T.StructType(
        [T.StructField(c.name, c.dtype, nullable or c.nullable) for c in COLUMNS[table]]
    )


def column_names(table: str) -> list[str]:
    return [c.name for c in COLUMNS[table]]


def upper_name(table: str) -> str:
    """Report name of a table, as the routine reports print it."""
    return table.upper()
