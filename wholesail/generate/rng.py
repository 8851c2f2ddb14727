"""Random streams as closed-form column expressions.

The generator draws from Park and Miller's minimal standard generator
(``x' = 16807 x mod (2^31 - 1)``). Every column has its own stream with a
seed and a fixed budget ``b`` of draws per row, so draw ``j`` of row ``r``
(both from 1) is

    seed * 16807 ** ((r - 1) * b + j)  mod (2^31 - 1)

and depends only on ``r``: any row, chunk or task can be computed on its
own, in any order, and a retried task recomputes exactly the same rows. The
power is taken from four constant tables of 256 powers each, indexed by
8-bit digits of the exponent, so a draw is four multiplications.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 2147483647
MULTIPLIER = 16807
DIGIT_BITS = 8
DIGITS = 4


def _power_table(k: int) -> list[int]:
    step = 1 << (DIGIT_BITS * k)
    return [pow(MULTIPLIER, d * step, MODULUS) for d in range(1 << DIGIT_BITS)]


_TABLES = [_power_table(k) for k in range(DIGITS)]


_TABLE_TEXT = ["[" + ",".join(str(v) for v in t) + "]" for t in _TABLES]
_PARSED: dict[tuple[int, int], Column] = {}


def _table(k: int) -> Column:
    """The k-th power table as a constant: JSON text parsed by
    ``from_json``, two small nodes that the optimiser folds into one array
    literal, however often a plan refers to them."""
    from pyspark import SparkContext

    ctx = id(SparkContext._active_spark_context)
    if (ctx, k) not in _PARSED:
        _PARSED[(ctx, k)] = F.from_json(F.lit(_TABLE_TEXT[k]), "array<bigint>")
    return _PARSED[(ctx, k)]


def power(exponent: Column) -> Column:
    """``16807 ** exponent mod (2^31 - 1)``."""
    e = F.pmod(exponent.cast("bigint"), F.lit(MODULUS - 1))
    mask = F.lit((1 << DIGIT_BITS) - 1)
    found = None
    for k in range(DIGITS):
        digit = F.shiftright(e, DIGIT_BITS * k).bitwiseAND(mask)
        factor = F.element_at(_table(k), (digit + 1).cast("int"))
        found = factor if found is None else times(found, factor)
    return found


def times(a: Column, b: Column) -> Column:
    return F.pmod(a * b, F.lit(MODULUS))


@dataclass(frozen=True)
class Stream:
    """The draws of one column. Streams of the same budget need the same power
    for the same draw of a row; where many are drawn from, that power is a
    column of its own, and ``uniform_at`` and ``pick_at`` take it."""

    seed: int
    budget: int

    def power(self, row: Column, draw: int | Column = 1) -> Column:
        d = draw if isinstance(draw, Column) else F.lit(draw)
        return power((row.cast("bigint") - 1) * self.budget + d)

    def uniform(self, lo, hi, row: Column, draw: int | Column = 1) -> Column:
        """Draw ``draw`` of row ``row`` as an integer from ``lo`` to ``hi``."""
        return self.uniform_at(lo, hi, self.power(row, draw))

    def uniform_at(self, lo, hi, power: Column, later: int = 0) -> Column:
        """An integer from ``lo`` to ``hi`` inclusive: ``lo + floor(state /
        (2^31 - 1) * (hi - lo + 1))`` in double arithmetic. The state is that
        ``later`` draws after the one of ``power``."""
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        span = (hi_c - lo_c + 1).cast("double")
        state = times(power, F.lit(self.seed * pow(MULTIPLIER, later, MODULUS) % MODULUS).cast("bigint"))
        fraction = state.cast("double") / F.lit(float(MODULUS))
        return (lo_c.cast("bigint") + F.floor(fraction * span)).cast("bigint")

    def pick(self, values, row: Column, draw: int | Column = 1) -> Column:
        """An entry of an equal-weight list."""
        return self.pick_at(values, self.power(row, draw))

    def pick_at(self, values, power: Column) -> Column:
        index = self.uniform_at(1, len(values), power)
        return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


# Seeds and budgets of the streams, by the column they feed.
P_MFGR = Stream(1, 1)
P_BRAND = Stream(46831694, 1)
P_TYPE = Stream(1841581359, 1)
P_SIZE = Stream(1193163244, 1)
P_CONTAINER = Stream(727633698, 1)
P_COMMENT = Stream(804159733, 2)
PS_QTY = Stream(1671059989, 4)
PS_COST = Stream(1051288424, 4)
PS_COMMENT = Stream(1961692154, 8)
O_CLERK = Stream(1171034773, 1)
O_COMMENT = Stream(276090261, 2)
O_DATE = Stream(1066728069, 1)
L_QTY = Stream(209208115, 7)
L_DISCOUNT = Stream(554590007, 7)
L_TAX = Stream(721958466, 7)
L_INSTRUCT = Stream(1371272478, 7)
L_MODE = Stream(675466456, 7)
L_PART = Stream(1808217256, 7)
L_SUPP = Stream(2095021727, 7)
L_SHIP = Stream(1769349045, 7)
L_COMMIT = Stream(904914315, 7)
L_RECEIPT = Stream(373135028, 7)
L_FLAG = Stream(717419739, 7)
L_COMMENT = Stream(1095462486, 14)
C_ADDRESS = Stream(881155353, 9)
C_NATION = Stream(1489529863, 1)
C_PHONE = Stream(1521138112, 3)
C_BALANCE = Stream(298370230, 1)
C_SEGMENT = Stream(1140279430, 1)
C_COMMENT = Stream(1335826707, 2)
S_ADDRESS = Stream(706178559, 9)
S_NATION = Stream(110356601, 1)
S_PHONE = Stream(884434366, 3)
S_BALANCE = Stream(962338209, 1)
S_COMMENT = Stream(1341315363, 2)
P_NAME = Stream(709314158, 92)
O_PRIORITY = Stream(591449447, 1)
O_CUSTOMER = Stream(851767375, 1)
N_COMMENT = Stream(606179079, 2)
R_COMMENT = Stream(1500869201, 2)
O_LINES = Stream(1434868289, 1)
REMARK_OFFSET = Stream(263032577, 1)
REMARK_KIND = Stream(753643799, 1)
REMARK_PRESS = Stream(202794285, 1)
REMARK_NOISE = Stream(715851524, 1)
