"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed. Of every ``WINDOW`` neighbouring hashes
the smallest is kept, the rightmost if several are equal, with its position. So
two texts that share ``GRAM + WINDOW - 1`` words in a row share a kept hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 4, 8

# While windows are searched, a hash of 60 bits and its place in the window share
# one long. The place counts down from 7, so the rightmost of equal hashes is least.
PLACE_BITS = 3
LAST = WINDOW - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _paired(a: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """Joins each element with the one ``step`` further on; the last ``step``
    elements have none and are dropped if the array is longer."""
    n = F.size(a) - step
    return F.when(n > 0, F.zip_with(F.slice(a, F.lit(1), F.greatest(n, F.lit(0))), F.slice(a, F.lit(step + 1), F.greatest(n, F.lit(0))), join)).otherwise(a)


def fingerprint(text: Column) -> Column:
    """The kept hashes of a text, as structs of ``hash`` and ``position``, the
    number of the hash's first word from 0.

    Words are runs of anything but ASCII white space. A text of fewer than
    ``GRAM`` words has one hash, of all of them, and one that doesn't fill a
    window is a window of its own, which keeps one hash. A null, empty or blank
    text has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    pair = lambda a, b: F.xxhash64(a, b)
    grams = lambda w: F.when(
        F.size(w) >= GRAM, _let(_paired(w, 1, pair), lambda two: _paired(two, 2, pair))
    ).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    marked = lambda g: F.transform(g, lambda h: F.shiftleft(F.shiftrightunsigned(h, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(F.lit(LAST)))
    # No hash is above the filler.
    filled = lambda m: F.when(
        F.size(m).between(1, LAST), F.concat(m, F.array_repeat(F.lit((1 << 63) - 1), F.greatest(F.lit(WINDOW) - F.size(m), F.lit(0))))
    ).otherwise(m)
    least = lambda step: lambda a, b: F.least(a, b - step)
    lowest = lambda m: _let(_paired(m, 1, least(1)), lambda a: _let(_paired(a, 2, least(2)), lambda b: _paired(b, 4, least(4))))

    def kept(least_of: Column) -> Column:
        place = lambda x, i: i + LAST - x.bitwiseAND(F.lit(LAST)).cast("int")
        # The next window keeps the same hash if it lies one place nearer to its start.
        new = lambda x, i: (i == 0) | (x != F.get(least_of, i - 1) + 1)
        found = lambda x, i: F.when(new(x, i), F.struct(F.shiftright(x, PLACE_BITS).alias("hash"), place(x, i).alias("position")))
        return F.array_compact(F.transform(least_of, found))

    return _let(words, lambda w: _let(grams(w), lambda g: _let(marked(g), lambda m: _let(filled(m), lambda f: _let(lowest(f), kept)))))


def hashes(kept: Column) -> Column:
    """The different hashes of a fingerprint."""
    return F.array_distinct(kept["hash"])


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, from 0 to 1; 1 if both are empty."""
    return _let(
        F.size(F.array_intersect(a, b)),
        lambda both: F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(both / (F.size(a) + F.size(b) - both)),
    )
