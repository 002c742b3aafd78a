"""Winnowing of word k-grams as column expressions.

A text's words are hashed, every run of ``k`` hashes becomes one gram, and of each ``window``
neighbouring grams the smallest is kept, the rightmost one on ties. Two texts that share
``window + k - 1`` words in a row therefore keep at least one gram in common.

A kept gram is one long: 34 bits of hash, then 30 bits of position counted backwards, so that
the rightmost of equal hashes is the smallest number. Everything is one expression per row: no
row is exploded or shuffled to compute it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^30 words exceed what a string column can hold.
POSITION_BITS = 30
POSITION_MASK = (1 << POSITION_BITS) - 1


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def gram_at(hashes: Column, position: Column, k: int) -> Column:
    """64-bit hash of the ``k`` items from ``position`` on; items past the end are left out."""
    return F.xxhash64(*[F.get(hashes, position + i) for i in range(k)])


def chosen_grams(hashes: Column, k: int, window: int) -> Column:
    """The grams that are the smallest of some window, in text order, packed as above.

    ``hashes`` is a bound array of item hashes. Fewer than ``k`` items make a single gram, fewer
    than ``window`` grams a single window, and no items give an empty array.
    """

    def packed(item: Column, i: Column) -> Column:
        gram = F.xxhash64(item, *[F.get(hashes, i + j) for j in range(1, k)])
        return gram.bitwiseAND(F.lit(~POSITION_MASK)).bitwiseOR(F.lit(POSITION_MASK).cast("bigint") - i)

    full = F.greatest(F.size(hashes) - (k - 1), F.lit(1))
    smallest = F.slice(F.transform(hashes, packed), F.lit(1), full)
    reach = 1
    while reach < window:  # each step joins two neighbouring spans of windows into a longer one
        shift = min(reach, window - reach)
        smallest = bind(smallest, _least_with_later(shift))
        reach += shift
    windows = F.greatest(full - (window - 1), F.lit(1))
    return F.array_distinct(F.slice(smallest, F.lit(1), windows))


def _least_with_later(shift: int) -> Callable[[Column], Column]:
    """Each value, or the one ``shift`` places later if that is smaller."""

    def least(values: Column) -> Column:
        later = F.slice(values, F.lit(shift + 1), F.greatest(F.size(values), F.lit(1)))
        return F.zip_with(values, later, lambda a, b: F.least(a, b))

    return least


def gram_position(chosen: Column) -> Column:
    """Position of a chosen gram's first item."""
    return (F.lit(POSITION_MASK) - chosen.bitwiseAND(F.lit(POSITION_MASK))).cast("int")


def gram_hash(chosen: Column) -> Column:
    """The 34-bit hash of a chosen gram, not negative."""
    return F.shiftrightunsigned(chosen, POSITION_BITS)
