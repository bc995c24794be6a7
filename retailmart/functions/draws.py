"""Repeatable pseudo-random draws as column expressions.

``rand(seed)`` depends on how rows are spread over partitions, so a rerun on
another cluster gives other values. Here every draw is a pure function of
``(seed, salt, key)``: the first 32 bits of the MD5 of the text
``"<seed>:<salt>:<key>"``. The same text gives the same number in any engine
that has MD5, which lets SQL tests reproduce the draws exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(seed: int, salt: str, key: Column) -> Column:
    """Unsigned 32-bit hash of ``"<seed>:<salt>:<key>"`` as a bigint."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw(seed: int, salt: str, key: Column, lo: int, hi: int) -> Column:
    """A whole number in ``lo..hi`` (both included), fixed by seed, salt and key."""
    span = hi - lo + 1
    return (F.lit(lo) + F.pmod(hash32(seed, salt, key), F.lit(span))).cast("bigint")


def draw_basis_points(seed: int, salt: str, key: Column, lo_bp: int, hi_bp: int) -> Column:
    """A rate in ``[lo_bp, hi_bp)`` basis points as ``decimal(6,4)``.

    Rates are drawn on a grid of 1/10000 so money arithmetic stays decimal.
    """
    bp = draw(seed, salt, key, lo_bp, hi_bp - 1)
    return (bp.cast("decimal(10,0)") / F.lit(10000)).cast("decimal(6,4)")


def pick(seed: int, salt: str, key: Column, values: list[str]) -> Column:
    """One element of a short literal list, chosen by a draw."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, draw(seed, salt, key, 1, len(values)).cast("int"))
