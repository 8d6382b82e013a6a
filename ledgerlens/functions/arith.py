"""Null-safe arithmetic helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Double ratio; null for a zero or null denominator or a non-finite result."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    ratio = F.try_divide(num, den)
    finite = ~(F.isnan(ratio) | (F.abs(ratio) == F.lit(float("inf"))))
    return F.when((den != F.lit(0.0)) & finite, ratio)


def tolerance_mismatch(actual: Column | str, expected: Column | str, rel_tol: float = 0.02, abs_tol: float = 1.0) -> Column:
    """True when ``|actual - expected| > max(abs_tol, rel_tol * |expected|)``; false if either is null.

    Computed in exact decimals, so a line exactly on the tolerance is not a
    mismatch.  The expected value is narrowed to ``decimal(30,8)`` first so the
    product with the tolerance keeps every digit under Spark's decimal
    precision rules; a value too large for that keeps the wide type.
    """
    a = _col(actual)
    e = _col(expected)
    rel = F.lit(Decimal(str(rel_tol)))
    floor = F.lit(Decimal(str(abs_tol)))
    narrow = e.try_cast("decimal(30,8)")

    def over(exp: Column) -> Column:
        return F.abs(a - exp) > F.greatest(floor, rel * F.abs(exp))

    return F.coalesce(F.when(narrow.isNotNull(), over(narrow)).otherwise(over(e)), F.lit(False))


def day_difference(later: Column | str, earlier: Column | str) -> Column:
    """Signed whole calendar days between two dates; null if either is null."""
    return F.datediff(_col(later), _col(earlier))
