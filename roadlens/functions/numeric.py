"""Numeric column expressions that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: splits a double into two halves of 26 significant bits each
# (Dekker 1971, "A floating-point technique for extending the available
# precision").
_SPLITTER = 134217729.0
# Above 2**52 every double is an integer, so scaling cannot leave a fraction.
_EXACT_LIMIT = 4503599627370496.0


def round_exact(col: Column | str, places: int) -> Column:
    """Correctly round the exact binary value of a double to ``places`` decimals.

    Ties that are exact in binary go to even. This is the rounding of Python's
    ``round(x, n)``; Spark's ``round``/``bround`` instead round the scaled
    product, which is itself rounded, and disagree on values near a half step.

    The product ``x * 10**n`` is computed together with its rounding error
    (Dekker's exact product), so a product that lands on ``.5`` is sent up or
    down by the sign of the error, and only an error-free ``.5`` is a true tie.
    """
    x = F.col(col) if isinstance(col, str) else col
    x = x.cast("double")
    k = float(10 ** places)
    p = x * F.lit(k)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(k) - p) + lo * F.lit(k)
    base = F.floor(p).cast("double")
    tie = (p - base) == F.lit(0.5)
    scaled = (
        F.when(tie & (err > 0), base + F.lit(1.0))
        .when(tie & (err < 0), base)
        .otherwise(F.rint(p))
    )
    finite_small = F.abs(p) < F.lit(_EXACT_LIMIT)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        finite_small, scaled / F.lit(k)
    ).otherwise(x)


def positive_zero(col: Column) -> Column:
    """Map -0.0 to 0.0 so both land in one group; other values unchanged."""
    return F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(col)


def safe_ratio(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """numerator / denominator, or ``default`` when the denominator is 0 or null."""
    ratio = numerator.cast("double") / denominator.cast("double")
    fallback = F.lit(default).cast("double")
    return F.when(denominator.isNull() | (denominator == 0), fallback).otherwise(ratio)


def percent(part: Column, whole: Column, default: float | None = 0.0) -> Column:
    """100 * part / whole, or ``default`` when whole is 0."""
    return F.when(whole == 0, F.lit(default).cast("double")).otherwise(
        F.lit(100.0) * part.cast("double") / whole.cast("double")
    )
