"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revcast.functions.dates import as_col


def safe_divide(numerator, denominator) -> Column:
    """Null instead of an error or infinity when the denominator is 0 or null."""
    return F.try_divide(as_col(numerator), as_col(denominator))


def finite_or_null(value) -> Column:
    """NaN and infinities become null (they are not nulls in Spark)."""
    c = as_col(value).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def money(value, scale: int = 2, precision: int = 28) -> Column:
    """Round half away from zero, as SQL does, and fix the decimal type."""
    return F.round(as_col(value), scale).cast(f"decimal({precision},{scale})")


def half_even_ratio_sql(num: str, den: str) -> str:
    """SQL text of ``round_half_even(num / den)`` in exact integer arithmetic (den > 0)."""
    r = f"pmod({num}, {den})"
    q = f"(({num}) - {r}) div ({den})"
    return (
        f"({q} + CASE WHEN 2 * {r} > ({den}) THEN 1L "
        f"WHEN 2 * {r} = ({den}) THEN pmod({q}, 2L) ELSE 0L END)"
    )
