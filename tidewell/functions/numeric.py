"""Scalar column helpers for missing and non-finite values and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

EPS = 1e-8
"""Small constant added to denominators of ratios (band width, z-score, RSI, volatility ratio)."""


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, NULL for NULL, NaN, +Infinity and -Infinity."""
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


def is_missing(c: str | Column) -> Column:
    """True where the value is NULL or NaN (infinities are values)."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den != 0, num / den)


def safe_corr(x: Column, y: Column) -> Column:
    """Aggregate: Pearson r on rows where both are non-NULL; NULL below 2 rows or for a constant side.

    Spark's ``corr`` already restricts itself to complete pairs; the guards turn its
    constant-column case into NULL instead of NaN.
    """
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x)
    yy = F.when(both, y)
    sx = F.stddev_samp(xx)
    sy = F.stddev_samp(yy)
    return F.when((F.count(xx) >= 2) & (sx > 0) & (sy > 0),
                  F.covar_samp(xx, yy) / (sx * sy))
