"""Cleaning: whole-row deduplication, non-finite values, forward, backward and constant fills.

The fills follow the feature job's order: non-finite values become missing, then each value is
carried forward without limit, then taken from the next known value, and what is still
missing becomes 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.numeric import col, finite
from tidewell.spec import SeriesSpec


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal to another row in every column (or in ``subset``, when the table promises
    that rows equal there are copies). NULL equals NULL and NaN equals NaN; a repeated
    series-day with other values stays."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def drop_copies(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Drop repeated deliveries of a feed whose rows equal in (keys, time, tie-breakers) are copies.

    Comparing the row key instead of every column hashes three columns instead of all of them
    and gives the same rows under that promise.
    """
    return df.dropDuplicates(spec.row_key)


def inf_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn NaN, +Infinity and -Infinity into NULL in ``columns``; other columns unchanged."""
    wanted = set(columns)
    return df.select(*[finite(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def forward_fill(x: str | Column, spec: SeriesSpec) -> Column:
    """Latest non-NULL value at or before this row of the series."""
    return F.last(col(x), ignorenulls=True).over(spec.running())


def backward_fill(x: str | Column, spec: SeriesSpec) -> Column:
    """Earliest non-NULL value at or after this row of the series.

    Computed as a running frame over the reversed order, which is linear, instead of a frame
    reaching to the end of the series, which Spark re-evaluates per row.
    """
    rev = (Window.partitionBy(*spec.partition)
           .orderBy(*[F.col(c).desc() for c in spec.order])
           .rowsBetween(Window.unboundedPreceding, 0))
    return F.last(col(x), ignorenulls=True).over(rev)


def fill_constant(x: str | Column, value: float = 0.0) -> Column:
    return F.coalesce(col(x), F.lit(float(value)))


def fill_gaps(df: DataFrame, x: str, spec: SeriesSpec, out: str | None = None,
              backfill: bool = True) -> DataFrame:
    """Forward fill, then backward fill (unless ``backfill`` is False), then 0, of a finite column.

    With ``backfill=False`` the result of a row depends only on earlier rows, which keeps
    features free of look-ahead.
    """
    out = out or x
    filled = df.select("*", forward_fill(x, spec).alias("_ff"))
    if backfill:
        filled = filled.select("*", backward_fill("_ff", spec).alias("_bf"))
        value = F.coalesce("_ff", "_bf", F.lit(0.0))
    else:
        value = F.coalesce("_ff", F.lit(0.0))
    keep = [c for c in df.columns if c != out]
    return filled.select(*keep, value.alias(out))
