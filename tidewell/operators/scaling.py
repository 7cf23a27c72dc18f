"""Standard scaling fitted on training rows only: per-column mean and population deviation.

Statistics are one row per column, so the table joined back to the data is bounded by the
table's width and is broadcast; the data itself never shuffles for scaling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_scaler(long: DataFrame, column: str = "column", value: str = "value") -> DataFrame:
    """(column, n, mean, scale) over non-NULL values; scale is the population deviation, or 1
    when it is 0; both NULL for a column without values."""
    v = F.col(value)
    stats = long.groupBy(column).agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                                     F.stddev_pop(v).alias("_sd"), F.min(v).alias("_lo"),
                                     F.max(v).alias("_hi"))
    flat = (F.col("_lo") == F.col("_hi")) | (F.col("_sd") == 0)
    scale = F.when(F.col("n") > 0, F.when(flat, F.lit(1.0)).otherwise(F.col("_sd")))
    return stats.select(F.col(column).alias("column"), "n", "mean", scale.alias("scale"))


def scale_long(long: DataFrame, stats: DataFrame, feature: str = "feature",
               value: str = "value", out: str = "scaled") -> DataFrame:
    """(x - mean) / scale with the statistics of each row's column (a broadcast hash join)."""
    s = stats.select(F.col("column").alias("_col"), F.col("mean").alias("_mean"),
                     F.col("scale").alias("_scale"))
    joined = long.join(F.broadcast(s), F.col(feature) == F.col("_col"), "left")
    scaled = (F.col(value) - F.col("_mean")) / F.col("_scale")
    return joined.select(*long.columns, scaled.alias(out))


def scale_column(x: str | Column, mean: float, scale: float) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return (c - F.lit(mean)) / F.lit(scale)


def unscale_column(x: str | Column, mean: float, scale: float) -> Column:
    """Back to original units: x * scale + mean."""
    c = F.col(x) if isinstance(x, str) else x
    return c * F.lit(scale) + F.lit(mean)
