"""How far two tables' distributions lie apart, column by column, at any number of rows.

The greatest distance between two cumulative shares needs all values in order. Equal values are counted
first, then dealt out by ranges of column and value. Each range runs up its own counts, and starts from
the totals of the ranges before it, so no task sorts or sees a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.numeric import finite
from tidewell.session import shared_dir


def _summaries(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    """(feature, value, n) counts of equal values; a missing value is NULL."""
    long = df.select(*(finite(c).alias(c) for c in columns)).unpivot([], list(columns), "feature", "value")
    zero = F.lit(0).cast("long")
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")).select(
        "feature", "value", *(F.col("n").alias(s) if s == side else zero.alias(s) for s in ("a", "b")))


def distribution_shift(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare ``columns`` of ``b`` with those of ``a``, one row per column.

    Returns feature, missing_a and missing_b (shares of rows without a finite value, NULL for an empty
    table), ks (greatest difference of the shares of values up to any number) and mean_shift (in
    population deviations of ``a``, or in plain units where that is 0). ks and mean_shift are NULL where
    a side has no value.
    """
    spark = a.sparkSession
    shared_dir(spark)
    counts = _summaries(a, columns, "a").union(_summaries(b, columns, "b")).groupBy("feature", "value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")).checkpoint()
    value, has = F.col("value"), F.col("value").isNotNull()
    sums = {side: F.sum(F.when(has, F.col(side))) for side in "ab"}
    totals = counts.groupBy("feature").agg(
        *(F.coalesce(sums[s], F.lit(0)).alias(f"n_{s}") for s in "ab"), *(F.sum(s).alias(f"rows_{s}") for s in "ab"),
        *(F.try_divide(F.sum(value * F.col(s)), sums[s].cast("double")).alias(f"mean_{s}") for s in "ab"),
        F.min(F.when(F.col("a") > 0, value)).alias("low"), F.max(F.when(F.col("a") > 0, value)).alias("high"))
    # One row per column from here on.
    names = spark.createDataFrame([(c,) for c in columns], "feature string")
    totals = names.join(totals, "feature", "left").checkpoint()
    centred = counts.where(has).join(F.broadcast(totals), "feature")
    spread = centred.groupBy("feature").agg(
        F.sqrt(F.try_divide(F.sum(F.pow(value - F.col("mean_a"), 2) * F.col("a")), F.sum("a").cast("double"))).alias("dev"))

    dealt = counts.where(has).repartitionByRange("feature", "value").sortWithinPartitions("feature", "value")
    dealt = dealt.withColumn("part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy("feature", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("feature", "part", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"before_{s}") for s in "ab"))
    upto = Window.partitionBy("feature", "part").orderBy("value")
    share = {s: (F.col(f"before_{s}") + F.col(f"upto_{s}")) / F.col(f"n_{s}") for s in "ab"}
    ks = (dealt.select("feature", "part", *(F.sum(s).over(upto).alias(f"upto_{s}") for s in "ab"))
          .join(parts, ["feature", "part"]).join(F.broadcast(totals.where("n_a > 0 AND n_b > 0")), "feature")
          .groupBy("feature").agg(F.max(F.abs(share["a"] - share["b"])).alias("ks")))
    scale = F.when((F.col("low") == F.col("high")) | (F.col("dev") == 0), F.lit(1.0)).otherwise(F.col("dev"))
    missing = [F.try_divide((F.col(f"rows_{s}") - F.col(f"n_{s}")).cast("double"), F.col(f"rows_{s}").cast("double")).alias(f"missing_{s}")
               for s in "ab"]
    return totals.join(spread, "feature", "left").join(ks, "feature", "left").select(
        "feature", *missing, "ks", ((F.col("mean_b") - F.col("mean_a")) / scale).alias("mean_shift"))
