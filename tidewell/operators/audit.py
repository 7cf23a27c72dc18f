"""What is missing, repeated, revised or late in a delivered feed, and what was known when."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.numeric import finite
from tidewell.spec import SeriesSpec


def weekdays_until(day: Column) -> Column:
    """Number of Mondays to Fridays from a fixed Monday to ``day``, itself included."""
    k = F.datediff(day, F.lit(date(1969, 12, 29)))
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)) + 1, F.lit(5))


def weekdays_between(first: Column, last: Column) -> Column:
    """Mondays to Fridays strictly between two dates."""
    return weekdays_until(F.date_sub(last, 1)) - weekdays_until(first)


def audit_feed(df: DataFrame, spec: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """One row per series: its span, gaps, copies, revisions, missing cells and longest delay.

    Gaps are read off neighbouring days, so no calendar is joined. A row on a weekend neither fills nor
    splits a gap. Rows that repeat a whole row count in repeated_rows only.
    """
    time_, received = spec.time, spec.tiebreak[0]
    missing = F.size(F.filter(F.array(*columns), lambda x: finite(x).isNull()))
    # Rows equal in their key are copies; a day's rows meet before a series' days do.
    rows = df.select(*spec.row_key, missing.alias("cells"), finite(spec.target).isNull().cast("int").alias("label"))
    rows = rows.groupBy(*spec.row_key).agg(F.count("*").alias("n"), F.first("cells").alias("cells"), F.first("label").alias("label"))
    days = rows.groupBy(*spec.keys, time_).agg(
        F.sum(F.col("n") - 1).alias("repeated"), F.count("*").alias("deliveries"), F.sum("cells").alias("cells"),
        F.sum("label").alias("labels"), F.max(F.datediff(F.to_date(received), time_)).alias("delay"))
    series = Window.partitionBy(*spec.keys)
    days = days.select("*", F.min(time_).over(series).alias("first"), F.max(time_).over(series).alias("last"))
    day, weekend = F.col(time_), F.weekday(time_) >= 5
    bound = F.when(~weekend | (day == F.col("first")) | (day == F.col("last")), day)
    days = days.select("*", weekend.alias("weekend"), F.when(bound.isNotNull(), weekdays_between(
        F.last(bound, ignorenulls=True).over(series.orderBy(time_).rowsBetween(Window.unboundedPreceding, -1)), day)).alias("gap"))
    return days.groupBy(*spec.keys).agg(
        F.first("first").alias("first_day"), F.first("last").alias("last_day"), F.count("*").alias("n_days"),
        F.count_if("weekend").alias("weekend_days"), F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("missing_weekdays"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"), F.sum("repeated").alias("repeated_rows"),
        F.count_if(F.col("deliveries") > 1).alias("revised_days"), F.sum("labels").alias("missing_labels"),
        F.sum("cells").cast("long").alias("missing_values"), F.max("delay").cast("long").alias("max_delay_days"))


def known_at(df: DataFrame, spec: SeriesSpec, moments: Sequence[date], out: str = "fold") -> DataFrame:
    """The latest delivery of every series-day known at each of the ascending ``moments``, numbered from 0.

    A row is known from the first midnight after both its day and its arrival, until a later delivery of
    the same day is. Rows are copied only to the moments at which they hold. ``df`` has no copies.
    """
    received = spec.tiebreak[0]
    known = F.greatest(F.col(spec.time).cast("timestamp_ntz"), F.col(received).cast("timestamp_ntz"))
    begins = [F.lit(datetime.combine(m, time())).cast("timestamp_ntz") for m in moments]
    first = sum(((begin <= known).cast("int") for begin in begins), F.lit(0))
    day = Window.partitionBy(*spec.keys, spec.time).orderBy(received)
    rows = df.withColumn("_from", first)
    rows = rows.withColumn("_until", F.coalesce(F.lead("_from").over(day), F.lit(len(moments))))
    held = F.when(F.col("_from") < F.col("_until"), F.sequence("_from", F.col("_until") - 1))
    return rows.select(F.explode(held).alias(out), *df.columns)


def revisions(df: DataFrame, spec: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """Every value that a delivery changed from the one before it of the same series-day.

    Returns the later delivery's key, column, old_value and new_value. ``df`` has no copies.
    """
    day = Window.partitionBy(*spec.keys, spec.time).orderBy(*spec.tiebreak)
    both = df.select(*spec.row_key, F.array(*columns).alias("new"), F.lag(F.array(*columns)).over(day).alias("old"))
    names = F.array(*map(F.lit, columns))
    changes = F.filter(F.arrays_zip(names.alias("column"), F.col("old").alias("old_value"), F.col("new").alias("new_value")),
                       lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return both.where("old IS NOT NULL").select(*spec.row_key, F.inline(changes))
