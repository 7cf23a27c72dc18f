"""Inputs shared by the jobs: the feed minus copies, in wide or long form, and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.numeric import finite
from tidewell.operators.clean import drop_copies
from tidewell.operators.reshape import long_series, numeric_columns
from tidewell.sources.tables import TRAIN, read_table
from tidewell.spec import FEED

LONG_KEY = [*FEED.row_key, "feature"]


def indicator_names(df: DataFrame) -> list[str]:
    """The indicator columns of a feed table (numeric, not key, not target)."""
    return numeric_columns(df, FEED)


def wide_feed(spark: SparkSession, root: str, name: str = TRAIN,
              columns: list[str] | None = None, by_series: bool = False) -> DataFrame:
    """A feed table minus repeated deliveries.

    Copies meet by their whole row key, which spreads the longest series over all tasks. With
    ``by_series`` the table is partitioned by series instead, so that the deduplication and later
    per-series windows share one shuffle.
    """
    df = read_table(spark, root, name)
    if columns is not None:
        df = df.select(*dict.fromkeys([*FEED.row_key, *columns]))
    return drop_copies(df.repartition(*FEED.keys) if by_series else df, FEED)


def long_feed(spark: SparkSession, root: str, name: str = TRAIN) -> DataFrame:
    """Indicators of a feed in long form, copies dropped, non-finite values NULL."""
    df = read_table(spark, root, name)
    return long_series(df, FEED, indicator_names(df))


def training_rows(spark: SparkSession, root: str, columns: list[str] | None = None,
                  by_series: bool = False) -> DataFrame:
    """train_days minus copies and minus rows whose target is NULL, NaN or infinite."""
    df = wide_feed(spark, root, TRAIN, None if columns is None else [*columns, "ToPredict"], by_series)
    return df.where(finite("ToPredict").isNotNull())


def target_series(spark: SparkSession, root: str) -> DataFrame:
    """(series_id, Dates, received_at, y) with y the finite target or NULL, copies dropped."""
    df = wide_feed(spark, root, TRAIN, ["ToPredict"], by_series=True)
    return df.select(*FEED.row_key, finite("ToPredict").alias("y"))


def with_pos(df: DataFrame) -> DataFrame:
    """Add ``i``, the 0-based row position in the series."""
    return df.select("*", (F.row_number().over(FEED.window()) - 1).alias("i"))
