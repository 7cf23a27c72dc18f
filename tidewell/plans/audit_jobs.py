"""Jobs that judge the delivered feed: drift, gaps, revisions, and what was known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.audit import audit_feed, known_at, revisions
from tidewell.operators.drift import distribution_shift
from tidewell.operators.validation import date_positions, fold_bounds
from tidewell.plans.common import indicator_names, training_rows, wide_feed
from tidewell.sources.tables import TEST, TRAIN, read_table
from tidewell.spec import FEED


def feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each indicator of the test feed has moved from the training feed."""
    columns = indicator_names(read_table(spark, root, TRAIN))
    shift = distribution_shift(wide_feed(spark, root, TRAIN, columns), wide_feed(spark, root, TEST, columns), columns)
    return shift.withColumnsRenamed({"missing_a": "missing_train", "missing_b": "missing_test"})


def feed_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, copies, revisions, missing cells and delays of every series of the training feed."""
    df = read_table(spark, root, TRAIN)
    return audit_feed(df, FEED, indicator_names(df))


def point_in_time_folds_job(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Training rows of every evaluation fold as they were known when its validation began."""
    columns = indicator_names(read_table(spark, root, TRAIN))
    rows = training_rows(spark, root, columns)
    dates = date_positions(rows).cache()
    n = dates.count()
    begins = []
    if n > folds:
        starts = [f.start for f in fold_bounds(n, folds)]
        begins = [r.Dates for r in dates.where(F.col("pos").isin(starts)).orderBy("pos").collect()]
    return known_at(rows, FEED, begins).select(
        "fold", *FEED.row_key, F.array(*columns).alias("features"), "ToPredict")


def revision_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a later delivery changed, in both feeds."""
    logs = []
    for source, name in (("train", TRAIN), ("test", TEST)):
        df = read_table(spark, root, name)
        columns = [*indicator_names(df), *(["ToPredict"] if name == TRAIN else [])]
        logs.append(revisions(wide_feed(spark, root, name), FEED, columns).select(F.lit(source).alias("source"), "*"))
    return logs[0].union(logs[1])
