"""Equal columns, constant series and late deliveries."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np

from tidewell.operators.diagnostics import pacf
from tidewell.operators.profile import corr_matrix, high_corr_pairs
from tidewell.spec import FEED, SeriesSpec
from tidewell.streaming.feed_stream import start_ingest_dedup


def test_equal_scaled_and_negated_columns_are_no_high_pairs(spark):
    x = np.random.default_rng(3).normal(size=300)
    rows = [tuple(map(float, r)) for r in zip(x, x, 3.3 * x, -x)]
    corr = corr_matrix(spark.createDataFrame(rows, "a double, b double, c double, d double"), ["a", "b", "c", "d"])
    assert high_corr_pairs(corr).count() == 0


def test_constant_series_has_no_partial_autocorrelation(spark):
    df = spark.createDataFrame([(1, i, 0.1) for i in range(70)], "s long, t int, y double")
    assert all(r.pacf is None for r in pacf(df, SeriesSpec(keys=("s",), time="t", tiebreak=())).collect())


def test_stream_keeps_late_deliveries(spark, tmp_path):
    schema = "series_id long, Dates date, received_at timestamp"
    for day in [10, 20, 28, 12, 30, 12]:
        row = [(1, date(2024, 1, min(day, 28)), datetime(2024, 1, day))]
        spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    query = start_ingest_dedup(spark, str(tmp_path / "landing"), spark.read.parquet(str(tmp_path / "landing")).schema,
                               str(tmp_path / "out"), str(tmp_path / "state"), FEED)
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
