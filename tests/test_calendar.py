"""Calendar jobs against restating SQL, and hand-checked calendar edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_frames_match, run_sql, spark_pdf
from tidewell.functions.calendar import (
    calendar_parts,
    nth_weekday_after,
    period_boundary_flags,
)
from tidewell.plans import calendar_jobs as C

KEY = ["series_id", "Dates", "received_at"]

CASES = [
    (C.calendar_parts_job, C.CALENDAR_PARTS_SQL, KEY),
    (C.period_boundary_flags_job, C.PERIOD_BOUNDARY_FLAGS_SQL, KEY),
    (C.seasonal_flags_job, C.SEASONAL_FLAGS_SQL, KEY),
    (C.calendar_fourier_job, C.CALENDAR_FOURIER_SQL, KEY),
    (C.cyclical_encode_job, C.CYCLICAL_ENCODE_SQL, KEY),
    (C.trading_day_of_year_job, C.TRADING_DAY_OF_YEAR_SQL, KEY),
    (C.trading_day_of_month_job, C.TRADING_DAY_OF_MONTH_SQL, KEY),
    (C.time_features_job, C.TIME_FEATURES_SQL, KEY),
    (C.trading_calendar_features_job, C.TRADING_CALENDAR_FEATURES_SQL, KEY),
    (C.business_day_range_job, C.BUSINESS_DAY_RANGE_SQL, ["series_id", "step"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_matches_restating_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    assert_frames_match(spark_pdf(job(spark, root)), run_sql(root, sql), key)


def test_calendar_edges(spark):
    days = [dt.date(2020, 2, 29), dt.date(2021, 1, 1), dt.date(2024, 3, 29), dt.date(2024, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = {**calendar_parts("d"), **period_boundary_flags("d")}
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert rows[0]["is_month_end"] == 1
    assert rows[1]["week"] == 53
    assert rows[2]["is_quarter_end"] == 0 and rows[2]["weekday"] == 4
    assert rows[3]["week"] == 1


def test_nth_weekday_after_skips_weekends(spark):
    starts = [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8)]
    df = spark.createDataFrame([(d, n) for d in starts for n in range(1, 12)], "d date, n int")
    got = df.select("d", "n", nth_weekday_after("d", "n").alias("x")).collect()
    for r in got:
        cur, k = r["d"], 0
        while k < r["n"]:
            cur += dt.timedelta(days=1)
            if cur.weekday() < 5:
                k += 1
        assert r["x"] == cur, (r["d"], r["n"], r["x"], cur)
    assert df.select(F.lit(1)).count() == 44
