"""Jobs over long tables: bounded tasks, short windows and no shuffle of what they compute."""

import datetime as dt

import numpy as np
import pandas as pd

from tidewell.operators.indicators import add_zscore
from tidewell.operators.reshape import CELLS_PER_TASK, spread
from tidewell.spec import FEED


def test_tasks_grow_with_the_table(spark):
    rows = spark.range(10)
    assert spread(rows, ["id"], 4, rows=25 * CELLS_PER_TASK).rdd.getNumPartitions() == 100
    assert spread(rows, ["id"], 4).rdd.getNumPartitions() <= 8


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def daily(spark, values, series=1):
    """Made-up deliveries of consecutive days."""
    day = dt.date(2020, 1, 1)
    rows = [(s, day + dt.timedelta(i), dt.datetime(2020, 1, 1) + dt.timedelta(i), v, 1.0)
            for s in range(series) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id long, Dates date, received_at timestamp_ntz, a double, ToPredict double")


def test_zscores_join_short_frames_and_equal_direct_ones(spark):
    x = np.random.default_rng(1).normal(1e6, 1.0, 260)
    x[100:170] = 5.0
    values = [None if i in (30, 31, 220) else float(v) for i, v in enumerate(x)]
    out = add_zscore(daily(spark, values), FEED, "a")
    assert "-62" not in plan(out)
    got, s = out.orderBy("Dates").toPandas(), pd.Series(values, dtype=float)
    for n in (5, 21, 63):
        frames = s.rolling(n)
        parts = [w.to_numpy() if len(w) == n else np.array([np.nan]) for w in frames]
        want = [np.nan if np.isnan(w).any() else 0.0 if np.ptp(w) == 0 else (w[-1] - w.mean()) / (w.std(ddof=1) + 1e-8)
                for w in parts]
        assert np.allclose(got[f"zscore_{n}d"].to_numpy(float), want, rtol=1e-7, atol=1e-9, equal_nan=True)
