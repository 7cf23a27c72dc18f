"""Hand-computed cases for the row-counting semantics of the indicators and fills.

All inputs are small made-up series built by the test.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewell.operators.clean import backward_fill, forward_fill
from tidewell.operators.indicators import (
    add_direction,
    add_log_diff,
    add_returns,
    add_rolling,
    add_rsi,
    add_streak,
    add_up_down,
    add_volatility,
    add_zscore,
)
from tidewell.operators.profile import prune_decisions
from tidewell.spec import SeriesSpec

SPEC = SeriesSpec(keys=("series",), time="ts", tiebreak=(), target=None)


def series(spark, values, name="s"):
    rows = [(name, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, ts int, value double")


def col(df, name):
    return [r[name] for r in df.orderBy("ts").select(name).collect()]


def test_ramp(spark):
    df = series(spark, range(1, 71))
    assert col(add_rolling(df, SPEC, windows=(3,), std=False), "roll_mean_3")[:4] == [None, None, 2.0, 3.0]
    rsi = col(add_rsi(df, SPEC), "rsi_14")
    assert all(v is None for v in rsi[:13]) and 99.9 < rsi[13] < 100.0
    up = col(add_up_down(df, SPEC), "up_days")
    assert up[:4] == [0, 0, 0, 1]
    vol = col(add_volatility(df, SPEC, windows=(63,)), "volatility_63d")
    assert all(v is None for v in vol[:63]) and vol[63] is not None


def test_flat(spark):
    df = series(spark, [0.1] * 70)
    assert col(add_rsi(df, SPEC), "rsi_14")[13:16] == [0.0, 0.0, 0.0]
    z = col(add_zscore(df, SPEC), "zscore_5d")
    assert z[4:] == [0.0] * 66
    assert col(add_streak(df, SPEC), "streak")[:4] == [1, 2, 2, 2]


def test_zigzag_direction_and_streak(spark):
    df = series(spark, [1, 2, 3, 2, 2, 5])
    assert col(add_direction(df, SPEC), "direction") == [None, 1, 1, -1, 0, 1]
    assert col(add_streak(df, SPEC), "streak") == [1, 2, 2, 3, 4, 5]


def test_signed_changes(spark):
    df = series(spark, [2, 0, 3, -1, 4])
    pct = col(add_returns(df, SPEC), "pct_change_1")
    assert pct[0] is None and pct[1] == -1.0 and pct[2] is None
    assert math.isclose(pct[3], -4 / 3) and pct[4] == -5.0
    ld = col(add_log_diff(df, SPEC), "log_diff")
    assert [v is None for v in ld] == [True, False, False, True, True]


def test_gap_fills(spark):
    df = series(spark, [None, 1, None, None, 4, None])
    ff = df.select("*", forward_fill("value", SPEC).alias("ff"))
    out = ff.select("*", backward_fill("ff", SPEC).alias("bf")).orderBy("ts").collect()
    filled = [r["ff"] if r["ff"] is not None else r["bf"] for r in out]
    assert filled == [1.0, 1.0, 1.0, 1.0, 4.0, 4.0]


def test_prune_modes(spark):
    corr = spark.createDataFrame(
        [("a", "b", 0.95, 0.95), ("b", "a", 0.95, 0.95), ("a", "c", 0.1, 0.1), ("c", "a", 0.1, 0.1),
         ("b", "c", 0.2, 0.2), ("c", "b", 0.2, 0.2)],
        "col_a string, col_b string, corr double, corr_abs double")
    both = {r["column"]: r["dropped"] for r in prune_decisions(corr, ["a", "b", "c"]).collect()}
    first = {r["column"]: r["dropped"]
             for r in prune_decisions(corr, ["a", "b", "c"], mode="keep_first").collect()}
    assert both == {"a": True, "b": True, "c": False}
    assert first == {"a": False, "b": True, "c": False}
