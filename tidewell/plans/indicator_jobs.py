"""Jobs producing per-indicator window features of the training feed, in long form.

Every job reads ``train_days`` below ``root``, drops repeated deliveries, unpivots the 133
indicators and computes its features with windows partitioned by (series_id, feature), ordered
by Dates then received_at. One shuffle feeds the deduplication and all windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.clean import backward_fill, fill_constant, forward_fill
from tidewell.operators.ewm import add_ewm, add_macd
from tidewell.operators.indicators import (
    add_bollinger,
    add_diff,
    add_direction,
    add_lags,
    add_log_diff,
    add_rate_of_change,
    add_returns,
    add_rolling,
    add_rsi,
    add_streak,
    add_up_down,
    add_volatility,
    add_zscore,
)
from tidewell.plans.common import LONG_KEY, long_feed
from tidewell.plans.sql_common import LONG_FEED, WIN, mean_sql, std_sql, trailing
from tidewell.spec import LONG


def _out(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*LONG_KEY, *cols)


def rsi_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_rsi(long_feed(spark, root), LONG), "rsi_14")


def bollinger_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_bollinger(long_feed(spark, root), LONG), "bb_upper", "bb_lower", "bb_width")


def zscore_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_zscore(long_feed(spark, root), LONG), "zscore_5d", "zscore_21d", "zscore_63d")


def rolling_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_rolling(long_feed(spark, root), LONG, std=False), "roll_mean_3", "roll_mean_5")


def rolling_std_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_rolling(long_feed(spark, root), LONG, mean=False), "roll_std_3", "roll_std_5")


def lag_features_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_lags(long_feed(spark, root), LONG), "lag_1", "lag_2", "lag_5")


def diff_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_diff(long_feed(spark, root), LONG), "diff")


def direction_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_direction(long_feed(spark, root), LONG), "direction")


def streak_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_streak(long_feed(spark, root), LONG), "streak")


def up_down_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_up_down(long_feed(spark, root), LONG), "up_days", "down_days")


def pct_change_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_returns(long_feed(spark, root), LONG), "pct_change_1")


def log_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_log_diff(long_feed(spark, root), LONG), "log_diff")


def rate_of_change_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_rate_of_change(long_feed(spark, root), LONG), "roc_5", "roc_21")


def volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_volatility(long_feed(spark, root), LONG),
                "volatility_5d", "volatility_21d", "volatility_63d")


def volatility_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    df = add_volatility(long_feed(spark, root), LONG, ratios=True, levels=False)
    return _out(df, "vol_ratio_5_21", "vol_ratio_21_63")


def ewm_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_ewm(long_feed(spark, root), LONG, "value", 12.0, "ewm_12"), "ewm_12")


def macd_job(spark: SparkSession, root: str) -> DataFrame:
    return _out(add_macd(long_feed(spark, root), LONG), "macd", "macd_signal")


def forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    df = long_feed(spark, root)
    return df.select(*LONG_KEY, forward_fill("value", LONG).alias("value"))


def backward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    df = long_feed(spark, root)
    return df.select(*LONG_KEY, backward_fill("value", LONG).alias("value"))


def fill_zero_job(spark: SparkSession, root: str) -> DataFrame:
    df = long_feed(spark, root)
    return df.select(*LONG_KEY, fill_constant("value").alias("value"))


def clean_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Non-finite to NULL, forward fill, backward fill, then 0: never NULL."""
    df = long_feed(spark, root)
    ff = df.select("*", forward_fill("value", LONG).alias("_ff"))
    bf = ff.select("*", backward_fill("_ff", LONG).alias("_bf"))
    return bf.select(*LONG_KEY, F.coalesce("_ff", "_bf", F.lit(0.0)).alias("value"))


SNAPSHOT_ROWS = 21
"""Rows needed for the latest reading: the 21-row z-score is the longest window."""


def latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """RSI, Bollinger bands and 21-row z-score on each series' latest row, per indicator.

    Only the last 21 rows of each series can reach the latest reading, so the windows run on
    those rows alone; the cut is a window over the same partitioning, with no extra shuffle.
    """
    df = long_feed(spark, root)
    back = LONG.window().orderBy(F.col("Dates").desc(), F.col("received_at").desc())
    tail = (df.select("*", F.row_number().over(back).alias("_back"))
            .where(F.col("_back") <= SNAPSHOT_ROWS))
    feat = add_zscore(add_bollinger(add_rsi(tail, LONG), LONG), LONG, windows=(21,))
    last = feat.where(F.col("_back") == 1)
    return last.select("series_id", "feature", "Dates", "rsi_14", "bb_upper", "bb_lower",
                       "zscore_21d")


# Restating SQL (DuckDB) restating each job over the raw table, used by the tests.

_L = f"WITH {LONG_FEED}"
_K = 'series_id, "Dates", received_at, feature'
_RUN = f"({WIN} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_REST = f"({WIN} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
_FF = f"last_value(value IGNORE NULLS) OVER {_RUN}"
_DIR = f"CAST(sign(value - lag(value) OVER ({WIN})) AS INTEGER)"

RSI_SQL = f"""{_L},
d AS (SELECT *, value - lag(value) OVER ({WIN}) AS d FROM long),
g AS (SELECT *, CASE WHEN d > 0 THEN d ELSE 0.0 END AS gain,
             CASE WHEN d < 0 THEN -d ELSE 0.0 END AS loss FROM d)
SELECT {_K}, CASE WHEN count(*) OVER {trailing(14)} = 14 THEN 100.0 - 100.0 / (1.0 +
       avg(gain) OVER {trailing(14)} / (avg(loss) OVER {trailing(14)} + 1e-8)) END AS rsi_14
FROM g"""

BOLLINGER_SQL = f"""{_L},
m AS (SELECT *, {mean_sql('value', 20)} AS m, {std_sql('value', 20)} AS s FROM long)
SELECT {_K}, m + 2 * s AS bb_upper, m - 2 * s AS bb_lower,
       CASE WHEN m + 1e-8 <> 0 THEN ((m + 2 * s) - (m - 2 * s)) / (m + 1e-8) END AS bb_width
FROM m"""

ZSCORE_SQL = f"""{_L}
SELECT {_K}, {", ".join(
    f"CASE WHEN count(value) OVER {trailing(n)} = {n} THEN CASE WHEN min(value) OVER {trailing(n)}"
    f" = max(value) OVER {trailing(n)} THEN 0.0 ELSE (value - avg(value) OVER {trailing(n)}) / "
    f"(stddev_samp(value) OVER {trailing(n)} + 1e-8) END END AS zscore_{n}d" for n in (5, 21, 63))}
FROM long"""

ROLLING_MEAN_SQL = f"""{_L}
SELECT {_K}, {mean_sql('value', 3)} AS roll_mean_3, {mean_sql('value', 5)} AS roll_mean_5
FROM long"""

ROLLING_STD_SQL = f"""{_L}
SELECT {_K}, {std_sql('value', 3)} AS roll_std_3, {std_sql('value', 5)} AS roll_std_5
FROM long"""

LAG_FEATURES_SQL = f"""{_L}
SELECT {_K}, lag(value, 1) OVER ({WIN}) AS lag_1, lag(value, 2) OVER ({WIN}) AS lag_2,
       lag(value, 5) OVER ({WIN}) AS lag_5
FROM long"""

DIFF_SQL = f"""{_L}
SELECT {_K}, value - lag(value) OVER ({WIN}) AS diff FROM long"""

DIRECTION_SQL = f"""{_L}
SELECT {_K}, {_DIR} AS direction FROM long"""

STREAK_SQL = f"""{_L},
dd AS (SELECT *, {_DIR} AS dir FROM long),
ch AS (SELECT *, CASE WHEN dir = lag(dir) OVER ({WIN}) THEN 0 ELSE 1 END AS chg FROM dd)
SELECT {_K}, CAST(sum(chg) OVER {_RUN} AS BIGINT) AS streak FROM ch"""

UP_DOWN_SQL = f"""{_L},
dd AS (SELECT *, {_DIR} AS dir FROM long),
ll AS (SELECT *, lag(dir, 1) OVER ({WIN}) AS d1, lag(dir, 2) OVER ({WIN}) AS d2 FROM dd)
SELECT {_K},
       CASE WHEN dir = 1 AND d1 = 1 AND d2 = 1 THEN 1 ELSE 0 END AS up_days,
       CASE WHEN dir = -1 AND d1 = -1 AND d2 = -1 THEN 1 ELSE 0 END AS down_days
FROM ll"""

PCT_CHANGE_SQL = f"""{_L},
f AS (SELECT *, {_FF} AS f FROM long),
p AS (SELECT *, lag(f, 1) OVER ({WIN}) AS f1 FROM f)
SELECT {_K}, CASE WHEN f1 <> 0 THEN f / f1 - 1 END AS pct_change_1 FROM p"""

LOG_DIFF_SQL = f"""{_L},
lv AS (SELECT *, CASE WHEN value + 1e-6 > 0 THEN ln(value + 1e-6) END AS lv FROM long)
SELECT {_K}, lv - lag(lv) OVER ({WIN}) AS log_diff FROM lv"""

RATE_OF_CHANGE_SQL = f"""{_L},
f AS (SELECT *, {_FF} AS f FROM long),
p AS (SELECT *, lag(f, 5) OVER ({WIN}) AS f5, lag(f, 21) OVER ({WIN}) AS f21 FROM f)
SELECT {_K}, CASE WHEN f5 <> 0 THEN 100.0 * (f / f5 - 1) END AS roc_5,
       CASE WHEN f21 <> 0 THEN 100.0 * (f / f21 - 1) END AS roc_21 FROM p"""

_RETURNS = f"""{_L},
f AS (SELECT *, {_FF} AS f FROM long),
p AS (SELECT *, lag(f, 1) OVER ({WIN}) AS f1 FROM f),
r AS (SELECT *, CASE WHEN f1 <> 0 THEN f / f1 - 1 END AS r FROM p),
v AS (SELECT *, {", ".join(f"sqrt(252) * {std_sql('r', n)} AS v{n}" for n in (5, 21, 63))} FROM r)"""

VOLATILITY_SQL = f"""{_RETURNS}
SELECT {_K}, v5 AS volatility_5d, v21 AS volatility_21d, v63 AS volatility_63d FROM v"""

VOLATILITY_RATIO_SQL = f"""{_RETURNS}
SELECT {_K}, v5 / (v21 + 1e-8) AS vol_ratio_5_21, v21 / (v63 + 1e-8) AS vol_ratio_21_63 FROM v"""

FORWARD_FILL_SQL = f"""{_L}
SELECT {_K}, {_FF} AS value FROM long"""

BACKWARD_FILL_SQL = f"""{_L}
SELECT {_K}, first_value(value IGNORE NULLS) OVER {_REST} AS value FROM long"""

FILL_ZERO_SQL = f"""{_L}
SELECT {_K}, coalesce(value, 0.0) AS value FROM long"""

CLEAN_GAPS_SQL = f"""{_L}
SELECT {_K}, coalesce({_FF}, first_value(value IGNORE NULLS) OVER {_REST}, 0.0) AS value
FROM long"""

LATEST_SNAPSHOT_SQL = f"""{_L},
d AS (SELECT *, value - lag(value) OVER ({WIN}) AS d FROM long),
g AS (SELECT *, CASE WHEN d > 0 THEN d ELSE 0.0 END AS gain,
             CASE WHEN d < 0 THEN -d ELSE 0.0 END AS loss FROM d),
ind AS (
  SELECT *, CASE WHEN count(*) OVER {trailing(14)} = 14 THEN 100.0 - 100.0 / (1.0 +
         avg(gain) OVER {trailing(14)} / (avg(loss) OVER {trailing(14)} + 1e-8)) END AS rsi_14,
         {mean_sql('value', 20)} AS m, {std_sql('value', 20)} AS s,
         CASE WHEN count(value) OVER {trailing(21)} = 21 THEN CASE WHEN min(value) OVER
         {trailing(21)} = max(value) OVER {trailing(21)} THEN 0.0 ELSE (value - avg(value) OVER
         {trailing(21)}) / (stddev_samp(value) OVER {trailing(21)} + 1e-8) END END AS zscore_21d,
         row_number() OVER (PARTITION BY series_id, feature
                            ORDER BY "Dates" DESC, received_at DESC) AS back
  FROM g)
SELECT series_id, feature, "Dates", rsi_14, m + 2 * s AS bb_upper, m - 2 * s AS bb_lower,
       zscore_21d
FROM ind WHERE back = 1"""
