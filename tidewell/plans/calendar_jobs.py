"""Jobs deriving calendar features of every delivered row of the training feed.

They read only the three row-key columns of ``train_days``; the feed is hash-partitioned by
series once, and the deduplication and the per-year and per-month row counters reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.calendar import (
    CYCLE_PERIODS,
    calendar_fourier,
    calendar_parts,
    cyclical,
    period_boundary_flags,
    seasonal_flags,
)
from tidewell.operators.calendar import (
    TIME_FEATURES,
    TRADING_CALENDAR_FEATURES,
    add_time_features,
    add_trading_calendar_features,
    trading_day_of_month,
    forecast_horizon,
    trading_day_of_year,
)
from tidewell.plans.common import wide_feed
from tidewell.sources.tables import TRAIN, read_table
from tidewell.spec import FEED

KEY = FEED.row_key
HORIZON = 360
"""Forecast horizon in weekdays."""


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return wide_feed(spark, root, TRAIN, [])


def _rows_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The same rows, partitioned by series and year for counters that restart every year."""
    df = read_table(spark, root, TRAIN).select(*KEY).repartition(*FEED.keys, F.year("Dates"))
    return df.withColumn("row_year", F.year("Dates")).dropDuplicates([*KEY, "row_year"]).drop("row_year")


def _named(df: DataFrame, cols: dict) -> DataFrame:
    return df.select(*KEY, *[c.alias(n) for n, c in cols.items()])


def calendar_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return _named(_rows(spark, root), calendar_parts("Dates"))


def period_boundary_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return _named(_rows(spark, root), period_boundary_flags("Dates"))


def seasonal_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return _named(_rows(spark, root), seasonal_flags("Dates"))


def calendar_fourier_job(spark: SparkSession, root: str) -> DataFrame:
    return _named(_rows(spark, root), calendar_fourier("Dates"))


def cyclical_encode_job(spark: SparkSession, root: str) -> DataFrame:
    df = _rows_by_year(spark, root).select("*", trading_day_of_year(FEED).alias("fin_day_of_year"))
    parts = calendar_parts("Dates")
    cols = {}
    for name, period in CYCLE_PERIODS.items():
        x = F.col("fin_day_of_year") if name == "fin_day_of_year" else parts[name]
        cols.update(cyclical(x, period, name))
    return _named(df, cols)


def trading_day_of_year_job(spark: SparkSession, root: str) -> DataFrame:
    df = _rows_by_year(spark, root).select("*", trading_day_of_year(FEED).alias("t"))
    return df.select(*KEY, F.col("t").alias("fin_day_of_year"),
                     F.col("t").alias("trading_day_of_year"),
                     (F.col("t") / F.lit(260.0)).alias("trading_year_percentile"))


def trading_day_of_month_job(spark: SparkSession, root: str) -> DataFrame:
    df = _rows_by_year(spark, root).select("*", trading_day_of_month(FEED).alias("t"))
    return df.select(*KEY, F.col("t").alias("trading_day_of_month"),
                     F.when(F.col("t") <= 5, 1).otherwise(0).alias("is_first_week"),
                     F.when(F.col("t") >= 16, 1).otherwise(0).alias("is_last_week"))


def time_features_job(spark: SparkSession, root: str) -> DataFrame:
    return add_time_features(_rows_by_year(spark, root), FEED).select(*KEY, *TIME_FEATURES)


def trading_calendar_features_job(spark: SparkSession, root: str) -> DataFrame:
    df = add_trading_calendar_features(_rows_by_year(spark, root), FEED)
    return df.select(*KEY, *TRADING_CALENDAR_FEATURES)


def business_day_range_job(spark: SparkSession, root: str) -> DataFrame:
    """The 360 weekdays after each series' last training day."""
    last = read_table(spark, root, TRAIN).groupBy("series_id").agg(F.max("Dates").alias("Dates"))
    return forecast_horizon(last, ["series_id"])


# Restating SQL (DuckDB).

_BASE = 'WITH base AS (SELECT DISTINCT series_id, "Dates", received_at FROM train_days)'
_K = 'series_id, "Dates", received_at'
_TDY = ('CAST(row_number() OVER (PARTITION BY series_id, year("Dates") '
        'ORDER BY "Dates", received_at) AS INTEGER)')
_TDM = ('CAST(row_number() OVER (PARTITION BY series_id, year("Dates"), month("Dates") '
        'ORDER BY "Dates", received_at) AS INTEGER)')


def _cyc(expr: str, p: int, name: str) -> str:
    return (f"sin(2 * pi() * ({expr}) / {p}.0) AS {name}_sin, "
            f"cos(2 * pi() * ({expr}) / {p}.0) AS {name}_cos")


_FLAGS = """CASE WHEN day("Dates") = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN "Dates" = last_day("Dates") THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN day("Dates") = 1 AND month("Dates") IN (1, 4, 7, 10) THEN 1 ELSE 0 END
         AS is_quarter_start,
       CASE WHEN "Dates" = last_day("Dates") AND month("Dates") IN (3, 6, 9, 12) THEN 1 ELSE 0 END
         AS is_quarter_end"""

_SEASONAL = """CASE WHEN isodow("Dates") = 1 THEN 1 ELSE 0 END AS is_monday,
       CASE WHEN isodow("Dates") = 5 THEN 1 ELSE 0 END AS is_friday,
       CASE WHEN month("Dates") = 1 THEN 1 ELSE 0 END AS is_january,
       CASE WHEN month("Dates") = 12 THEN 1 ELSE 0 END AS is_december,
       CASE WHEN month("Dates") IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS is_quarter_end_month"""

_CYCLES = ", ".join([_cyc('isodow("Dates") - 1', 5, "weekday"), _cyc('day("Dates")', 21, "day"),
                     _cyc("fdy", 260, "fin_day_of_year"), _cyc('weekofyear("Dates")', 52, "week"),
                     _cyc('month("Dates")', 12, "month"), _cyc('quarter("Dates")', 4, "quarter")])

CALENDAR_PARTS_SQL = f"""{_BASE}
SELECT {_K}, CAST(year("Dates") AS INTEGER) AS year, CAST(month("Dates") AS INTEGER) AS month,
       CAST(day("Dates") AS INTEGER) AS day, CAST(isodow("Dates") - 1 AS INTEGER) AS weekday,
       CAST(quarter("Dates") AS INTEGER) AS quarter, CAST(weekofyear("Dates") AS INTEGER) AS week
FROM base"""

PERIOD_BOUNDARY_FLAGS_SQL = f"""{_BASE}
SELECT {_K}, {_FLAGS} FROM base"""

SEASONAL_FLAGS_SQL = f"""{_BASE}
SELECT {_K}, {_SEASONAL} FROM base"""

CALENDAR_FOURIER_SQL = f"""{_BASE},
f AS (SELECT *, (dayofyear("Dates") - 1) / dayofyear(make_date(year("Dates"), 12, 31)) AS f
      FROM base)
SELECT {_K}, {", ".join(f"sin(2 * pi() * {k} * f) AS fourier_sin_{k}, "
                        f"cos(2 * pi() * {k} * f) AS fourier_cos_{k}" for k in range(1, 7))}
FROM f"""

CYCLICAL_ENCODE_SQL = f"""{_BASE},
c AS (SELECT *, {_TDY} AS fdy FROM base)
SELECT {_K}, {_CYCLES} FROM c"""

TRADING_DAY_OF_YEAR_SQL = f"""{_BASE},
c AS (SELECT *, {_TDY} AS t FROM base)
SELECT {_K}, t AS fin_day_of_year, t AS trading_day_of_year, t / 260.0 AS trading_year_percentile
FROM c"""

TRADING_DAY_OF_MONTH_SQL = f"""{_BASE},
c AS (SELECT *, {_TDM} AS t FROM base)
SELECT {_K}, t AS trading_day_of_month, CASE WHEN t <= 5 THEN 1 ELSE 0 END AS is_first_week,
       CASE WHEN t >= 16 THEN 1 ELSE 0 END AS is_last_week
FROM c"""

TIME_FEATURES_SQL = f"""{_BASE},
c AS (SELECT *, {_TDY} AS fdy FROM base)
SELECT {_K}, CAST(year("Dates") AS INTEGER) AS year, {_FLAGS}, fdy AS fin_day_of_year, {_CYCLES}
FROM c"""

TRADING_CALENDAR_FEATURES_SQL = f"""{_BASE},
c AS (SELECT *, {_TDM} AS tdm, {_TDY} AS tdy FROM base)
SELECT {_K}, CAST(day("Dates") AS INTEGER) AS day_of_month, tdm AS trading_day_of_month,
       CASE WHEN tdm <= 5 THEN 1 ELSE 0 END AS is_first_week,
       CASE WHEN tdm >= 16 THEN 1 ELSE 0 END AS is_last_week, {_SEASONAL},
       tdy AS trading_day_of_year, tdy / 260.0 AS trading_year_percentile
FROM c"""

BUSINESS_DAY_RANGE_SQL = """WITH last AS (SELECT series_id, max("Dates") AS l FROM train_days GROUP BY 1),
days AS (
  SELECT series_id, CAST(d AS DATE) AS d
  FROM last, LATERAL unnest(generate_series(l + 1, l + 600, INTERVAL 1 DAY)) AS g(d)
  WHERE isodow(d) < 6),
numbered AS (SELECT series_id, CAST(row_number() OVER (PARTITION BY series_id ORDER BY d)
                    AS INTEGER) AS step, d FROM days)
SELECT series_id, step, d AS "Dates" FROM numbered WHERE step <= 360"""
