"""Jobs exploring the training target of every series: trend, lags, spectrum, smoothing, seasonality.

Each reads ``train_days`` (three key columns and the target), drops repeated deliveries and
turns non-finite targets into NULL; the table is hash-partitioned by series once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import diagnostics as D
from tidewell.operators import seasonal as S
from tidewell.plans.common import target_series
from tidewell.plans.sql_common import TARGET_FEED
from tidewell.spec import FEED

KEY = FEED.row_key


def linear_trend_job(spark: SparkSession, root: str) -> DataFrame:
    df = D.add_linear_trend(target_series(spark, root), FEED)
    return df.select(*KEY, "i", "slope", "intercept", "trend")


def lag_regression_job(spark: SparkSession, root: str) -> DataFrame:
    return D.lag_regression(target_series(spark, root), FEED)


def lag_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return D.lag_correlation(target_series(spark, root), FEED)


def standardize_series_job(spark: SparkSession, root: str) -> DataFrame:
    return D.add_standardized(target_series(spark, root), FEED).select(*KEY, "z")


def centered_moving_average_job(spark: SparkSession, root: str) -> DataFrame:
    return D.add_centered_mean(target_series(spark, root), FEED).select(*KEY, "cma_261")


def pacf_job(spark: SparkSession, root: str) -> DataFrame:
    return D.pacf(target_series(spark, root), FEED)


def periodogram_job(spark: SparkSession, root: str) -> DataFrame:
    return D.periodogram(target_series(spark, root), FEED)


def lowess_smooth_job(spark: SparkSession, root: str) -> DataFrame:
    return D.lowess_smooth(target_series(spark, root), FEED)


def seasonal_design_job(spark: SparkSession, root: str) -> DataFrame:
    return S.add_design(target_series(spark, root), FEED).select(*KEY, *S.REGRESSORS)


def seasonal_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return S.seasonal_fit(target_series(spark, root), FEED)


def seasonal_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return S.seasonal_forecast(target_series(spark, root), FEED)


# Restating SQL (DuckDB).

_T = f"WITH {TARGET_FEED}"
_K = 'series_id, "Dates", received_at'

LINEAR_TREND_SQL = f"""{_T},
s AS (SELECT series_id, count(y) AS n, regr_slope(y, i) AS b, regr_intercept(y, i) AS a
      FROM tgt GROUP BY 1)
SELECT {_K}, CAST(i AS BIGINT) AS i, CASE WHEN n >= 2 THEN b END AS slope,
       CASE WHEN n >= 2 THEN a END AS intercept, CASE WHEN n >= 2 THEN a + b * i END AS trend
FROM tgt JOIN s USING (series_id)"""

_LAGS = """, l0 AS (
  SELECT series_id, y, lag(y, 1) OVER w AS x1, lag(y, 2) OVER w AS x2, lag(y, 3) OVER w AS x3,
         lag(y, 4) OVER w AS x4, lag(y, 5) OVER w AS x5, lag(y, 6) OVER w AS x6
  FROM tgt WINDOW w AS (PARTITION BY series_id ORDER BY "Dates", received_at)),
l AS (
  SELECT series_id, k AS lag, y,
         CASE k WHEN 1 THEN x1 WHEN 2 THEN x2 WHEN 3 THEN x3 WHEN 4 THEN x4 WHEN 5 THEN x5
                WHEN 6 THEN x6 END AS x
  FROM l0, (SELECT unnest(range(1, {top})) AS k)),
p AS (SELECT * FROM l WHERE x IS NOT NULL AND y IS NOT NULL),
ks AS (SELECT DISTINCT series_id, k AS lag FROM tgt, (SELECT unnest(range(1, {top})) AS k))"""

LAG_REGRESSION_SQL = f"""{_T}{_LAGS.format(top=4)},
r AS (SELECT series_id, lag, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
             min(x) < max(x) AS varies FROM p GROUP BY 1, 2)
SELECT series_id, CAST(lag AS INTEGER) AS lag, CAST(coalesce(n, 0) AS BIGINT) AS n_pairs,
       CASE WHEN n >= 2 AND varies THEN b END AS slope,
       CASE WHEN n >= 2 AND varies THEN a END AS intercept
FROM ks LEFT JOIN r USING (series_id, lag)"""

LAG_CORRELATION_SQL = f"""{_T}{_LAGS.format(top=7)},
r AS (SELECT series_id, lag, count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx,
             stddev_samp(y) AS sy, min(x) < max(x) AND min(y) < max(y) AS varies
      FROM p GROUP BY 1, 2)
SELECT series_id, CAST(lag AS INTEGER) AS lag, CAST(coalesce(n, 0) AS BIGINT) AS n_pairs,
       CASE WHEN n >= 2 AND varies AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS corr
FROM ks LEFT JOIN r USING (series_id, lag)"""

STANDARDIZE_SERIES_SQL = f"""{_T},
s AS (SELECT series_id, avg(y) AS m, stddev_samp(y) AS sd, min(y) < max(y) AS varies
      FROM tgt GROUP BY 1)
SELECT {_K}, CASE WHEN varies AND sd > 0 THEN (y - m) / sd END AS z
FROM tgt JOIN s USING (series_id)"""

CENTERED_MOVING_AVERAGE_SQL = f"""{_T}
SELECT {_K}, CASE WHEN count(y) OVER w >= 183 THEN avg(y) OVER w END AS cma_261
FROM tgt WINDOW w AS (PARTITION BY series_id ORDER BY "Dates", received_at
                      ROWS BETWEEN 130 PRECEDING AND 130 FOLLOWING)"""

PERIODOGRAM_SQL = f"""{_T},
v AS (SELECT series_id, y, row_number() OVER (PARTITION BY series_id ORDER BY "Dates", received_at)
             - 1 AS t FROM tgt WHERE y IS NOT NULL),
fit AS (SELECT series_id, count(*) AS n, regr_slope(y, t) AS b, regr_intercept(y, t) AS a
        FROM v GROUP BY 1),
r AS (SELECT series_id, t, n, y - (a + b * t) AS r FROM v JOIN fit USING (series_id) WHERE n >= 2),
ks AS (SELECT series_id, n, unnest(range(0, n // 2 + 1)) AS k FROM fit WHERE n >= 2),
dft AS (
  SELECT ks.series_id, ks.k, ks.n, sum(r.r * cos(2 * pi() * ks.k * r.t / ks.n)) AS re,
         sum(r.r * sin(2 * pi() * ks.k * r.t / ks.n)) AS im
  FROM ks JOIN r USING (series_id) GROUP BY 1, 2, 3)
SELECT series_id, CAST(k AS INTEGER) AS k, k * 365.0 / n AS frequency,
       (re * re + im * im) / (n * n) * CASE WHEN k = 0 OR (n % 2 = 0 AND k = n // 2) THEN 1 ELSE 2 END
         AS power
FROM dft"""

SEASONAL_DESIGN_SQL = f"""{_T},
d AS (SELECT *, (dayofyear("Dates") - 1) / dayofyear(make_date(year("Dates"), 12, 31)) AS f FROM tgt)
SELECT {_K}, 1.0 AS const, CAST(i + 1 AS DOUBLE) AS trend,
       {", ".join(f"CASE WHEN i % 5 = {m} THEN 1.0 ELSE 0.0 END AS s_{m}" for m in range(1, 5))},
       {", ".join(f"sin(2 * pi() * {k} * f) AS fourier_sin_{k}, cos(2 * pi() * {k} * f) AS fourier_cos_{k}"
                  for k in range(1, 7))}
FROM d"""
