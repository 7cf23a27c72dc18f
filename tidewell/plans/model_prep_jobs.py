"""Jobs preparing and checking models: scaling, folds, baseline errors, selection, trial logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.numeric import finite, safe_corr
from tidewell.operators import scaling as SC
from tidewell.operators import trials as T
from tidewell.operators import validation as V
from tidewell.plans.common import indicator_names, long_feed, training_rows, wide_feed
from tidewell.plans.sql_common import INDICATORS
from tidewell.session import run_dir
from tidewell.sources import stores
from tidewell.sources.tables import TEST, TRAIN, TRIALS, read_table
from tidewell.spec import FEED

KEY = FEED.row_key
IMPORTANCE_THRESHOLD = 0.001


def _indicators(spark: SparkSession, root: str) -> list[str]:
    return indicator_names(read_table(spark, root, TRAIN))


def training_stats(spark: SparkSession, root: str) -> DataFrame:
    """Scaler statistics of the indicators and the target over the training rows."""
    cols = [*_indicators(spark, root), "ToPredict"]
    rows = training_rows(spark, root, cols[:-1])
    long = rows.select(*[finite(c).alias(c) for c in cols]).unpivot([], cols, "column", "value")
    return SC.fit_scaler(long)


def scaler_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return training_stats(spark, root)


def scaler_transform_job(spark: SparkSession, root: str) -> DataFrame:
    stats = training_stats(spark, root)
    test = long_feed(spark, root, TEST)
    return SC.scale_long(test, stats).select(*KEY, "feature", "scaled")


def scaler_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the statistics, then scale the test feed in a new session that knows only the table."""
    path = run_dir(spark, "scaler") + "/stats"
    stores.save_table(training_stats(spark, root), path)
    other = spark.newSession()
    return SC.scale_long(long_feed(other, root, TEST), stores.load_table(other, path)).select(*KEY, "feature", "scaled")


def scaler_inverse_job(spark: SparkSession, root: str) -> DataFrame:
    rows = training_rows(spark, root, [])
    y = finite("ToPredict")
    st = rows.agg(F.avg(y).alias("m"), F.stddev_pop(y).alias("sd"),
                  F.min(y).alias("lo"), F.max(y).alias("hi")).first()
    # Two numbers reach the driver and return as literals.
    scale = 1.0 if (st["sd"] in (None, 0.0) or st["lo"] == st["hi"]) else st["sd"]
    mean = st["m"]
    t = SC.scale_column(y, mean, scale)
    return rows.select(*KEY, t.alias("scaled"), SC.unscale_column(t, mean, scale).alias("restored"))


def _positions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    rows = training_rows(spark, root, []).select(*KEY, finite("ToPredict").alias("label"))
    pos = V.date_positions(rows).cache()
    n = pos.count()
    return rows, pos, n


def time_series_split_job(spark: SparkSession, root: str) -> DataFrame:
    _, pos, n = _positions(spark, root)
    return V.split_table(spark, pos, n)


def _mean_model_errors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    rows, pos, n = _positions(spark, root)
    folds = V.fold_bounds(n, k)
    m = rows.agg(F.avg("label")).first()[0]
    scored = V.with_positions(rows, pos, n).withColumn("prediction", F.lit(m))
    return V.fold_errors(scored, folds)


def evaluate_folds_job(spark: SparkSession, root: str) -> DataFrame:
    """In-sample errors of the training-mean model on the five evaluation folds."""
    e = _mean_model_errors(spark, root)
    return e.select(F.col("fold").cast("int"), "n_rows", "mse")


def cv_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return V.summarize(_mean_model_errors(spark, root))


def metric_store_job(spark: SparkSession, root: str, model_id: str = "mean_v1") -> DataFrame:
    errors = _mean_model_errors(spark, root).cache()
    fold_rows = errors.select(F.lit(model_id).alias("model_id"), F.lit("fold_mse").alias("tag"),
                              F.col("fold").alias("step"), F.col("mse").alias("value"))
    s = V.summarize(errors)
    summary = s.select(F.lit(model_id).alias("model_id"), F.lit("cv_mean").alias("tag"),
                       F.lit(0).alias("step"), F.col("cv_mean").alias("value")).unionByName(
        s.select(F.lit(model_id).alias("model_id"), F.lit("cv_std").alias("tag"),
                 F.lit(0).alias("step"), F.col("cv_std").alias("value")))
    path = run_dir(spark, "metrics") + "/metrics"
    stores.append_metrics(fold_rows, path)
    stores.append_metrics(summary, path)
    return stores.load_table(spark, path)


def walk_forward_score_job(spark: SparkSession, root: str) -> DataFrame:
    rows, pos, n = _positions(spark, root)
    return V.mean_walk_forward(V.with_positions(rows, pos, n), V.fold_bounds(n, 3))


def naive_mse_job(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicting each training row by the previous training row of its series."""
    rows = training_rows(spark, root, []).select(*KEY, finite("ToPredict").alias("y"))
    pred = F.lag("y", 1).over(FEED.window())
    se = rows.select("series_id", (F.col("y") - pred).alias("_e"))
    se = se.select("series_id", F.pow("_e", 2).alias("_se"))
    return se.rollup("series_id").agg(F.count("_se").alias("n"), F.avg("_se").alias("mse"))


def correlation_importance(spark: SparkSession, root: str) -> DataFrame:
    """(position, feature, importance): |Pearson r| with the target, normalised to sum 1."""
    cols = _indicators(spark, root)
    rows = training_rows(spark, root, cols)
    long = rows.select(finite("ToPredict").alias("y"), *[finite(c).alias(c) for c in cols]) \
        .unpivot(["y"], cols, "feature", "value")
    r = long.groupBy("feature").agg(safe_corr(F.col("value"), F.col("y")).alias("r"))
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    a = r.select("feature", order[F.col("feature")].alias("col_pos"),
                 F.coalesce(F.abs("r"), F.lit(0.0)).alias("a"))
    total = a.agg(F.sum("a")).first()[0] or 0.0
    share = F.col("a") / F.lit(total) if total > 0 else F.lit(0.0)
    return a.select("feature", "col_pos", share.alias("importance"))


def select_by_importance(importance: DataFrame, threshold: float = IMPORTANCE_THRESHOLD
                         ) -> DataFrame:
    """Features with importance strictly above ``threshold``, numbered in column order."""
    from pyspark.sql import Window

    kept = importance.where(F.col("importance") > threshold)
    return kept.select((F.row_number().over(Window.orderBy("col_pos")) - 1).cast("int")
                       .alias("position"), "feature", "importance")


def select_by_importance_job(spark: SparkSession, root: str) -> DataFrame:
    return select_by_importance(correlation_importance(spark, root))


def feature_list_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ordered list, then read it in a new session."""
    path = run_dir(spark, "features") + "/selected"
    stores.save_feature_list(select_by_importance(correlation_importance(spark, root)), path)
    return stores.load_feature_list(spark.newSession(), path)


def best_trial_job(spark: SparkSession, root: str) -> DataFrame:
    return T.best_trial(read_table(spark, root, TRIALS))


def search_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    return T.search_ranges(read_table(spark, root, TRIALS))


def failed_trials_job(spark: SparkSession, root: str) -> DataFrame:
    return T.failed_trials(read_table(spark, root, TRIALS))


def study_timing_job(spark: SparkSession, root: str) -> DataFrame:
    return T.study_timing(read_table(spark, root, TRIALS))


def study_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the best parameters per family, then answer from the stored table."""
    path = run_dir(spark, "study") + "/best_params"
    trials = read_table(spark, root, TRIALS)
    T.load_or_search(spark, path, lambda: T.best_family_params(trials))
    return T.load_or_search(spark, path, lambda: T.best_family_params(trials))


# Restating SQL (DuckDB).

_NUM = [*INDICATORS, "ToPredict"]
_TRAIN_ROWS = """base AS (SELECT DISTINCT * FROM train_days),
tr AS (SELECT * FROM base WHERE isfinite("ToPredict"))"""

SCALER_FIT_SQL = f"""WITH {_TRAIN_ROWS},
l AS (SELECT unnest([{", ".join(f"'{c}'" for c in _NUM)}]) AS "column",
             unnest([{", ".join(f'CASE WHEN isfinite("{c}") THEN "{c}" END' for c in _NUM)}]) AS v
      FROM tr)
SELECT "column", count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) > 0 THEN CASE WHEN min(v) = max(v) OR stddev_pop(v) = 0 THEN 1.0
            ELSE stddev_pop(v) END END AS scale
FROM l GROUP BY 1"""

SCALER_TRANSFORM_SQL = f"""WITH st AS ({SCALER_FIT_SQL}),
tb AS (SELECT DISTINCT * FROM test_days),
tl AS (SELECT series_id, "Dates", received_at,
              unnest([{", ".join(f"'{c}'" for c in INDICATORS)}]) AS feature,
              unnest([{", ".join(f'CASE WHEN isfinite("{c}") THEN "{c}" END' for c in INDICATORS)}])
                AS x FROM tb)
SELECT series_id, "Dates", received_at, feature, (x - mean) / scale AS scaled
FROM tl LEFT JOIN st ON st."column" = tl.feature"""

SCALER_INVERSE_SQL = f"""WITH {_TRAIN_ROWS},
s AS (SELECT avg("ToPredict") AS m, CASE WHEN stddev_pop("ToPredict") = 0 THEN 1.0
             ELSE stddev_pop("ToPredict") END AS sd FROM tr)
SELECT series_id, "Dates", received_at, ("ToPredict" - m) / sd AS scaled,
       (("ToPredict" - m) / sd) * sd + m AS restored FROM tr, s"""

_DATES = f"""WITH {_TRAIN_ROWS},
d AS (SELECT "Dates", row_number() OVER (ORDER BY "Dates") - 1 AS pos
      FROM (SELECT DISTINCT "Dates" FROM tr)),
nn AS (SELECT count(*) AS n FROM d)"""

TIME_SERIES_SPLIT_SQL = f"""{_DATES},
kk AS (SELECT unnest([3, 5]) AS k),
f AS (SELECT k, unnest(range(0, k)) AS fold, n FROM kk, nn),
b AS (SELECT k, fold, n - (k - fold) * (n // (k + 1)) AS st, n // (k + 1) AS s FROM f)
SELECT CAST(k AS INTEGER) AS k, CAST(fold AS INTEGER) AS fold,
       (SELECT "Dates" FROM d WHERE pos = st - 1) AS train_end,
       (SELECT "Dates" FROM d WHERE pos = st) AS val_start,
       (SELECT "Dates" FROM d WHERE pos = st + s - 1) AS val_end,
       CAST(st AS INTEGER) AS n_train_dates, CAST(s AS INTEGER) AS n_val_dates
FROM b"""

_FOLDS5 = f"""{_DATES},
m AS (SELECT avg("ToPredict") AS m FROM tr),
r AS (SELECT tr."ToPredict" AS y, d.pos, nn.n, nn.n // 6 AS s FROM tr JOIN d USING ("Dates"), nn),
e AS (SELECT CAST(floor((pos - (n - 5 * s)) / s) AS INTEGER) AS fold, (y - m) * (y - m) AS se
      FROM r, m WHERE pos >= n - 5 * s),
fe AS (SELECT fold, count(*) AS n_rows, avg(se) AS mse FROM e GROUP BY 1)"""

EVALUATE_FOLDS_SQL = f"""{_FOLDS5} SELECT fold, n_rows, mse FROM fe"""

CV_SUMMARY_SQL = f"""{_FOLDS5}
SELECT CAST(count(*) AS INTEGER) AS n_folds, avg(mse) AS cv_mean, stddev_pop(mse) AS cv_std FROM fe"""

METRIC_STORE_SQL = f"""{_FOLDS5}
SELECT 'mean_v1' AS model_id, 'fold_mse' AS tag, fold AS step, mse AS value FROM fe
UNION ALL SELECT 'mean_v1', 'cv_mean', 0, avg(mse) FROM fe
UNION ALL SELECT 'mean_v1', 'cv_std', 0, stddev_pop(mse) FROM fe"""

WALK_FORWARD_SCORE_SQL = f"""{_DATES},
r AS (SELECT tr."ToPredict" AS y, d.pos, nn.n, nn.n // 4 AS s FROM tr JOIN d USING ("Dates"), nn),
f AS (SELECT unnest([0, 1, 2]) AS fold),
b AS (SELECT fold, n - (3 - fold) * s AS st, s FROM f, (SELECT DISTINCT n, s FROM r)),
tm AS (SELECT fold, count(*) AS n_train, avg(y) AS m FROM b JOIN r ON r.pos < b.st GROUP BY 1),
ve AS (SELECT b.fold, count(*) AS n_val, avg((y - m) * (y - m)) AS mse
       FROM b JOIN r ON r.pos BETWEEN b.st AND b.st + b.s - 1 JOIN tm USING (fold) GROUP BY 1),
per AS (SELECT CAST(fold AS INTEGER) AS fold, n_train, n_val, mse FROM tm JOIN ve USING (fold))
SELECT * FROM per UNION ALL SELECT NULL, NULL, NULL, avg(mse) FROM per"""

MSE_SQL = f"""WITH {_TRAIN_ROWS},
p AS (SELECT series_id, "ToPredict" - lag("ToPredict") OVER (PARTITION BY series_id
             ORDER BY "Dates", received_at) AS e FROM tr)
SELECT series_id, count(e) AS n, avg(e * e) AS mse FROM p GROUP BY ROLLUP (series_id)"""

_CORR_IMP = f"""WITH {_TRAIN_ROWS},
l AS (SELECT unnest([{", ".join(f"'{c}'" for c in INDICATORS)}]) AS feature,
             unnest(range(0, {len(INDICATORS)})) AS col_pos,
             unnest([{", ".join(f'CASE WHEN isfinite("{c}") THEN "{c}" END' for c in INDICATORS)}]) AS x,
             "ToPredict" AS y FROM tr),
c AS (SELECT feature, col_pos, count(*) FILTER (WHERE x IS NOT NULL) AS n,
             covar_samp(x, y) FILTER (WHERE x IS NOT NULL) AS cv,
             stddev_samp(x) FILTER (WHERE x IS NOT NULL) AS sx,
             stddev_samp(y) FILTER (WHERE x IS NOT NULL) AS sy FROM l GROUP BY 1, 2),
a AS (SELECT feature, col_pos, coalesce(abs(CASE WHEN n >= 2 AND sx > 0 AND sy > 0
             THEN cv / (sx * sy) END), 0.0) AS a FROM c),
imp AS (SELECT feature, col_pos, CASE WHEN sum(a) OVER () > 0 THEN a / sum(a) OVER () ELSE 0.0 END
               AS importance FROM a)"""

SELECT_BY_IMPORTANCE_SQL = f"""{_CORR_IMP}
SELECT CAST(row_number() OVER (ORDER BY col_pos) - 1 AS INTEGER) AS position, feature, importance
FROM imp WHERE importance > 0.001"""

FEATURE_LIST_STORE_SQL = f"""{_CORR_IMP}
SELECT CAST(row_number() OVER (ORDER BY col_pos) - 1 AS INTEGER) AS position, feature
FROM imp WHERE importance > 0.001"""

FAILED_TRIALS_SQL = r"""SELECT DISTINCT trial_uid, study_id, family, trial, logged_at,
       CASE WHEN error IS NOT NULL THEN regexp_replace(regexp_extract(error, '^([^\r\n]*)', 1),
            '^\s+|\s+$', '', 'g') END AS error_head
FROM search_trials WHERE state = 'FAIL'"""

STUDY_TIMING_SQL = """WITH t AS (SELECT DISTINCT trial_uid, study_id, family, logged_at FROM search_trials)
SELECT study_id, any_value(family) AS family, count(*) AS n_trials, min(logged_at) AS first_at,
       max(logged_at) AS last_at, date_diff('microsecond', min(logged_at), max(logged_at)) / 1e6 AS elapsed_s,
       CASE WHEN count(*) > 1 THEN date_diff('microsecond', min(logged_at), max(logged_at)) / 1e6 / (count(*) - 1)
         END
         AS mean_interval_s
FROM t GROUP BY study_id"""
