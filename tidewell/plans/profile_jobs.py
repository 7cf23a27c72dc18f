"""Jobs profiling the raw feed: shape, missing cells, summaries, distinct counts, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.numeric import finite
from tidewell.operators import profile as P
from tidewell.plans.common import indicator_names, wide_feed
from tidewell.plans.sql_common import INDICATORS
from tidewell.session import run_dir, shared_dir
from tidewell.sources.tables import TEST, TRAIN, read_table
from tidewell.spec import FEED


def _numeric(df: DataFrame) -> list[str]:
    return [*indicator_names(df), "ToPredict"]


def _clean_wide(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    raw = read_table(spark, root, TRAIN)
    cols = _numeric(raw)
    df = wide_feed(spark, root, TRAIN, cols)
    return df.select(*[finite(c).alias(c) for c in cols]), cols


def table_shape_job(spark: SparkSession, root: str) -> DataFrame:
    return P.table_shape(read_table(spark, root, TRAIN), TRAIN).unionByName(
        P.table_shape(read_table(spark, root, TEST), TEST))


def null_count_job(spark: SparkSession, root: str) -> DataFrame:
    return P.null_count(read_table(spark, root, TRAIN))


def _long_numeric(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    df, cols = _clean_wide(spark, root)
    return df.unpivot([], cols, "column", "value"), cols


def describe_job(spark: SparkSession, root: str) -> DataFrame:
    long, cols = _long_numeric(spark, root)
    return P.describe(long, cols)


def approx_describe_job(spark: SparkSession, root: str) -> DataFrame:
    long, cols = _long_numeric(spark, root)
    return P.describe(long, cols, approx=True)


def distinct_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_counts(read_table(spark, root, TRAIN))


def approx_distinct_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_counts(read_table(spark, root, TRAIN), approx=True)


def corr_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    df, cols = _clean_wide(spark, root)
    return P.corr_matrix(df, cols)


def high_corr_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return P.high_corr_pairs(corr_matrix_job(spark, root))


def write_pruned(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """Decide which indicators go and write both feeds without them, as named columns, copies dropped.

    Returns the decisions and the folder that holds ``train`` and ``test``. Only training rows decide,
    and the target is never dropped.
    """
    df, cols = _clean_wide(spark, root)
    shared_dir(spark)
    flags = P.prune_decisions(P.corr_matrix(df, cols), cols, keep=["ToPredict"]).checkpoint()
    out = run_dir(spark, "pruned")
    for name, table in zip(("train", "test"), P.drop_flagged(flags, wide_feed(spark, root, TRAIN), wide_feed(spark, root, TEST))):
        table.write.parquet(f"{out}/{name}")
    return flags, out


def prune_correlated_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns dropped from train and test alike, once both tables are written without them."""
    return write_pruned(spark, root)[0]


def pruned_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Every row of both pruned tables as read back, with the kept indicators in column order."""
    out = write_pruned(spark, root)[1]
    train, test = (spark.read.parquet(f"{out}/{name}") for name in ("train", "test"))
    features = F.array(*indicator_names(train)).alias("features")
    return train.select(F.lit("train").alias("source"), *FEED.row_key, features, "ToPredict").union(
        test.select(F.lit("test"), *FEED.row_key, features, F.lit(None).cast("double")))


# Restating SQL (DuckDB).

_NUM = [*INDICATORS, "ToPredict"]
_NAMES = ", ".join(f"'{c}'" for c in _NUM)
_FIN = ", ".join(f'CASE WHEN isfinite("{c}") THEN "{c}" END' for c in _NUM)

_NUM_LONG = f"""WITH base AS (SELECT DISTINCT * FROM train_days),
l AS (SELECT unnest([{_NAMES}]) AS "column", unnest([{_FIN}]) AS v FROM base)"""

DESCRIBE_SQL = f"""{_NUM_LONG},
names AS (SELECT unnest([{_NAMES}]) AS "column")
SELECT n."column", avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM names n LEFT JOIN l USING ("column") GROUP BY n."column" """

TABLE_SHAPE_SQL = """SELECT 'train_days' AS "table", count(*) AS n_rows,
       CAST((SELECT count(*) FROM (DESCRIBE train_days)) AS INTEGER) AS n_columns FROM train_days
UNION ALL
SELECT 'test_days', count(*), CAST((SELECT count(*) FROM (DESCRIBE test_days)) AS INTEGER)
FROM test_days"""

_ALLCOLS = ["series_id", "market", "Dates", *INDICATORS, "ToPredict", "received_at"]
_MISSING = ", ".join(
    (f'count(*) FILTER (WHERE "{c}" IS NULL OR isnan("{c}"))' if c in _NUM
     else f'count(*) FILTER (WHERE "{c}" IS NULL)') + f' AS "{c}"' for c in _ALLCOLS)

NULL_COUNT_SQL = f"""WITH w AS (SELECT {_MISSING} FROM train_days),
l AS (SELECT unnest([{", ".join(f"'{c}'" for c in _ALLCOLS)}]) AS "column",
             unnest([{", ".join(f'"{c}"' for c in _ALLCOLS)}]) AS n_missing FROM w)
SELECT "column", CAST(n_missing AS BIGINT) AS n_missing FROM l
UNION ALL SELECT NULL, CAST(sum(n_missing) AS BIGINT) FROM l"""

_DISTINCT = ", ".join(
    (f'count(DISTINCT CASE WHEN NOT isnan("{c}") THEN "{c}" + 0.0 END)' if c in _NUM
     else f'count(DISTINCT "{c}")') + f' AS "{c}"' for c in _ALLCOLS)
_TYPES = {"series_id": "bigint", "market": "string", "Dates": "date",
          "received_at": "timestamp_ntz"}

DISTINCT_COUNTS_SQL = f"""WITH w AS (SELECT {_DISTINCT} FROM train_days),
l AS (SELECT unnest([{", ".join(f"'{c}'" for c in _ALLCOLS)}]) AS "column",
             unnest([{", ".join(f'"{c}"' for c in _ALLCOLS)}]) AS n_distinct,
             unnest([{", ".join(f"'{_TYPES.get(c, 'double')}'" for c in _ALLCOLS)}]) AS type
      FROM w)
SELECT "column", CAST(n_distinct AS BIGINT) AS n_distinct, type FROM l"""

CORR_MATRIX_SQL = f"""WITH base AS (SELECT DISTINCT * FROM train_days),
r AS (SELECT row_number() OVER () AS rid, * FROM base),
l AS (SELECT rid, unnest([{_NAMES}]) AS c, unnest([{_FIN}]) AS v FROM r),
names AS (SELECT unnest([{_NAMES}]) AS c),
pairs AS (SELECT a.c AS col_a, b.c AS col_b FROM names a, names b),
st AS (
  SELECT a.c AS col_a, b.c AS col_b, count(*) AS n, covar_samp(a.v, b.v) AS cv,
         stddev_samp(a.v) AS sa, stddev_samp(b.v) AS sb, min(a.v) = max(a.v) AS fa,
         min(b.v) = max(b.v) AS fb
  FROM l a JOIN l b USING (rid) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT p.col_a, p.col_b,
         CASE WHEN n >= 2 AND NOT fa AND NOT fb AND sa > 0 AND sb > 0
              THEN greatest(-1.0, least(1.0, cv / (sa * sb))) END AS corr
  FROM pairs p LEFT JOIN st USING (col_a, col_b))
SELECT col_a, col_b, corr, abs(corr) AS corr_abs, round(corr, 2) AS corr_2dp FROM c"""

HIGH_CORR_PAIRS_SQL = f"""WITH m AS ({CORR_MATRIX_SQL})
SELECT col_a, col_b, corr FROM m WHERE col_a <> col_b AND corr_abs > 0.9 AND corr_abs < 1"""

PRUNE_CORRELATED_SQL = f"""WITH m AS ({CORR_MATRIX_SQL}),
hit AS (SELECT DISTINCT col_a FROM m WHERE col_a <> col_b AND corr_abs > 0.9 AND corr_abs < 1),
names AS (SELECT unnest([{_NAMES}]) AS "column")
SELECT "column", ("column" IN (SELECT col_a FROM hit) AND "column" <> 'ToPredict') AS dropped
FROM names"""
