"""Jobs over delivered feed rows: cleaning, projection, ordering, target split, keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidewell.functions.numeric import finite
from tidewell.operators import feed as FD
from tidewell.operators.clean import dedup_rows
from tidewell.operators.reshape import features_array, require_columns
from tidewell.plans.common import indicator_names, wide_feed
from tidewell.plans.sql_common import INDICATORS
from tidewell.session import run_dir
from tidewell.sources.tables import DICTIONARY, TEST, TRAIN, read_table
from tidewell.spec import FEED

KEY = FEED.row_key
ARRAY_OUT = ["series_id", "market", "Dates", "features", "ToPredict", "received_at"]
SELECTED = ["Features_7", "Features_0", "Features_131"]
"""The indicator list projected by :func:`project_selected_job`."""


def _as_array(df: DataFrame, clean: bool = False) -> DataFrame:
    cols = indicator_names(df)
    target = finite("ToPredict") if clean else F.col("ToPredict")
    return df.select("series_id", "market", "Dates", features_array(cols, clean).alias("features"),
                     target.alias("ToPredict"), "received_at")


def dedup_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of train_days comparing every column."""
    return _as_array(dedup_rows(read_table(spark, root, TRAIN)))


def inf_to_null_job(spark: SparkSession, root: str) -> DataFrame:
    return _as_array(wide_feed(spark, root), clean=True)


def numeric_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns that get engineered features, in table order, from the table's schema."""
    df = read_table(spark, root, TRAIN)
    fields = [f for f in df.schema.fields if isinstance(f.dataType, NumericType)
              and f.name not in (*FEED.keys, FEED.target)]
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column string, type string")


def project_selected_job(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    names = list(names or SELECTED)
    out = []
    for name, split in ((TRAIN, "train"), (TEST, "test")):
        require_columns(read_table(spark, root, name), names, name)
        df = wide_feed(spark, root, name, names)
        out.append(FD.project_selected(df.withColumn("split", F.lit(split)), names,
                                       [*KEY, "split"]))
    return out[0].unionByName(out[1])


def sort_by_time_job(spark: SparkSession, root: str) -> DataFrame:
    df = wide_feed(spark, root, TRAIN, [])
    return df.select(*KEY, FEED.row_pos().cast("bigint").alias("row_pos"))


def head_job(spark: SparkSession, root: str) -> DataFrame:
    df = wide_feed(spark, root, TRAIN, ["ToPredict", "Features_0"])
    top = FD.head_rows(df, FEED)
    return top.select("series_id", "row_pos", "Dates", "received_at",
                      finite("ToPredict").alias("ToPredict"), finite("Features_0").alias("Features_0"))


def split_features_target_job(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, TRAIN)
    cols = indicator_names(raw)
    return FD.split_features_target(wide_feed(spark, root), FEED, cols)


def merge_feed_upsert(spark: SparkSession, feed: DataFrame, table_dir: str,
                      batches: int = 3) -> DataFrame:
    """Apply ``feed`` to the keyed daily table at ``table_dir`` in ``batches`` arrival-ordered
    batches, re-applying the last batch to show the merge is idempotent.

    Each merge writes a new version folder of the table (copy-on-write), so a lost executor or a
    failed merge never leaves a half-written table behind. Weekend-dated rows are written to a
    ``suspect`` table beside it. Returns the final version as read back.
    """
    cuts = feed.approxQuantile("received_at_us", [i / batches for i in range(1, batches)], 0.01) \
        if batches > 1 else []
    bounds = [None, *cuts, None]
    current = None
    version = 0
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at_us") > lo)
        if hi is not None:
            cond = cond & (F.col("received_at_us") <= hi)
        parts.append(feed.where(cond).drop("received_at_us"))
    for batch in [*parts, parts[-1]]:
        merged = FD.upsert(current, batch, ["series_id", "Dates"])
        path = f"{table_dir}/v{version:04d}"
        merged.write.mode("error").parquet(path)
        current = spark.read.parquet(path)
        version += 1
    FD.weekend_rows(current).write.mode("error").parquet(f"{table_dir}/suspect")
    return current


def merge_feed_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, TRAIN)
    feed = feed.withColumn("received_at_us", F.unix_micros(F.col("received_at").cast("timestamp")))
    final = merge_feed_upsert(spark, feed, run_dir(spark, "daily_table"))
    return _as_array(final)


def load_feature_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.clean_dictionary(read_table(spark, root, DICTIONARY))


# Restating SQL (DuckDB).

_ARR = "[" + ", ".join(INDICATORS) + "]"
_FIN_ARR = "[" + ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END" for c in INDICATORS) + "]"

DEDUP_ROWS_SQL = f"""SELECT series_id, market, "Dates", {_ARR} AS features, "ToPredict", received_at
FROM (SELECT DISTINCT * FROM train_days)"""

INF_TO_NULL_SQL = f"""SELECT series_id, market, "Dates", {_FIN_ARR} AS features,
       CASE WHEN isfinite("ToPredict") THEN "ToPredict" END AS "ToPredict", received_at
FROM (SELECT DISTINCT * FROM train_days)"""

PROJECT_SELECTED_SQL = """SELECT series_id, "Dates", received_at, 'train' AS split, "Features_7",
       "Features_0", "Features_131" FROM (SELECT DISTINCT * FROM train_days)
UNION ALL
SELECT series_id, "Dates", received_at, 'test', "Features_7", "Features_0", "Features_131"
FROM (SELECT DISTINCT * FROM test_days)"""

SORT_BY_TIME_SQL = """SELECT series_id, "Dates", received_at,
       row_number() OVER (PARTITION BY series_id ORDER BY "Dates", received_at) - 1 AS row_pos
FROM (SELECT DISTINCT series_id, "Dates", received_at FROM train_days)"""

HEAD_SQL = """WITH b AS (SELECT DISTINCT * FROM train_days),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY "Dates", received_at) - 1
                     AS INTEGER) AS row_pos FROM b)
SELECT series_id, row_pos, "Dates", received_at,
       CASE WHEN isfinite("ToPredict") THEN "ToPredict" END AS "ToPredict",
       CASE WHEN isfinite("Features_0") THEN "Features_0" END AS "Features_0"
FROM r WHERE row_pos < 5"""

SPLIT_FEATURES_TARGET_SQL = f"""SELECT series_id, "Dates", received_at, {_FIN_ARR} AS features,
       "ToPredict" AS label
FROM (SELECT DISTINCT * FROM train_days)"""

MERGE_FEED_UPSERT_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, "Dates" ORDER BY received_at DESC) AS rk
  FROM train_days)
SELECT series_id, market, "Dates", {_ARR} AS features, "ToPredict", received_at FROM r WHERE rk = 1"""

LOAD_FEATURE_DICTIONARY_SQL = r"""WITH c AS (
  SELECT CAST(line_no AS INTEGER) AS line_no, 'Features_' || CAST(line_no - 1 AS VARCHAR) AS "column",
         regexp_replace(regexp_replace(name, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(description, '^\s+|\s+$', '', 'g') AS description,
         nullif(regexp_replace(extra, '^\s+|\s+$', '', 'g'), '') AS extra
  FROM feature_dictionary)
SELECT *, count(*) OVER (PARTITION BY name) > 1 AS duplicate_name FROM c"""
