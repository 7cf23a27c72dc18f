"""Structured Streaming over a landing folder of feed files, in arrival order.

* :func:`start_ingest_dedup` appends every distinct delivery to a Parquet table, however
  late its file lands. The keys of all rows stay in the stream's state.
* :func:`start_latest_revision` keeps, per (series_id, Dates), the delivery with the greatest
  arrival time. Each micro-batch is merged into a versioned keyed table; the version is named by
  the batch id, so a batch replayed after a failure writes the same version again (as a new,
  equal attempt) and nothing is deleted.
* :func:`start_rolling_features` does the same merge and then recomputes lag and rolling features
  of the series the batch touched, so a late or revised day updates every later day.

All three checkpoint to a folder below the cluster's shared folder and resume from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewell.functions.numeric import finite
from tidewell.operators.feed import upsert
from tidewell.operators.indicators import add_lags, rolling_mean
from tidewell.operators.reshape import to_long
from tidewell.sources.stores import table_exists
from tidewell.spec import SeriesSpec

DAY_KEY = ["series_id", "Dates"]


def feed_stream(spark: SparkSession, source_dir: str, schema: StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Files of the landing folder as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


def start_ingest_dedup(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                       checkpoint_dir: str, spec: SeriesSpec,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Append distinct deliveries to ``out_dir`` until the landing folder is drained.

    Row keys stay in the stream's state for good, so a delivery counts however late it arrives.
    """
    s = feed_stream(spark, source_dir, schema, files_per_batch)
    d = s.dropDuplicates(spec.row_key)
    return (d.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(availableNow=True).start())


class VersionedTable:
    """A keyed table stored as one folder per version; the newest committed version is current.

    Each write goes to a new attempt folder ``v{version}-{id}`` and nothing is ever deleted, so
    a reader or a failed writer never sees a half-written table. A batch replayed after a
    failure writes another attempt of the same version from the same inputs; any committed
    attempt of a version is equal to the others.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[tuple[int, str]]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            num = name[1:].split("-", 1)[0]
            if name.startswith("v") and num.isdigit() \
                    and table_exists(self.spark, f"{self.root}/{name}"):
                out.append((int(num), name))
        return sorted(out)

    def current(self, before: int | None = None) -> DataFrame | None:
        vs = [name for v, name in self._versions() if before is None or v < before]
        return self.spark.read.parquet(f"{self.root}/{vs[-1]}") if vs else None

    def write(self, version: int, df: DataFrame) -> None:
        df.write.mode("error").parquet(f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:8]}")


def _merge_batch(table: VersionedTable, batch: DataFrame, batch_id: int) -> DataFrame:
    previous = table.current(before=batch_id)
    merged = upsert(previous, batch, DAY_KEY)
    table.write(batch_id, merged)
    return table.current()


def start_latest_revision(spark: SparkSession, source_dir: str, schema: StructType,
                          table_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Upsert each micro-batch into the keyed daily table at ``table_dir``."""
    table = VersionedTable(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(table, batch, batch_id)

    s = feed_stream(spark, source_dir, schema, files_per_batch)
    return (s.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def day_features(days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lag 1 and 5-day rolling mean per series and indicator over the latest daily values."""
    spec = SeriesSpec(keys=("series_id",), time="Dates", tiebreak=(), target=None)
    long = to_long(days.select(*DAY_KEY, *columns), spec, columns) \
        .withColumn("value", finite("value"))
    lspec = spec.by("feature")
    out = add_lags(long, lspec, lags=(1,)).select("*", rolling_mean("value", lspec, 5)
                                                    .alias("roll_mean_5"))
    return out.select(*DAY_KEY, "feature", "lag_1", "roll_mean_5")


def start_rolling_features(spark: SparkSession, source_dir: str, schema: StructType,
                           table_dir: str, features_dir: str, checkpoint_dir: str,
                           columns: Sequence[str], files_per_batch: int = 1) -> StreamingQuery:
    """Upsert each micro-batch, then recompute the features of the series it touched."""
    table = VersionedTable(spark, table_dir)
    feats = VersionedTable(spark, features_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = _merge_batch(table, batch, batch_id)
        touched = batch.select("series_id").distinct()
        fresh = day_features(days.join(touched, "series_id", "left_semi"), columns)
        old = feats.current(before=batch_id)
        kept = fresh if old is None else old.join(touched, "series_id", "left_anti") \
            .unionByName(fresh)
        feats.write(batch_id, kept)

    s = feed_stream(spark, source_dir, schema, files_per_batch)
    return (s.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())

