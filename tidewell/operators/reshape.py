"""Wide and long layouts of many indicator columns.

Long form is ``(keys, time, tie-breakers, feature, value)``. Partitioning windows by the series
keys *and* ``feature`` keeps the plan the same size whatever the number of columns, and spreads
even one series over as many tasks as it has indicators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidewell.functions.numeric import finite
from tidewell.spec import SeriesSpec


def numeric_columns(df: DataFrame, spec: SeriesSpec) -> list[str]:
    """Numeric columns that get features: every numeric column except the keys and the target."""
    skip = set(spec.keys) | ({spec.target} if spec.target else set())
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in skip]


def require_columns(df: DataFrame, names: Sequence[str], what: str = "table") -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} has no column(s): {', '.join(missing)}")


CELLS_PER_TASK = 250_000
"""Values of numeric columns that one task should sort; its memory then stays the same for any table."""


def spread(df: DataFrame, keys: Sequence[str], columns: int, rows: int | None = None,
           merge: bool = True) -> DataFrame:
    """``df`` partitioned by ``keys``, into more tasks than the session's default when its ``rows``
    (counted when not given) with ``columns`` values each need them. With ``merge`` Spark may join
    small partitions; without, there is at least one for each core and they stay apart, for steps that
    make far more data of them and are slow to start."""
    spark = df.sparkSession
    tasks = (df.count() if rows is None else rows) * columns // CELLS_PER_TASK
    if not merge:
        return df.repartition(max(tasks, spark.sparkContext.defaultParallelism), *keys)
    return df.repartition(tasks, *keys) if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else df.repartition(*keys)


def to_long(df: DataFrame, spec: SeriesSpec, columns: Sequence[str],
            keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``feature``/``value`` rows; ``keep`` carries more id columns."""
    ids = [*spec.row_key, *[k for k in keep if k not in spec.row_key]]
    return df.unpivot(ids, list(columns), "feature", "value")


def long_series(df: DataFrame, spec: SeriesSpec, columns: Sequence[str],
                dedup: bool = True, clean: bool = True,
                keep: Sequence[str] = ()) -> DataFrame:
    """The feed in long form, hash-partitioned once by (keys, feature), copies dropped, values finite.

    Deduplication and every later window reuse this single shuffle: their required clustering
    contains the partitioning columns.
    """
    long = spread(to_long(df, spec, columns, keep), [*spec.keys, "feature"], 1, df.count() * len(columns))
    if dedup:
        long = long.dropDuplicates([*spec.row_key, "feature"])
    if clean:
        long = long.withColumn("value", finite("value"))
    return long


def features_array(columns: Sequence[str], clean: bool = False):
    """The columns as one ``array<double>`` in column order."""
    return F.array(*[finite(c) if clean else F.col(c) for c in columns])
