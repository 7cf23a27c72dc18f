"""Forecasts that stay current while feed rows stream in, late and revised ones included.

A linear model is fitted once. The stream keeps, for every series, its days as latest delivered. A
missing indicator takes the value of the latest earlier day, so a late row can change later days: each
batch works out the forecasts from the first changed day on and emits those that are new. They are
appended to a table of changes, of which the newest per series-day holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidewell.functions.numeric import finite
from tidewell.streaming.feed_stream import feed_stream


@dataclass(frozen=True)
class LinearForecast:
    """A linear model of scaled indicators, in original units: intercept + weights . x."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def from_scaled(cls, coefficients: np.ndarray, mean: np.ndarray, scale: np.ndarray,
                    target_mean: float, target_scale: float) -> LinearForecast:
        weights = np.asarray(coefficients) / scale * target_scale
        return cls(weights, float(target_mean - weights @ mean))


def last_known(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(series_id, known): each indicator's latest value of the series, or 0 if it never had one."""
    at = F.struct("Dates", "received_at")
    latest = [F.coalesce(F.max_by(finite(c), F.when(finite(c).isNotNull(), at)), F.lit(0.0)) for c in columns]
    return rows.groupBy("series_id").agg(F.array(*latest).alias("known"))


class SeriesDays:
    """One series' days in order, as latest delivered, with their forecasts."""

    SCHEMA = "days binary, received binary, cells binary, forecasts binary, known binary"

    def __init__(self, known: np.ndarray):
        self.days, self.received = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.cells, self.forecasts, self.known = np.zeros((0, len(known))), np.zeros(0), np.asarray(known, float)

    @classmethod
    def load(cls, state: tuple) -> SeriesDays:
        self = cls(np.frombuffer(state[4]))
        self.days, self.received = (np.frombuffer(x, np.int64) for x in state[:2])
        self.cells, self.forecasts = np.frombuffer(state[2]).reshape(-1, len(self.known)), np.frombuffer(state[3])
        return self

    def dump(self) -> tuple:
        return tuple(x.tobytes() for x in (self.days, self.received, self.cells, self.forecasts, self.known))

    def deliver(self, days: np.ndarray, received: np.ndarray, cells: np.ndarray, model: LinearForecast) -> np.ndarray:
        """Take deliveries in, in any order, and return the positions of days with a new forecast."""
        all_days, all_received = np.concatenate([self.days, days]), np.concatenate([self.received, received])
        order = np.lexsort((all_received, all_days))
        last = order[np.append(np.diff(all_days[order]) != 0, True)]
        changed = np.flatnonzero(last >= len(self.days))
        old = np.concatenate([self.forecasts, np.full(len(days), np.nan)])[last]
        # A revised day keeps its former forecast for comparison.
        kept = np.searchsorted(self.days, all_days[last[changed]])
        had = (kept < len(self.days)) & (np.append(self.days, -1)[np.minimum(kept, len(self.days))] == all_days[last[changed]])
        old[changed[had]] = self.forecasts[kept[had]]
        self.days, self.received, self.cells = all_days[last], all_received[last], np.concatenate([self.cells, cells])[last]
        if not len(changed):
            self.forecasts = old
            return changed
        has = np.isfinite(self.cells)
        source = np.maximum.accumulate(np.where(has, np.arange(1, len(last) + 1)[:, None], 0), axis=0)[changed[0]:]
        filled = np.concatenate([self.known[None], self.cells])[source, np.arange(len(self.known))]
        self.forecasts = old.copy()
        # Summed indicator by indicator, so that a day's result doesn't depend on which days are worked out with it.
        self.forecasts[changed[0]:] = model.intercept + (filled * model.weights).sum(axis=1)
        return np.flatnonzero(self.forecasts != old)


def start_forecasts(spark: SparkSession, source_dir: str, schema: StructType, columns: list[str], model: LinearForecast,
                    known: DataFrame, changes_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Forecast every series-day of the landing folder until it is drained; restarts go on from the checkpoint.

    ``known`` has the values (series_id, known) that missing indicators take before a series' first day.
    """
    def forecast(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        series = SeriesDays.load(state.get) if state.exists else None
        changed = np.zeros(0, np.int64)
        for rows in batches:
            if series is None:
                seed = rows["known"].iloc[0]
                series = SeriesDays(np.zeros(len(columns)) if seed is None else seed)
            cells = np.array([[np.nan if x is None else x for x in row] for row in rows["cells"]], float)
            received = rows["received_at"].to_numpy("datetime64[us]").astype(np.int64)
            new = series.deliver(rows["day"].to_numpy(np.int64), received, cells, model)
            changed = np.union1d(changed, series.days[new])
        state.update(series.dump())
        at = np.searchsorted(series.days, changed)
        yield pd.DataFrame({"series_id": key[0], "day": changed.astype(np.int32), "ToPredict": series.forecasts[at]})

    rows = feed_stream(spark, source_dir, schema, files_per_batch).select(
        "series_id", F.unix_date("Dates").alias("day"), "received_at", F.array(*columns).alias("cells"))
    changes = rows.join(known, "series_id", "left").groupBy("series_id").applyInPandasWithState(
        forecast, "series_id long, day int, ToPredict double", SeriesDays.SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def append(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a stop appends equal rows under its number.
        batch.select("series_id", F.date_from_unix_date("day").alias("ID"), "ToPredict", F.lit(batch_id).cast("long").alias("batch")) \
            .write.mode("append").parquet(changes_dir)

    return (changes.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def current_forecasts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The newest forecast (series_id, ID, ToPredict) of every series-day."""
    return spark.read.parquet(changes_dir).groupBy("series_id", "ID").agg(F.max_by("ToPredict", "batch").alias("ToPredict"))
