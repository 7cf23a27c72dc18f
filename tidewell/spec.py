"""Series specification: which columns identify a series, order its rows and hold the target.

Every operator in the library takes a :class:`SeriesSpec` so that one series or any number of
keyed series are handled the same way. Windows always count rows, never elapsed time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesSpec:
    """Keys, time column, tie-breakers and target of a keyed time-series table.

    ``keys`` identify a series, ``time`` orders its rows and ``tiebreak`` orders rows that share
    a time value (for example revised deliveries of one business day), so that the order is total.
    """

    keys: tuple[str, ...] = ("series_id",)
    time: str = "Dates"
    tiebreak: tuple[str, ...] = ("received_at",)
    target: str | None = "ToPredict"
    extra_partition: tuple[str, ...] = field(default=())

    @property
    def row_key(self) -> list[str]:
        """Columns that identify one row (one delivery of a series-day)."""
        return [*self.keys, self.time, *self.tiebreak]

    @property
    def order(self) -> list[str]:
        return [self.time, *self.tiebreak]

    @property
    def partition(self) -> list[str]:
        return [*self.keys, *self.extra_partition]

    def by(self, *extra: str) -> SeriesSpec:
        """The same spec with more partition columns, e.g. ``feature`` for long-form tables."""
        return SeriesSpec(self.keys, self.time, self.tiebreak, self.target,
                          (*self.extra_partition, *extra))

    def window(self, *extra: str | Column) -> WindowSpec:
        """Rows of one series in time order."""
        return Window.partitionBy(*self.partition, *extra).orderBy(*self.order)

    def trailing(self, n: int) -> WindowSpec:
        """This row and the ``n - 1`` before it."""
        return self.window().rowsBetween(-(n - 1), 0)

    def running(self) -> WindowSpec:
        """All rows up to and including this one."""
        return self.window().rowsBetween(Window.unboundedPreceding, 0)

    def whole(self) -> WindowSpec:
        """All rows of the series, unordered frame."""
        return Window.partitionBy(*self.partition)

    def row_pos(self) -> Column:
        """0-based position of a row in its series."""
        return F.row_number().over(self.window()) - 1


FEED = SeriesSpec()
"""The daily indicator feed: series_id keyed, ordered by Dates then received_at."""

LONG = FEED.by("feature")
"""The feed in long form, one series per (series_id, feature)."""
