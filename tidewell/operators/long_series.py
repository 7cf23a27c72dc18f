"""Fills and indicators of series that are too long for one task.

Rows are numbered within their series without a task that sees all of them, and cut into blocks of
neighbouring rows. What looks back a fixed number of rows is computed within blocks that also hold a
copy of the rows just before them. What depends on all earlier rows (fills, run numbers and recursive
means) is computed within each block as if it were the first; one summary row per block then carries the
state on. Results equal those of the plain windows, which are simpler and faster where a series fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators import indicators as I
from tidewell.operators.ewm import affine_scan, affine_steps
from tidewell.session import shared_dir
from tidewell.spec import SeriesSpec

BLOCK_ROWS = 1_000_000
LOOK_BACK = 64
"""Copied rows before each block; the longest indicator reads 63 rows back."""


def number_rows(df: DataFrame, spec: SeriesSpec, out: str = "_i") -> DataFrame:
    """Append each row's 0-based position in its series.

    Rows are dealt out by ranges of series and time. A series' tasks are counted, not its rows, to find
    where each task's part of it begins.
    """
    shared_dir(df.sparkSession)
    order = [*spec.partition, *spec.order]
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    dealt = dealt.withColumn("_task", F.shiftright("_at", 33))
    parts = dealt.groupBy(*spec.partition, "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(*spec.partition).orderBy("_task")) - F.col("_n")
    parts = parts.select(*spec.partition, "_task", (before - F.col("_first")).alias("_start"))
    return dealt.join(parts, [*spec.partition, "_task"]).withColumn(out, F.col("_at") + F.col("_start")) \
        .drop("_at", "_task", "_start")


class Blocks:
    """A numeric column of a keyed table, cut into blocks; ``rows`` has their row number and state."""

    def __init__(self, df: DataFrame, spec: SeriesSpec, x: str = "value", block_rows: int = BLOCK_ROWS):
        if block_rows < LOOK_BACK:
            raise ValueError(f"blocks need at least {LOOK_BACK} rows")
        self.spec, self.x, self.block_rows, self.columns = spec, x, block_rows, df.columns
        self.key = [*spec.partition, "_block"]
        self.within = spec.by("_block")
        rows = number_rows(df, spec).withColumn("_block", F.expr(f"_i div {block_rows}"))
        self.rows = self._with_observed(rows, x)

    def _others(self, after: bool = False):
        """The blocks before (or after) one of the same series."""
        order = F.col("_block").desc() if after else F.col("_block")
        return Window.partitionBy(*self.spec.partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def _with_observed(self, rows: DataFrame, x: str) -> DataFrame:
        """Append the nearest values outside the block: ``_before``, its row ``_before_at``, and ``_after``."""
        at = F.when(F.col(x).isNotNull(), F.col("_i"))
        per = rows.groupBy(*self.key).agg(F.max_by(x, at).alias("_last"), F.max(at).alias("_at"), F.min_by(x, at).alias("_first"))
        per = per.select(*self.key, F.last("_last", ignorenulls=True).over(self._others()).alias("_before"),
                         F.max("_at").over(self._others()).alias("_before_at"),
                         F.last("_first", ignorenulls=True).over(self._others(after=True)).alias("_after"))
        return rows.join(per, self.key)

    def filled(self, backfill: bool = True) -> DataFrame:
        """The table with gaps of the column filled forward, then backward, then by 0."""
        own = self.within.running()
        back = Window.partitionBy(*self.key).orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
        steps = [F.last(self.x, ignorenulls=True).over(own), F.col("_before")]
        if backfill:
            steps += [F.last(self.x, ignorenulls=True).over(back), F.col("_after")]
        value = F.coalesce(*steps, F.lit(0.0))
        return self.rows.select(*(value.alias(c) if c == self.x else F.col(c) for c in self.columns))

    def _recent(self, rows: DataFrame) -> DataFrame:
        """Add to each block a copy of the rows just before it, with ``_own`` false."""
        last = F.col("_i") % self.block_rows >= self.block_rows - LOOK_BACK
        copies = rows.where(last).withColumn("_block", F.col("_block") + 1).withColumn("_own", F.lit(False))
        return rows.withColumn("_own", F.lit(True)).union(copies).repartition(*self.key)

    def _ewm(self, rows: DataFrame, x: str, span: float, out: str) -> DataFrame:
        """The recursive mean of ``x``: each block's own response plus what is left of the state before it."""
        before = F.last(F.when(F.col(x).isNotNull(), F.col("_i")), ignorenulls=True).over(
            self.within.window().rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("_prev", F.coalesce(before, "_before_at"))
        rows = affine_scan(affine_steps(rows, x, 2.0 / (span + 1.0), "_i", "_prev"), self.within, "_y")
        ends = rows.groupBy(*self.key).agg(F.max_by(F.struct("_L", "_y"), "_i").alias("end"))
        # One entry a block: a series of a billion rows has a thousand.
        ends = ends.groupBy(*self.spec.partition).agg(F.array_sort(F.collect_list(F.struct("_block", "end"))).alias("ends"))
        carried = F.expr("""aggregate(ends, struct(0D AS y, array(struct(0L AS _block, 0D AS _carry)) AS found),
            (s, e) -> struct(exp(e.end._L) * s.y + e.end._y AS y,
                             concat(s.found, array(struct(e._block + 1 AS _block, exp(e.end._L) * s.y + e.end._y AS _carry))) AS found)).found""")
        carried = ends.select(*self.spec.partition, F.inline(carried))
        y = F.when(F.col("_seen"), F.col("_y") + F.exp("_L") * F.col("_carry"))
        return rows.join(carried, self.key).withColumn(out, y).drop("_prev", "_lna", "_beta", "_seen", "_L", "_y", "_carry")

    def indicators(self) -> DataFrame:
        """All 28 features of the column, as for series that fit a task."""
        from tidewell.operators.pipeline import SUFFIXES

        x, spec = self.x, self.within
        rows = self._ewm(self._ewm(self.rows, x, 12.0, "_fast"), x, 26.0, "_slow")
        rows = rows.withColumn("macd", F.col("_fast") - F.col("_slow")).drop("_before_at", "_fast", "_slow")
        known = self._with_observed(rows.drop("_before", "_after").withColumnRenamed("macd", "_macd"), "_macd")
        known = self._ewm(known.drop("_before", "_after"), "_macd", 9.0, "macd_signal").withColumnRenamed("_macd", "macd").drop("_before_at")
        state = self.rows.select(*self.spec.row_key, *self.spec.extra_partition, F.coalesce(
            F.last(x, ignorenulls=True).over(spec.running()), "_before").alias("_filled"))
        key = list(dict.fromkeys([*self.spec.row_key, *self.spec.extra_partition]))
        df = self._recent(known.join(state, key))
        df = I.add_rsi(df, spec, x)
        df = I.add_bollinger(df, spec, x)
        df = I.add_rate_of_change(df, spec, "_filled")
        df = I.add_volatility(df, spec, "_filled", ratios=True)
        df = I.add_zscore(df, spec, x)
        df = I.add_direction(df, spec, x)
        df = I.add_up_down(df, spec, x, direction="direction")
        df = I.add_log_diff(df, spec, x)
        df = I.add_lags(df, spec, x)
        df = I.add_rolling(df, spec, x)
        turn = F.when(F.col("direction") == F.lag("direction", 1).over(spec.window()), 0).otherwise(1)
        df = df.withColumn("_turn", turn).where("_own")
        turns = df.groupBy(*self.key).agg(F.sum("_turn").alias("_turns"))
        turns = turns.select(*self.key, F.coalesce(F.sum("_turns").over(self._others()), F.lit(0)).alias("_turns"))
        df = df.join(turns, self.key).withColumn("streak", F.sum("_turn").over(spec.running()) + F.col("_turns"))
        return df.select(*self.columns, *SUFFIXES)
