"""Row-counting window features: lags, changes, rolling statistics and technical indicators.

Each ``add_*`` function takes a DataFrame holding a numeric column and a :class:`SeriesSpec`,
and returns it with the feature columns appended. All are built-in window expressions, so they
stay inside the JVM and share one sort of each series. A window that has to read another
window's output is placed in a later ``select``; Spark collapses adjacent windows of the same
specification into one operator.

Conventions, applied everywhere:

* an n-row statistic uses this row and the n - 1 before it and is NULL unless all n rows exist
  and hold non-NULL values;
* a ratio whose denominator is 0 is NULL (never an error, never infinity);
* when every value of a window is equal, its mean is that value and its deviation exactly 0, so
  rounding noise is not blown up by the 1e-8 denominators.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numeric import EPS, col, safe_div
from tidewell.operators.clean import forward_fill
from tidewell.spec import SeriesSpec

ANNUAL = math.sqrt(252.0)
"""Annualisation factor of daily volatility: the square root of 252 trading days."""


def full(fn: Callable[[Column], Column], x: str | Column, spec: SeriesSpec, n: int) -> Column:
    """``fn`` over the trailing n rows, NULL unless all n rows exist and are non-NULL."""
    w = spec.trailing(n)
    v = col(x)
    return F.when(F.count(v).over(w) == n, fn(v).over(w))


def rolling_mean(x: str | Column, spec: SeriesSpec, n: int) -> Column:
    w = spec.trailing(n)
    v = col(x)
    flat = F.min(v).over(w) == F.max(v).over(w)
    return F.when(F.count(v).over(w) == n,
                  F.when(flat, F.max(v).over(w)).otherwise(F.avg(v).over(w)))


def rolling_std(x: str | Column, spec: SeriesSpec, n: int) -> Column:
    """Sample standard deviation (divisor n - 1) of the trailing n rows."""
    w = spec.trailing(n)
    v = col(x)
    flat = F.min(v).over(w) == F.max(v).over(w)
    return F.when(F.count(v).over(w) == n,
                  F.when(flat, F.lit(0.0)).otherwise(F.stddev_samp(v).over(w)))


def add_moments(df: DataFrame, spec: SeriesSpec, x: str, windows: Sequence[int]) -> DataFrame:
    """``_mean_n`` and ``_std_n``: mean and sample deviation of the trailing n rows, for every n.

    A frame of n rows is joined from two shorter ones that lie end to end, so a row costs a few
    steps however long its windows are, instead of one for each row of each window.
    """
    w, v = spec.window(), F.col(x)
    out = df.select("*", F.row_number().over(w).alias("_row"), F.lag(v, 1).over(w).alias("_before"),
                    v.cast("double").alias("_s1"), F.when(v.isNotNull(), F.lit(0.0)).alias("_q1"))
    changed = F.when(~v.eqNullSafe(F.col("_before")), F.col("_row"))
    out = out.select("*", F.last(changed, ignorenulls=True).over(spec.running()).alias("_since"))
    sizes = [1]
    for n in sorted(windows):
        a = max(k for k in sizes if k <= n)
        while a < n:
            b = max(k for k in sizes if k <= n - a)
            out = out.select("*", F.lag(f"_s{b}", a).over(w).alias("_sb"), F.lag(f"_q{b}", a).over(w).alias("_qb"))
            gap = F.col("_sb") / b - F.col(f"_s{a}") / a
            out = out.select("*", (F.col(f"_s{a}") + F.col("_sb")).alias(f"_s{a + b}"),
                             (F.col(f"_q{a}") + F.col("_qb") + gap * gap * (a * b / (a + b))).alias(f"_q{a + b}")) \
                .drop("_sb", "_qb")
            a += b
            sizes.append(a)
    cols = []
    for n in windows:
        full_frame, flat = F.col(f"_s{n}").isNotNull(), F.col("_row") - F.col("_since") >= n - 1
        cols += [F.when(full_frame, F.when(flat, v).otherwise(F.col(f"_s{n}") / n)).alias(f"_mean_{n}"),
                 F.when(full_frame, F.when(flat, F.lit(0.0)).otherwise(F.sqrt(F.col(f"_q{n}") / (n - 1))))
                 .alias(f"_std_{n}")]
    return out.select(*df.columns, *cols)


def _keep(df: DataFrame, drop: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(drop)]


def add_lags(df: DataFrame, spec: SeriesSpec, x: str = "value",
             lags: Sequence[int] = (1, 2, 5), prefix: str = "lag_") -> DataFrame:
    """``lag_k``: the value k rows earlier in the series."""
    w = spec.window()
    return df.select("*", *[F.lag(x, k).over(w).alias(f"{prefix}{k}") for k in lags])


def add_diff(df: DataFrame, spec: SeriesSpec, x: str = "value", out: str = "diff") -> DataFrame:
    """Change from the previous row; NULL on the first row or when either value is NULL."""
    return df.select("*", (F.col(x) - F.lag(x, 1).over(spec.window())).alias(out))


def add_direction(df: DataFrame, spec: SeriesSpec, x: str = "value",
                  out: str = "direction") -> DataFrame:
    """Sign (-1, 0, 1) of the change from the previous row."""
    d = F.col(x) - F.lag(x, 1).over(spec.window())
    return df.select("*", F.signum(d).cast("int").alias(out))


def add_streak(df: DataFrame, spec: SeriesSpec, x: str = "value", out: str = "streak",
               direction: str | None = None) -> DataFrame:
    """Running count of rows whose direction differs from the previous row's.

    A NULL direction differs from every direction, NULL included, so the first row counts and
    missing changes each start a new run. The result is a run id, not a run length.
    """
    tmp = direction or "_dir"
    base = df if direction else add_direction(df, spec, x, tmp)
    w = spec.window()
    changed = F.when(F.col(tmp) == F.lag(tmp, 1).over(w), 0).otherwise(1)
    staged = base.select("*", changed.alias("_chg"))
    out_df = staged.select("*", F.sum("_chg").over(spec.running()).alias(out))
    return out_df.select(*_keep(out_df, ["_chg"] + ([] if direction else [tmp])))


def add_up_down(df: DataFrame, spec: SeriesSpec, x: str = "value",
                direction: str | None = None) -> DataFrame:
    """``up_days`` / ``down_days``: 1 when this row and the two before rose (fell), else 0."""
    tmp = direction or "_dir"
    base = df if direction else add_direction(df, spec, x, tmp)
    w = spec.window()
    d0, d1, d2 = F.col(tmp), F.lag(tmp, 1).over(w), F.lag(tmp, 2).over(w)
    up = F.when((d0 == 1) & (d1 == 1) & (d2 == 1), 1).otherwise(0)
    down = F.when((d0 == -1) & (d1 == -1) & (d2 == -1), 1).otherwise(0)
    out_df = base.select("*", up.alias("up_days"), down.alias("down_days"))
    return out_df if direction else out_df.drop(tmp)


def add_log_diff(df: DataFrame, spec: SeriesSpec, x: str = "value",
                 out: str = "log_diff", shift: float = 1e-6) -> DataFrame:
    """ln(x + shift) - ln(x_prev + shift), NULL where either argument is not positive."""
    lv = F.when(F.col(x) + shift > 0, F.log(F.col(x) + shift))
    staged = df.select("*", lv.alias("_lv"))
    res = staged.select("*", (F.col("_lv") - F.lag("_lv", 1).over(spec.window())).alias(out))
    return res.drop("_lv")


def add_rolling(df: DataFrame, spec: SeriesSpec, x: str = "value",
                windows: Sequence[int] = (3, 5), mean: bool = True, std: bool = True) -> DataFrame:
    """``roll_mean_n`` and ``roll_std_n`` over the trailing n rows."""
    cols = []
    for n in windows:
        if mean:
            cols.append(rolling_mean(x, spec, n).alias(f"roll_mean_{n}"))
        if std:
            cols.append(rolling_std(x, spec, n).alias(f"roll_std_{n}"))
    return df.select("*", *cols)


def add_zscore(df: DataFrame, spec: SeriesSpec, x: str = "value",
               windows: Sequence[int] = (5, 21, 63), joined: bool = True) -> DataFrame:
    """``zscore_nd`` = (x - m) / (s + 1e-8); exactly 0 when the n values are equal.

    ``joined`` takes the moments from joined frames, which is faster on many rows but adds steps to
    the plan; without it each window reads its own frame, for plans that are long already.
    """
    if joined:
        return add_moments(df, spec, x, windows).select(*df.columns, *[
            F.when(F.col(f"_std_{n}") == 0, F.lit(0.0))
            .otherwise((F.col(x) - F.col(f"_mean_{n}")) / (F.col(f"_std_{n}") + EPS)).alias(f"zscore_{n}d")
            for n in windows])
    cols = []
    for n in windows:
        w = spec.trailing(n)
        v = F.col(x)
        z = F.when(F.min(v).over(w) == F.max(v).over(w), F.lit(0.0)).otherwise(
            (v - F.avg(v).over(w)) / (F.stddev_samp(v).over(w) + EPS))
        cols.append(F.when(F.count(v).over(w) == n, z).alias(f"zscore_{n}d"))
    return df.select("*", *cols)


def add_bollinger(df: DataFrame, spec: SeriesSpec, x: str = "value", n: int = 20,
                  k: float = 2.0) -> DataFrame:
    """``bb_upper``/``bb_lower`` = n-row mean +/- k sample deviations; ``bb_width`` relative to the mean."""
    staged = df.select("*", rolling_mean(x, spec, n).alias("_m"),
                       rolling_std(x, spec, n).alias("_s"))
    upper = F.col("_m") + k * F.col("_s")
    lower = F.col("_m") - k * F.col("_s")
    width = safe_div(upper - lower, F.col("_m") + EPS)
    res = staged.select("*", upper.alias("bb_upper"), lower.alias("bb_lower"),
                        width.alias("bb_width"))
    return res.drop("_m", "_s")


def add_rsi(df: DataFrame, spec: SeriesSpec, x: str = "value", n: int = 14,
            out: str | None = None) -> DataFrame:
    """Relative strength index from simple n-row means of gains and losses.

    A missing change counts as zero gain and zero loss, so the index starts on row n; a flat
    series gives 0.
    """
    out = out or f"rsi_{n}"
    d = F.col(x) - F.lag(x, 1).over(spec.window())
    staged = df.select("*", F.when(d > 0, d).otherwise(F.lit(0.0)).alias("_gain"),
                       F.when(d < 0, -d).otherwise(F.lit(0.0)).alias("_loss"))
    w = spec.trailing(n)
    ready = F.count(F.lit(1)).over(w) == n
    g = F.avg("_gain").over(w)
    loss = F.avg("_loss").over(w)
    rsi = F.when(ready, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / (loss + EPS)))
    return staged.select("*", rsi.alias(out)).drop("_gain", "_loss")


def add_returns(df: DataFrame, spec: SeriesSpec, x: str = "value", periods: Sequence[int] = (1,),
                out: str = "pct_change_{k}", scale: float = 1.0) -> DataFrame:
    """scale * (f / f_k - 1) on the forward-filled value f; NULL when f_k is 0 or missing."""
    staged = df.select("*", forward_fill(x, spec).alias("_f"))
    w = spec.window()
    cols = []
    for k in periods:
        prev = F.lag("_f", k).over(w)
        cols.append((F.lit(scale) * (safe_div(F.col("_f"), prev) - 1)).alias(out.format(k=k)))
    return staged.select("*", *cols).drop("_f")


def add_rate_of_change(df: DataFrame, spec: SeriesSpec, x: str = "value",
                       periods: Sequence[int] = (5, 21)) -> DataFrame:
    """``roc_k`` = 100 * percentage change over k rows, on forward-filled values."""
    return add_returns(df, spec, x, periods, "roc_{k}", 100.0)


def add_volatility(df: DataFrame, spec: SeriesSpec, x: str = "value",
                   windows: Sequence[int] = (5, 21, 63), ratios: bool = False,
                   levels: bool = True) -> DataFrame:
    """``volatility_nd``: sqrt(252) x sample deviation of one-row returns over n rows.

    With ``ratios``, ``vol_ratio_a_b`` = v_a / (v_b + 1e-8) for adjacent windows a < b.
    """
    staged = add_returns(df, spec, x, (1,), "_r")
    vols = {n: (F.lit(ANNUAL) * rolling_std("_r", spec, n)) for n in windows}
    staged = staged.select("*", *[v.alias(f"_v{n}") for n, v in vols.items()])
    cols = []
    if levels:
        cols += [F.col(f"_v{n}").alias(f"volatility_{n}d") for n in windows]
    if ratios:
        for a, b in zip(windows[:-1], windows[1:]):
            cols.append((F.col(f"_v{a}") / (F.col(f"_v{b}") + EPS)).alias(f"vol_ratio_{a}_{b}"))
    res = staged.select("*", *cols)
    return res.drop("_r", *[f"_v{n}" for n in windows])
