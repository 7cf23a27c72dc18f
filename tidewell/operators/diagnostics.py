"""Per-series diagnostics of a target: trend, serial dependence, spectrum and smoothing.

Input is a table with the series keys, the order columns and a target column ``y`` (finite or
NULL), hash-partitioned by series. Statistics over a whole series are window aggregates or
grouped aggregates, so they stay JVM-side. Two computations need a per-series numeric routine
(the FFT of the periodogram and the local regressions of LOWESS); they run through
``applyInPandas`` on one series at a time. A series is bounded by the business-day calendar, so
such a group never grows with the number of series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numeric import safe_corr
from tidewell.spec import SeriesSpec


def _slope_parts(x: Column, y: Column) -> tuple[Column, Column, Column]:
    """Masked x and y (both kept only where both are non-NULL) and the pair count."""
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y), both


def add_linear_trend(df: DataFrame, spec: SeriesSpec, y: str = "y") -> DataFrame:
    """Least-squares line of y on the 0-based row position i, per series, as window aggregates.

    Appends ``i``, ``slope``, ``intercept`` and ``trend``; all three NULL for a series with fewer
    than 2 non-NULL values.
    """
    staged = df.select("*", (F.row_number().over(spec.window()) - 1).cast("bigint").alias("i"))
    w = spec.whole()
    xi, yv, _ = _slope_parts(F.col("i").cast("double"), F.col(y))
    n = F.count(yv).over(w)
    var = F.var_pop(xi).over(w)
    slope = F.when((n >= 2) & (var > 0), F.covar_pop(xi, yv).over(w) / var)
    staged = staged.select("*", slope.alias("slope"), F.avg(xi).over(w).alias("_mx"),
                           F.avg(yv).over(w).alias("_my"))
    intercept = F.col("_my") - F.col("slope") * F.col("_mx")
    out = staged.select("*", F.when(F.col("slope").isNotNull(), intercept).alias("intercept"))
    return out.select("*", (F.col("intercept") + F.col("slope") * F.col("i")).alias("trend")) \
        .drop("_mx", "_my")


def _lagged(df: DataFrame, spec: SeriesSpec, y: str, lags: Sequence[int]) -> DataFrame:
    """Long table (keys, lag, x, y): y on each row with x = y ``lag`` rows earlier."""
    w = spec.window()
    wide = df.select(*spec.partition, F.col(y).alias("_y"),
                     *[F.lag(y, k).over(w).alias(f"_x{k}") for k in lags])
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_x{k}").alias("x"))
                                for k in lags]))
    return wide.select(*spec.partition, F.col("_y").alias("y"), pairs.alias("_p")).select(
        *spec.partition, F.col("_p.lag").cast("int").alias("lag"), F.col("_p.x").alias("x"), "y")


def lag_regression(df: DataFrame, spec: SeriesSpec, y: str = "y",
                   lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Per series and lag: pair count, slope and intercept of y on its lagged value."""
    long = _lagged(df, spec, y, lags)
    x, yy, both = _slope_parts(F.col("x"), F.col("y"))
    agg = long.groupBy(*spec.partition, "lag").agg(
        F.count_if(both).alias("n_pairs"), F.var_samp(x).alias("_vx"),
        F.covar_samp(x, yy).alias("_cxy"), F.avg(x).alias("_mx"), F.avg(yy).alias("_my"),
        F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    ok = (F.col("n_pairs") >= 2) & (F.col("_lo") < F.col("_hi")) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return agg.select(*spec.partition, "lag", "n_pairs", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def lag_correlation(df: DataFrame, spec: SeriesSpec, y: str = "y",
                    lags: Sequence[int] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Per series and lag: pair count and Pearson r of y with its lagged value."""
    long = _lagged(df, spec, y, lags)
    x, yy, both = _slope_parts(F.col("x"), F.col("y"))
    flat = (F.min(x) == F.max(x)) | (F.min(yy) == F.max(yy))
    return long.groupBy(*spec.partition, "lag").agg(
        F.count_if(both).alias("n_pairs"),
        F.when(~flat, safe_corr(F.col("x"), F.col("y"))).alias("corr"))


def add_standardized(df: DataFrame, spec: SeriesSpec, y: str = "y", out: str = "z") -> DataFrame:
    """(y - mean) / sample deviation over each whole series; NULL when the deviation is 0 or NULL."""
    w = spec.whole()
    s = F.stddev_samp(y).over(w)
    flat = F.min(y).over(w) == F.max(y).over(w)
    z = F.when(~flat & (s > 0), (F.col(y) - F.avg(y).over(w)) / s)
    return df.select("*", z.alias(out))


def add_centered_mean(df: DataFrame, spec: SeriesSpec, y: str = "y", half: int = 130,
                      min_values: int = 183, out: str = "cma_261") -> DataFrame:
    """Mean of the non-NULL y from ``half`` rows before to ``half`` after, given enough values."""
    w = spec.window().rowsBetween(-half, half)
    return df.select("*", F.when(F.count(y).over(w) >= min_values, F.avg(y).over(w)).alias(out))


def pacf(df: DataFrame, spec: SeriesSpec, y: str = "y", max_lag: int = 6,
         z: float = 1.96) -> DataFrame:
    """Partial autocorrelation by Yule-Walker (autocovariances over N) with a +/- z/sqrt(N) band.

    Autocovariances come from lagged products over the non-NULL values in order; the
    Durbin-Levinson recursion then runs as column arithmetic on one row per series.
    """
    vals = df.where(F.col(y).isNotNull())
    w = spec.window()
    dev = F.col(y) - F.avg(y).over(spec.whole())
    # The deviations of a constant series are rounding errors at most.
    flat = F.min(y).over(spec.whole()) == F.max(y).over(spec.whole())
    staged = vals.select(*spec.partition, *spec.order, F.when(flat, 0.0).otherwise(dev).alias("_d"))
    staged = staged.select("*", *[F.lag("_d", k).over(w).alias(f"_d{k}")
                                  for k in range(1, max_lag + 1)])
    gam = staged.groupBy(*spec.partition).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("_d") * (F.col("_d") if k == 0 else F.col(f"_d{k}"))).alias(f"g{k}")
          for k in range(max_lag + 1)])
    # Series without any value still get their rows, with NULL results.
    every = df.select(*spec.partition).distinct()
    gam = every.join(gam, list(spec.partition), "left").fillna(0, subset=["n"])
    n = F.col("n")
    rho = {k: F.col(f"g{k}") / F.col("g0") for k in range(1, max_lag + 1)}
    cur = gam.select("*", *[F.when(F.col("g0") != 0, r).alias(f"r{k}") for k, r in rho.items()])
    cur = cur.select("*", F.col("r1").alias("p1_1"))
    for k in range(2, max_lag + 1):
        num = F.col(f"r{k}") - sum((F.col(f"p{k - 1}_{j}") * F.col(f"r{k - j}")
                                    for j in range(1, k)), F.lit(0.0))
        den = F.lit(1.0) - sum((F.col(f"p{k - 1}_{j}") * F.col(f"r{j}") for j in range(1, k)),
                               F.lit(0.0))
        cur = cur.select("*", F.when(den != 0, num / den).alias(f"p{k}_{k}"))
        cur = cur.select("*", *[(F.col(f"p{k - 1}_{j}") - F.col(f"p{k}_{k}")
                                 * F.col(f"p{k - 1}_{k - j}")).alias(f"p{k}_{j}")
                                for j in range(1, k)])
    entries = [F.struct(F.lit(0).alias("lag"),
                        F.when((n > 0) & (F.col("g0") != 0), F.lit(1.0)).alias("pacf"))]
    entries += [F.struct(F.lit(k).alias("lag"),
                         F.when((n > k) & (F.col("g0") != 0), F.col(f"p{k}_{k}")).alias("pacf"))
                for k in range(1, max_lag + 1)]
    band = F.when(n > 0, F.lit(z) / F.sqrt(n.cast("double")))
    out = cur.select(*spec.partition, band.alias("band"), F.explode(F.array(*entries)).alias("_e"))
    return out.select(*spec.partition, F.col("_e.lag").alias("lag"), F.col("_e.pacf").alias("pacf"),
                      "band")


def _series_values(df: DataFrame, spec: SeriesSpec, y: str) -> DataFrame:
    w = spec.window()
    return df.where(F.col(y).isNotNull()).select(
        *spec.partition, (F.row_number().over(w) - 1).alias("t"), F.col(y).alias("y"))


def periodogram(df: DataFrame, spec: SeriesSpec, y: str = "y", fs: float = 365.0) -> DataFrame:
    """One-sided periodogram of the linearly detrended non-NULL values of each series.

    Frequencies k fs / N for k = 0..N/2; power |DFT|^2 / N^2, doubled except at 0 and Nyquist.
    The FFT runs per series in ``applyInPandas`` (N log N instead of N^2 window sums).
    """
    keys = list(spec.partition)
    key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name in keys}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys]
                       + ["k int", "frequency double", "power double"])

    def spectrum(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        v = pdf["y"].to_numpy(dtype="float64")
        n = len(v)
        if n < 2:
            return pd.DataFrame(columns=[*keys, "k", "frequency", "power"])
        t = np.arange(n, dtype="float64")
        a = np.vstack([t, np.ones(n)]).T
        coef, *_ = np.linalg.lstsq(a, v, rcond=None)
        r = v - a @ coef
        p = np.abs(np.fft.rfft(r)) ** 2 / (n * n)
        p[1:] *= 2.0
        if n % 2 == 0:
            p[-1] /= 2.0
        k = np.arange(len(p))
        out = pd.DataFrame({"k": k.astype("int32"), "frequency": k * fs / n, "power": p})
        for key in keys:
            out.insert(0, key, pdf[key].iloc[0])
        return out[[*keys, "k", "frequency", "power"]]

    return _series_values(df, spec, y).groupBy(*keys).applyInPandas(spectrum, schema)


def lowess_fit(x: np.ndarray, y: np.ndarray, frac: float = 2.0 / 3.0,
               iterations: int = 3) -> np.ndarray:
    """Robust locally weighted linear fit at every point (tricube weights on the k = floor(frac n)
    nearest points, then ``iterations`` bisquare robustness passes)."""
    n = len(x)
    k = int(math.floor(frac * n))
    k = max(k, 1)
    order = np.argsort(x, kind="mergesort")
    xs, ys = x[order], y[order]
    fitted = np.empty(n)
    robust = np.ones(n)
    for it in range(iterations + 1):
        left = 0
        for j in range(n):
            # The k nearest points of xs[j] are a contiguous window of the sorted values.
            while left + k < n and xs[j] - xs[left] > xs[left + k] - xs[j]:
                left += 1
            lo, hi = left, left + k
            h = max(xs[j] - xs[lo], xs[hi - 1] - xs[j])
            if h > 0:
                # Points outside the window are at least h away and get no weight.
                xw, yw = xs[lo:hi], ys[lo:hi]
                d = np.abs(xw - xs[j])
                w = np.where(d < h, (1.0 - (d / h) ** 3) ** 3, 0.0) * robust[lo:hi]
            else:
                xw, yw = xs, ys
                w = np.where(xs == xs[j], 1.0, 0.0) * robust
            sw = w.sum()
            if sw <= 0:
                fitted[j] = np.nan
                continue
            mx = (w * xw).sum() / sw
            my = (w * yw).sum() / sw
            vx = (w * (xw - mx) ** 2).sum()
            if vx > 0:
                b = (w * (xw - mx) * (yw - my)).sum() / vx
                fitted[j] = my + b * (xs[j] - mx)
            else:
                fitted[j] = my
        if it == iterations:
            break
        resid = ys - fitted
        s = np.median(np.abs(resid))
        if not s > 0:
            break
        u = resid / (6.0 * s)
        robust = np.where(np.abs(u) < 1.0, (1.0 - u * u) ** 2, 0.0)
    out = np.empty(n)
    out[order] = fitted
    return out


def lowess_smooth(df: DataFrame, spec: SeriesSpec, y: str = "y", frac: float = 2.0 / 3.0,
                  iterations: int = 3) -> DataFrame:
    """LOWESS of y against its lag-1 value per series; one row per complete (x, y) point."""
    w = spec.window()
    pts = df.select(*spec.partition, *spec.order, F.lag(y, 1).over(w).alias("x"),
                    F.col(y).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    types = {f.name: f.dataType.simpleString() for f in pts.schema.fields}
    cols = [*spec.partition, *spec.order, "x", "y"]
    schema = ", ".join([f"{c} {types[c]}" for c in cols] + ["fitted double"])

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[cols].reset_index(drop=True)
        if len(pdf) < 3:
            return pdf.assign(fitted=np.nan)
        fit = lowess_fit(pdf["x"].to_numpy(float), pdf["y"].to_numpy(float), frac, iterations)
        return pdf.assign(fitted=fit)

    return pts.groupBy(*spec.partition).applyInPandas(smooth, schema)

