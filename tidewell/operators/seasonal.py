"""Deterministic seasonal regression per series: trend, five-day dummies and annual Fourier terms.

The design is built with column expressions. Parts of each series are reduced to small triangular
factors in ``applyInPandas``, and only these are brought together for the least-squares solve (18
regressors); fitted values and forecasts are dot products computed in Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.calendar import calendar_fourier
from tidewell.operators.calendar import forecast_horizon
from tidewell.spec import SeriesSpec

PERIOD = 5
FOURIER_ORDER = 6
PART_ROWS = 100_000
"""Rows of a series that one task reduces at a time."""
REGRESSORS = (["const", "trend"] + [f"s_{m}" for m in range(1, PERIOD)]
              + [f"fourier_{f}_{k}" for k in range(1, FOURIER_ORDER + 1) for f in ("sin", "cos")])
"""The 18 regressors in design order."""


def design_columns(i: Column, date: Column) -> dict[str, Column]:
    """Regressors of a row at 0-based position ``i`` dated ``date``."""
    cols = {"const": F.lit(1.0), "trend": (i + 1).cast("double")}
    for m in range(1, PERIOD):
        cols[f"s_{m}"] = F.when(i % PERIOD == m, 1.0).otherwise(0.0)
    cols.update(calendar_fourier(date, FOURIER_ORDER))
    return {n: cols[n] for n in REGRESSORS}


def add_design(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Append ``i`` and the 18 regressors."""
    staged = df.select("*", (F.row_number().over(spec.window()) - 1).alias("i"))
    cols = design_columns(F.col("i"), F.col(spec.time))
    return staged.select("*", *[c.alias(n) for n, c in cols.items()])


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``: as good as these in any least-squares fit, with few rows."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def fit_coefficients(design: DataFrame, spec: SeriesSpec, y: str = "y", part_rows: int = PART_ROWS) -> DataFrame:
    """Per series: minimum-norm least-squares coefficients of y on the regressors (rows with
    non-NULL y), the rank of that regressor matrix and the number of rows N of the series.

    Parts of ``part_rows`` neighbouring rows are each reduced to a triangular factor of 19 rows, and
    a series' factors are stacked and solved. Unlike sums of products, factors keep the precision of
    nearly collinear regressors.
    """
    keys = list(spec.partition)
    types = {f.name: f.dataType.simpleString() for f in design.schema.fields}
    key_schema = ", ".join(f"{k} {types[k]}" for k in keys)
    width = len(REGRESSORS) + 1
    rows = design.select(*keys, "i", y, *REGRESSORS, F.expr(f"i div {part_rows}").alias("_part"))

    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        # Row order fixes the rounding of near-singular solves, so sort by position.
        fit = pdf[pdf[y].notna()].sort_values("i")
        factor = _triangle(fit[[*REGRESSORS, y]].to_numpy(dtype="float64"))
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] for k in keys}, "part": [pdf["_part"].iloc[0]], "n_rows": [len(pdf)],
                             "n_fit": [len(fit)], "factor": [factor.ravel().tolist()]})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        stacked = np.concatenate([np.array(f, dtype="float64") for f in pdf.sort_values("part")["factor"]]).reshape(-1, width)
        x, target, n = stacked[:, :-1], stacked[:, -1], int(pdf["n_fit"].sum())
        if n:
            # Equilibrated columns (the trend grows with N, the rest are O(1)) make the rank
            # decision of the solve depend on the geometry rather than on units.
            norms = np.linalg.norm(x, axis=0)
            norms[norms == 0] = 1.0
            precision = np.finfo(float).eps * max(n, len(REGRESSORS))
            scaled, _, rank, _ = np.linalg.lstsq(x / norms, target, rcond=precision)
            coef = scaled / norms
        else:
            coef, rank = np.full(len(REGRESSORS), np.nan), 0
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] for k in keys}, "coef": [coef.tolist()], "rank": [int(rank)],
                             "n_rows": [int(pdf["n_rows"].sum())]})

    parts = rows.groupBy(*keys, "_part").applyInPandas(
        reduce, f"{key_schema}, part bigint, n_rows bigint, n_fit bigint, factor array<double>")
    return parts.groupBy(*keys).applyInPandas(solve, f"{key_schema}, coef array<double>, rank int, n_rows bigint")


def dot(coef: Column, names=REGRESSORS) -> Column:
    """coef . (regressor columns)."""
    terms = [F.element_at(coef, j + 1) * F.col(n) for j, n in enumerate(names)]
    return sum(terms[1:], terms[0])


def seasonal_fit(df: DataFrame, spec: SeriesSpec, y: str = "y") -> DataFrame:
    """Fitted values on every row (the projection of y on the regressors of its series)."""
    design = add_design(df, spec)
    coef = fit_coefficients(design, spec, y)
    return design.join(coef, list(spec.partition)).select(
        *spec.partition, *spec.order, dot(F.col("coef")).alias("fitted"))


def seasonal_forecast(df: DataFrame, spec: SeriesSpec, horizon: int = 360,
                      y: str = "y") -> DataFrame:
    """Predictions for the next ``horizon`` weekdays after each series' last date; NULL when the
    regressors of the fit rows have rank below 18."""
    design = add_design(df, spec)
    coef = fit_coefficients(design, spec, y)
    last = df.groupBy(*spec.partition).agg(F.max(spec.time).alias(spec.time))
    steps = forecast_horizon(last, list(spec.partition), spec.time, horizon)
    joined = steps.join(coef, list(spec.partition))
    cols = design_columns(F.col("n_rows") - 1 + F.col("step"), F.col(spec.time))
    staged = joined.select(*spec.partition, "step", spec.time, "coef", "rank",
                           *[c.alias(n) for n, c in cols.items()])
    pred = F.when(F.col("rank") >= len(REGRESSORS), dot(F.col("coef")))
    return staged.select(*spec.partition, "step", spec.time, pred.alias("prediction"))
