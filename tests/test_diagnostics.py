"""Per-series diagnostics: restating SQL where it states the result, NumPy brute force elsewhere."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_frames_match, run_sql, spark_pdf
from tidewell.operators.diagnostics import lowess_fit
from tidewell.plans import diagnostic_jobs as D
from tidewell.plans.sql_common import TARGET_FEED

KEY = ["series_id", "Dates", "received_at"]

CASES = [
    (D.linear_trend_job, D.LINEAR_TREND_SQL, KEY),
    (D.lag_regression_job, D.LAG_REGRESSION_SQL, ["series_id", "lag"]),
    (D.lag_correlation_job, D.LAG_CORRELATION_SQL, ["series_id", "lag"]),
    (D.standardize_series_job, D.STANDARDIZE_SERIES_SQL, KEY),
    (D.centered_moving_average_job, D.CENTERED_MOVING_AVERAGE_SQL, KEY),
    (D.periodogram_job, D.PERIODOGRAM_SQL, ["series_id", "k"]),
    (D.seasonal_design_job, D.SEASONAL_DESIGN_SQL, KEY),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_matches_restating_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    assert_frames_match(spark_pdf(job(spark, root)), run_sql(root, sql), key,
                        rtol=1e-7, atol=1e-9)


def _series(root):
    t = run_sql(root, f"WITH {TARGET_FEED} SELECT * FROM tgt ORDER BY series_id, i")
    return {k: g.reset_index(drop=True) for k, g in t.groupby("series_id")}


def test_pacf_matches_durbin_levinson(spark, root_odd):
    got = spark_pdf(D.pacf_job(spark, root_odd))
    for sid, g in _series(root_odd).items():
        y = g["y"].dropna().to_numpy()
        n = len(y)
        rows = got[got.series_id == sid].set_index("lag")
        assert sorted(rows.index) == list(range(7))
        if n == 0:
            continue
        d = y - y.mean()
        gam = np.array([(d[k:] * d[:n - k]).sum() / n if k < n else 0.0 for k in range(7)])
        assert np.isclose(rows.loc[0, "band"], 1.96 / np.sqrt(n))
        if gam[0] == 0:
            continue
        rho = gam / gam[0]
        for k in range(1, 7):
            if n <= k:
                assert np.isnan(rows.loc[k, "pacf"]) or rows.loc[k, "pacf"] is None
                continue
            r = np.array([[rho[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(r, rho[1:k + 1])
            assert np.isclose(rows.loc[k, "pacf"], phi[-1], rtol=1e-6, atol=1e-9), (sid, k)


def _lowess_brute(x, y, frac=2 / 3, it=3):
    n = len(x)
    k = int(np.floor(frac * n))
    rob = np.ones(n)
    fit = np.zeros(n)
    for _ in range(it + 1):
        for j in range(n):
            d = np.abs(x - x[j])
            h = np.sort(d)[k - 1]
            w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) * rob
            mx, my = (w * x).sum() / w.sum(), (w * y).sum() / w.sum()
            vx = (w * (x - mx) ** 2).sum()
            fit[j] = my + ((w * (x - mx) * (y - my)).sum() / vx) * (x[j] - mx) if vx > 0 else my
        e = y - fit
        s = np.median(np.abs(e))
        u = e / (6 * s)
        rob = np.where(np.abs(u) < 1, (1 - u * u) ** 2, 0.0)
    return fit


def test_lowess_matches_brute_force():
    rng = np.random.default_rng(7)
    x = rng.normal(size=60)
    y = 0.5 * x + rng.normal(scale=0.3, size=60)
    y[5] += 6.0  # an outlier the robustness passes should down-weight
    assert np.allclose(lowess_fit(x, y), _lowess_brute(x, y), rtol=1e-9, atol=1e-12)


def test_lowess_job_rows(spark, root_odd):
    got = spark_pdf(D.lowess_smooth_job(spark, root_odd))
    for sid, g in _series(root_odd).items():
        y = g["y"].to_numpy()
        x = np.concatenate([[np.nan], y[:-1]])
        ok = ~np.isnan(x) & ~np.isnan(y)
        rows = got[got.series_id == sid]
        assert len(rows) == ok.sum()
        if ok.sum() >= 3:
            want = _lowess_brute(x[ok], y[ok])
            have = rows.sort_values(["Dates", "received_at"])["fitted"].to_numpy()
            assert np.allclose(have, want, rtol=1e-7, atol=1e-9, equal_nan=True), sid


def test_seasonal_fit_and_forecast_match_numpy(spark, root_odd):
    fit = spark_pdf(D.seasonal_fit_job(spark, root_odd))
    fc = spark_pdf(D.seasonal_forecast_job(spark, root_odd))
    design = spark_pdf(D.seasonal_design_job(spark, root_odd))
    for sid, g in _series(root_odd).items():
        dz = design[design.series_id == sid].sort_values(["Dates", "received_at"])
        x = dz.iloc[:, 3:].to_numpy()
        y = g["y"].to_numpy()
        ok = ~np.isnan(y)
        coef, *_ = np.linalg.lstsq(x[ok], y[ok], rcond=None)
        have = fit[fit.series_id == sid].sort_values(["Dates", "received_at"])["fitted"].to_numpy()
        if np.linalg.matrix_rank(x[ok]) == 18:
            assert np.allclose(have, x @ coef, rtol=1e-6, atol=1e-6), sid
        else:
            # Collinear regressors: the fitted values must still be a least-squares projection.
            best = np.linalg.norm(y[ok] - x[ok] @ coef)
            assert np.linalg.norm(y[ok] - have[ok]) <= best * (1 + 1e-3) + 1e-12, sid
        steps = fc[fc.series_id == sid]
        assert len(steps) == 360
        if np.linalg.matrix_rank(x[ok]) < 18:
            assert steps["prediction"].isna().all()


def test_seasonal_solve_from_parts_equals_whole_series(spark):
    """Coefficients, rank and predictions of series reduced in many parts, against NumPy on whole matrices."""
    from pyspark.sql import functions as F

    from tidewell.operators import seasonal as S
    from tidewell.spec import FEED

    # Made-up series: one of 900 days with gaps, and one too short for 18 regressors.
    days = spark.range(960).selectExpr("IF(id < 900, 1L, 2L) AS series_id", "date_add(date'2015-03-02', cast(id AS int)) AS Dates",
                                       "0 AS received_at", "IF(id % 11 = 3, NULL, sin(id / 40) + id / 300 + pmod(id * 7919, 13) / 9) AS y")
    design = S.add_design(days.where("series_id = 1 OR Dates < date'2017-08-31'"), FEED)
    got = {r.series_id: r for r in S.fit_coefficients(design, FEED, part_rows=70).collect()}
    for series, rows in design.orderBy("i").toPandas().groupby("series_id"):
        fit = rows[rows.y.notna()]
        coef, _, rank, _ = np.linalg.lstsq(fit[S.REGRESSORS].to_numpy(), fit["y"].to_numpy(), rcond=None)
        assert (got[series]["rank"], got[series].n_rows) == (rank, len(rows))
        if rank == 18:
            assert np.allclose(got[series].coef, coef, rtol=1e-8, atol=1e-10)
    whole = S.seasonal_forecast(days.where("series_id = 1"), FEED, horizon=5).orderBy("step").toPandas()
    coef, last = np.array(got[1].coef), days.where("series_id = 1").agg(F.max("Dates")).first()[0]
    future = pd.bdate_range(pd.Timestamp(last) + pd.Timedelta(days=1), periods=5)
    for h, (day, prediction) in enumerate(zip(future, whole.prediction), 1):
        i, f = 899 + h, (day.dayofyear - 1) / (366 if day.is_leap_year else 365)
        x = [1, i + 1, *(float(i % 5 == m) for m in range(1, 5)), *(g(2 * np.pi * k * f) for k in range(1, 7) for g in (np.sin, np.cos))]
        assert np.isclose(prediction, coef @ x, rtol=1e-9)
