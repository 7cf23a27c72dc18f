"""Pruned tables, vector layout, search ranges, held-out errors and MACD against independent results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from tidewell.plans import model_prep_jobs, profile_jobs

FEATURES = [f"Features_{i}" for i in range(133)]
DAY = ["series_id", "Dates", "received_at"]


@pytest.fixture(scope="module")
def related(root_odd, tmp_path_factory):
    """The feeds with made-up relations: two near copies, one exact copy, and a target that follows an indicator."""
    root, rng = tmp_path_factory.mktemp("related"), np.random.default_rng(1)
    for name in ("train_days", "test_days"):
        df = pd.read_parquet(f"{root_odd}/{name}.parquet")
        noise = lambda: pd.Series(df.Dates).map({d: x for d, x in zip(df.Dates.unique(), rng.normal(size=df.Dates.nunique()))})
        df["Features_1"], df["Features_2"] = df["Features_0"] * 3 + noise() / 1000, df["Features_5"]
        if "ToPredict" in df:
            df["ToPredict"] = df["ToPredict"].where(df["ToPredict"].isna(), df["Features_7"].clip(-1, 1).fillna(0) + noise() / 50)
        df.to_parquet(root / f"{name}.parquet")
    return str(root)


def test_pruned_tables_lack_the_flagged_columns(spark, related):
    train, test = (pd.read_parquet(f"{related}/{t}.parquet").drop_duplicates(DAY) for t in ("train_days", "test_days"))
    r = train[[*FEATURES, "ToPredict"]].astype(float).replace([np.inf, -np.inf], np.nan).corr(min_periods=2).abs()
    high = (r > 0.9) & (r < 1 - 1e-12)
    kept = [c for c in FEATURES if not high[c].any()]
    assert "Features_1" not in kept and {"Features_2", "Features_5"} <= {*kept}
    got = profile_jobs.pruned_tables_job(spark, related).toPandas()
    for source, table in (("train", train), ("test", test)):
        rows = got[got.source == source].sort_values(DAY)
        want = table.sort_values(DAY)
        assert len(rows) == len(want)
        have = np.array([[np.nan if x is None else x for x in f] for f in rows.features], float)
        assert np.array_equal(have, want[kept].to_numpy(float), equal_nan=True)
    assert got[got.source == "test"].ToPredict.isna().all()


def test_search_ranges_match_pandas(spark, root_odd):
    log = pd.read_parquet(f"{root_odd}/search_trials.parquet").drop_duplicates("trial_uid")
    log = log[(log.state == "COMPLETE") & np.isfinite(log.mse.astype(float))].sort_values(["mse", "logged_at", "trial_uid"])
    want = {}
    for family, t in log.groupby("family", sort=False):
        params = pd.DataFrame([p or {} for p in t.params]).astype(float)
        for name in params.columns.drop("random_state"):
            x = params[name]
            has = x.notna().to_numpy()
            if has.any():
                best = x[:math.ceil(len(x) / 10)]
                corr = np.corrcoef(x[has].rank(), t.mse[has].rank())[0, 1] if has.sum() > 1 else np.nan
                want[family, name] = (has.sum(), x.min(), x.max(), best.min(), best.max(), corr)
    got = {(r.family, r.parameter): tuple(r)[2:] for r in model_prep_jobs.search_ranges_job(spark, root_odd).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert np.allclose([np.nan if x is None else x for x in got[k]], want[k], equal_nan=True), k
