"""Scaling, folds, baseline errors, selection and trial-log jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_frames_match, run_sql, spark_pdf
from tidewell.plans import model_prep_jobs as M

KEY = ["series_id", "Dates", "received_at"]

CASES = [
    (M.scaler_fit_job, M.SCALER_FIT_SQL, ["column"]),
    (M.scaler_transform_job, M.SCALER_TRANSFORM_SQL, [*KEY, "feature"]),
    (M.scaler_store_job, M.SCALER_TRANSFORM_SQL, [*KEY, "feature"]),
    (M.scaler_inverse_job, M.SCALER_INVERSE_SQL, KEY),
    (M.time_series_split_job, M.TIME_SERIES_SPLIT_SQL, ["k", "fold"]),
    (M.evaluate_folds_job, M.EVALUATE_FOLDS_SQL, ["fold"]),
    (M.cv_summary_job, M.CV_SUMMARY_SQL, []),
    (M.metric_store_job, M.METRIC_STORE_SQL, ["model_id", "tag", "step"]),
    (M.walk_forward_score_job, M.WALK_FORWARD_SCORE_SQL, ["fold"]),
    (M.naive_mse_job, M.MSE_SQL, ["series_id"]),
    (M.select_by_importance_job, M.SELECT_BY_IMPORTANCE_SQL, ["position"]),
    (M.feature_list_store_job, M.FEATURE_LIST_STORE_SQL, ["position"]),
    (M.failed_trials_job, M.FAILED_TRIALS_SQL, ["trial_uid"]),
    (M.study_timing_job, M.STUDY_TIMING_SQL, ["study_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_matches_restating_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    assert_frames_match(spark_pdf(job(spark, root)), run_sql(root, sql), key,
                        rtol=1e-8, atol=1e-10)


def _trials(root):
    t = run_sql(root, "SELECT DISTINCT * FROM search_trials")
    return t


def test_best_trial_brute_force(spark, root_odd):
    got = spark_pdf(M.best_trial_job(spark, root_odd)).set_index("study_id")
    t = _trials(root_odd)
    ok = t[(t.state == "COMPLETE") & t.mse.notna()]
    want = ok.sort_values(["study_id", "mse", "trial", "trial_uid"]).groupby("study_id").head(1)
    assert sorted(got.index) == sorted(want.study_id)
    for _, r in want.iterrows():
        g = got.loc[r.study_id]
        assert g.trial_uid == r.trial_uid and g.mse == r.mse
        params = r.params
        if params is None:
            assert g.params is None
        else:
            expect = {k: float(v) for k, v in params.items() if v is not None}
            assert dict(g.params) == expect


def test_study_store_brute_force(spark, root_odd):
    got = spark_pdf(M.study_store_job(spark, root_odd)).set_index("family")
    t = _trials(root_odd)
    ok = t[(t.state == "COMPLETE") & t.mse.notna()]
    want = ok.sort_values(["family", "mse", "logged_at", "trial_uid"]).groupby("family").head(1)
    assert sorted(got.index) == sorted(want.family)
    for _, r in want.iterrows():
        g = got.loc[r.family]
        assert g.trial_uid == r.trial_uid
        params = dict(g.params)
        if r.family == "deep_boosted":
            assert params["tree_method"] == "hist" and params["random_state"] == "42"
            assert int(params["n_estimators"]) == r.params["n_estimators"]
        if r.family == "shallow_boosted":
            assert params["verbose"] == "false" and params["random_seed"] == "42"
            assert float(params["learning_rate"]) == r.params["learning_rate"]
        assert "random_state" not in params or params["random_state"] == "42"
