"""Plan shape: window features stay JVM-side and shuffle once whatever the number of columns."""

from __future__ import annotations

import re
from tidewell.plans import calendar_jobs as C
from tidewell.plans import feed_jobs, model_prep_jobs, profile_jobs
from tidewell.plans import indicator_jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    return _plan(df).count("Exchange ")


def test_indicator_plans_have_one_shuffle_and_no_python(spark, root_small):
    for job in (J.rsi_job, J.macd_job, J.bollinger_job, J.zscore_job, J.streak_job,
                J.volatility_ratio_job, J.clean_gaps_job):
        plan = _plan(job(spark, root_small))
        assert plan.count("Exchange ") == 1, job.__name__
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_scan_prunes_columns_for_calendar_jobs(spark, root_small):
    plan = _plan(C.time_features_job(spark, root_small))
    assert "Features_0" not in plan and plan.count("Exchange ") == 1


def test_row_jobs_do_not_gather_a_series_in_one_task(spark, root_small):
    for job in (C.calendar_parts_job, C.period_boundary_flags_job, C.seasonal_flags_job,
                C.calendar_fourier_job, C.cyclical_encode_job, C.time_features_job,
                C.trading_calendar_features_job, C.trading_day_of_year_job, C.trading_day_of_month_job,
                feed_jobs.inf_to_null_job, feed_jobs.project_selected_job,
                feed_jobs.split_features_target_job, model_prep_jobs.time_series_split_job,
                profile_jobs.corr_matrix_job):
        plan = _plan(job(spark, root_small))
        assert not re.search(r"hashpartitioning\(series_id#\d+L?, \d+\)", plan), job.__name__


def test_yearly_counters_share_one_shuffle(spark, root_small):
    for job in (C.cyclical_encode_job, C.trading_calendar_features_job, C.trading_day_of_month_job):
        assert _exchanges(job(spark, root_small)) == 1, job.__name__
