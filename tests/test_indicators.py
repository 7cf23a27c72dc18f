"""Indicator jobs against their restating SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_frames_match, run_sql, spark_pdf
from tidewell.plans import indicator_jobs as J

KEY = ["series_id", "Dates", "received_at", "feature"]

CASES = [
    (J.rsi_job, J.RSI_SQL, KEY),
    (J.bollinger_job, J.BOLLINGER_SQL, KEY),
    (J.zscore_job, J.ZSCORE_SQL, KEY),
    (J.rolling_mean_job, J.ROLLING_MEAN_SQL, KEY),
    (J.rolling_std_job, J.ROLLING_STD_SQL, KEY),
    (J.lag_features_job, J.LAG_FEATURES_SQL, KEY),
    (J.diff_job, J.DIFF_SQL, KEY),
    (J.direction_job, J.DIRECTION_SQL, KEY),
    (J.streak_job, J.STREAK_SQL, KEY),
    (J.up_down_job, J.UP_DOWN_SQL, KEY),
    (J.pct_change_job, J.PCT_CHANGE_SQL, KEY),
    (J.log_diff_job, J.LOG_DIFF_SQL, KEY),
    (J.rate_of_change_job, J.RATE_OF_CHANGE_SQL, KEY),
    (J.volatility_job, J.VOLATILITY_SQL, KEY),
    (J.volatility_ratio_job, J.VOLATILITY_RATIO_SQL, KEY),
    (J.forward_fill_job, J.FORWARD_FILL_SQL, KEY),
    (J.backward_fill_job, J.BACKWARD_FILL_SQL, KEY),
    (J.fill_zero_job, J.FILL_ZERO_SQL, KEY),
    (J.clean_gaps_job, J.CLEAN_GAPS_SQL, KEY),
    (J.latest_snapshot_job, J.LATEST_SNAPSHOT_SQL, ["series_id", "feature"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_matches_restating_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    got = spark_pdf(job(spark, root))
    want = run_sql(root, sql)
    assert_frames_match(got, want, key, rtol=1e-7, atol=1e-9)
