"""Feed row jobs against restating SQL, plus error paths and merge laws."""

from __future__ import annotations

import pytest

from tests.helpers import assert_frames_match, run_sql, spark_pdf
from tidewell.plans import feed_jobs as J

KEY = ["series_id", "Dates", "received_at"]

CASES = [
    (J.dedup_rows_job, J.DEDUP_ROWS_SQL, KEY),
    (J.inf_to_null_job, J.INF_TO_NULL_SQL, KEY),
    (J.project_selected_job, J.PROJECT_SELECTED_SQL, [*KEY, "split"]),
    (J.sort_by_time_job, J.SORT_BY_TIME_SQL, KEY),
    (J.head_job, J.HEAD_SQL, ["series_id", "row_pos"]),
    (J.split_features_target_job, J.SPLIT_FEATURES_TARGET_SQL, KEY),
    (J.merge_feed_upsert_job, J.MERGE_FEED_UPSERT_SQL, ["series_id", "Dates"]),
    (J.load_feature_dictionary_job, J.LOAD_FEATURE_DICTIONARY_SQL, ["line_no"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_matches_restating_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    assert_frames_match(spark_pdf(job(spark, root)), run_sql(root, sql), key)


def test_numeric_columns(spark, root_small):
    rows = J.numeric_columns_job(spark, root_small).collect()
    assert [r["column"] for r in rows] == [f"Features_{i}" for i in range(133)]
    assert [r["position"] for r in rows] == list(range(133))
    assert {r["type"] for r in rows} == {"double"}


def test_unknown_column_is_an_error(spark, root_small):
    with pytest.raises(ValueError, match="Features_999"):
        J.project_selected_job(spark, root_small, ["Features_1", "Features_999"])
