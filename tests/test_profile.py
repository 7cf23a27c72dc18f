"""Profiling jobs against restating SQL; approximate jobs within their stated bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import assert_frames_match, run_sql, spark_pdf
from tidewell.operators.profile import exact_quantiles
from tidewell.plans import profile_jobs as P

CASES = [
    (P.table_shape_job, P.TABLE_SHAPE_SQL, ["table"]),
    (P.null_count_job, P.NULL_COUNT_SQL, ["column"]),
    (P.describe_job, P.DESCRIBE_SQL, ["column"]),
    (P.distinct_counts_job, P.DISTINCT_COUNTS_SQL, ["column"]),
    (P.corr_matrix_job, P.CORR_MATRIX_SQL, ["col_a", "col_b"]),
    (P.high_corr_pairs_job, P.HIGH_CORR_PAIRS_SQL, ["col_a", "col_b"]),
    (P.prune_correlated_job, P.PRUNE_CORRELATED_SQL, ["column"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_matches_restating_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    assert_frames_match(spark_pdf(job(spark, root)), run_sql(root, sql), key,
                        rtol=1e-8, atol=1e-10)


def test_approx_describe_ranks_within_bound(spark, root_odd):
    got = spark_pdf(P.approx_describe_job(spark, root_odd)).set_index("column")
    exact = spark_pdf(P.describe_job(spark, root_odd)).set_index("column")
    vals = run_sql(root_odd, P._NUM_LONG + " SELECT \"column\", v FROM l WHERE v IS NOT NULL")
    for col, grp in vals.groupby("column"):
        s = np.sort(grp["v"].to_numpy())
        n = len(s)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            q = got.loc[col, name]
            lo, hi = np.searchsorted(s, q, "left"), np.searchsorted(s, q, "right")
            assert lo <= p * n + 0.01 * n + 1 and hi >= p * n - 0.01 * n - 1, (col, name)
        assert np.isclose(got.loc[col, "mean"], exact.loc[col, "mean"])


def test_approx_distinct_within_five_percent(spark, root_odd):
    a = spark_pdf(P.approx_distinct_counts_job(spark, root_odd)).set_index("column")
    e = spark_pdf(P.distinct_counts_job(spark, root_odd)).set_index("column")
    a, e = a.sort_index(), e.sort_index()
    assert list(a.index) == list(e.index)
    rel = np.abs(a["n_distinct"] - e["n_distinct"]) / e["n_distinct"].clip(lower=1)
    assert (rel <= 0.05).all()
    assert (a["type"] == e["type"]).all()


def test_exact_quantiles_of_large_groups(spark):
    df = spark.range(0, 240_000).selectExpr("id % 2 AS g", "cast((id * 7919) % 240001 AS double) AS v")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).orderBy("g").collect()
    pdf = df.toPandas()
    for r in got:
        s = np.sort(pdf.loc[pdf.g == r["g"], "v"].to_numpy())
        for j, p in enumerate([0.25, 0.5, 0.75]):
            assert np.isclose(r[f"q{j}"], np.quantile(s, p)), (r["g"], p)


@pytest.mark.parametrize("buckets", [4096, 100, 7])
def test_exact_quantiles_with_heavy_ties_and_narrowing(spark, buckets):
    # Made-up column: a third exact zeros (ties at a quartile), the rest spread out.
    df = spark.range(0, 90_000).selectExpr(
        "id % 3 AS g",
        "CASE WHEN id % 3 = 0 THEN 0.0 ELSE cast((id * 7919) % 90001 AS double) - 30000 END AS v")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75, 0.0, 1.0], buckets=buckets) \
        .orderBy("g").collect()
    pdf = df.toPandas()
    for r in got:
        s = np.sort(pdf.loc[pdf.g == r["g"], "v"].to_numpy())
        for j, p in enumerate([0.25, 0.5, 0.75, 0.0, 1.0]):
            assert np.isclose(r[f"q{j}"], np.quantile(s, p)), (r["g"], p)


def test_exact_quantiles_of_extreme_values(spark):
    values = [-1.7e308, -1e-300, -0.0, 0.0, 5e-324, 1.0, 1.0000000000000002, 1e10, 1.7e308]
    df = spark.createDataFrame([("a", x) for x in values] + [("b", 2.5), ("c", None)], "g string, v double")
    probs = [i / 8 for i in range(9)]
    got = {r.g: [r[f"q{i}"] for i in range(9)] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert got == {"a": values, "b": [2.5] * 9}
