"""Table profiling: shape, missing cells, summary statistics, distinct counts and correlations.

Every statistic is a mergeable aggregate computed map-side before any shuffle; what reaches the
driver or a broadcast is bounded by the number of columns, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidewell.functions.numeric import INF, is_missing
from tidewell.session import shared_dir


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, stored row count, column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_count(df: DataFrame) -> DataFrame:
    """Missing cells per column (NULL, or NaN in floating columns) and a total row with column NULL."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    aggs = [F.count_if(is_missing(c) if c in floating else F.col(c).isNull()).alias(c)
            for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot([], df.columns, "column", "n_missing")
    total = wide.select(F.lit(None).cast("string").alias("column"),
                        sum((F.col(c) for c in df.columns), F.lit(0)).cast("bigint").alias("n_missing"))
    return long.select("column", F.col("n_missing").cast("bigint")).unionByName(total)


def distinct_counts(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct values other than NULL and NaN per column, with the column's Spark type name.

    Exact counts of floating columns run in long form as one (column, value) distinct, which
    deduplicates map-side; -0.0 and 0.0 count as one value. ``approx`` uses HyperLogLog++
    sketches with relative standard deviation ``rsd`` in a single pass.
    """
    fields = df.schema.fields
    floating = [f.name for f in fields if isinstance(f.dataType, (DoubleType, FloatType))]
    other = [f.name for f in fields if f.name not in set(floating)]
    types = {f.name: f.dataType.simpleString() for f in fields}
    if approx:
        # One sketch per (column) group keeps the aggregation buffer small; a single wide
        # aggregate would carry every column's registers as separate buffer fields.
        num = (df.select(*floating).unpivot([], floating, "column", "v")
               .groupBy("column").agg(F.approx_count_distinct(
                   F.when(~F.isnan("v"), F.col("v") + 0.0), rsd).alias("n_distinct")))
        counts = num
        if other:
            txt = (df.select(*[F.col(c).cast("string").alias(c) for c in other])
                   .unpivot([], other, "column", "v")
                   .groupBy("column").agg(F.approx_count_distinct("v", rsd).alias("n_distinct")))
            counts = num.unionByName(txt)
    else:
        long = (df.select(*floating).unpivot([], floating, "column", "v")
                .where(F.col("v").isNotNull() & ~F.isnan("v"))
                .select("column", (F.col("v") + 0.0).alias("v")).distinct()
                .groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct")))
        present = F.array(*[F.lit(c) for c in floating]) if floating else None
        names = df.sparkSession.range(1).select(F.explode(present).alias("column"))
        long = names.join(long, "column", "left").select(
            "column", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))
        if other:
            rest = df.agg(*[F.count_distinct(c).alias(c) for c in other]).unpivot(
                [], other, "column", "n_distinct")
            counts = long.unionByName(rest)
        else:
            counts = long
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return counts.select("column", F.col("n_distinct").cast("bigint"),
                         type_map[F.col("column")].alias("type"))


BUCKETS = 4096
"""Parts into which each pass of an exact selection cuts an interval of values."""


def exact_quantiles(long: DataFrame, group: Sequence[str], value: str,
                    probs: Sequence[float], extra: Sequence = (), buckets: int = BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles at 0-based position p (n - 1), per group, without sorting
    or gathering values.

    Each wanted rank starts with the interval from the least to the greatest value. A pass over the
    values counts them in equal parts of every open interval, with each part's own extremes, and the
    part that holds the rank becomes its next interval. Least and greatest value never fall in one
    part, so intervals shrink until they hold one distinct value; ties are only ever counted. Output:
    group columns, ``n``, the ``extra`` aggregates and ``q0``, ``q1``, ... in the order of ``probs``.
    """
    group = list(group)
    shared_dir(long.sparkSession)
    v = F.col(value)
    vals = long.where(v.isNotNull()).select(*group, (v + 0.0).alias(value)).checkpoint()
    stats = vals.groupBy(*group).agg(F.count(v).alias("n"), *extra, F.min(v).alias("_lo"), F.max(v).alias("_hi")).checkpoint()
    lower = [F.floor(F.lit(float(p)) * (F.col("n") - 1)).cast("long") for p in probs]
    ranks = F.array_distinct(F.array(*lower, *(F.least(k + 1, F.col("n") - 1) for k in lower)))
    state = stats.select(*group, F.explode(ranks).alias("_rank"), "_lo", "_hi", F.lit(0).cast("long").alias("_below")).checkpoint()
    part = [*group, "_lo", "_hi"]
    lo, hi = F.col("_lo"), F.col("_hi")
    # An interval wider than the largest number is measured in halves.
    place = F.when(hi - lo < F.lit(INF), (v - lo) / (hi - lo)).otherwise((v / 2 - lo / 2) / (hi / 2 - lo / 2))
    while not (still := state.where("_lo < _hi")).isEmpty():
        # A few intervals per group, which do not overlap: the broadcast side is bounded by the groups.
        open_ = still.select(*part).distinct()
        inside = vals.join(F.broadcast(open_), group).where(v.between(F.col("_lo"), F.col("_hi")))
        counts = inside.groupBy(*part, F.least(F.floor(place * buckets), F.lit(buckets - 1)).alias("_part")).agg(
            F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"))
        counts = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy(*part).orderBy("_part")) - F.col("_n"))
        within = F.col("_rank") - F.col("_below") - F.col("_before")
        narrowed = still.join(counts, part).where((within >= 0) & (within < F.col("_n"))).select(
            *group, "_rank", F.col("_min").alias("_lo"), F.col("_max").alias("_hi"), F.col("_below") + F.col("_before"))
        state = state.where("_lo = _hi").union(narrowed).checkpoint()
    found = state.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_lo"))).alias("_found"))
    res = stats.drop("_lo", "_hi").join(found, group)
    at = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    low = [F.element_at("_found", k) for k in lower]
    high = [F.element_at("_found", F.least(k + 1, F.col("n") - 1)) for k in lower]
    return res.select("*", *(F.when(x == k, a).otherwise(a + (b - a) * (x - k)).alias(f"q{j}")
                             for j, (x, k, a, b) in enumerate(zip(at, lower, low, high)))).drop("_found")


def describe(long: DataFrame, columns: Sequence[str], approx: bool = False,
             accuracy: int = 10_000) -> DataFrame:
    """Mean, sample deviation, min, quartiles and max per column of a long (column, value) table.

    ``long`` has columns ``column`` and ``value`` (finite or NULL). Exact quartiles interpolate
    linearly; ``approx`` returns sketch values whose rank is within n / accuracy of p n.
    """
    v = F.col("value")
    moments = [F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
               F.max(v).alias("max")]
    if approx:
        q = long.groupBy("column").agg(*moments, F.percentile_approx(
            v, [0.25, 0.5, 0.75], accuracy).alias("_q"))
        q = q.select("column", "mean", "std", "min", "max", F.col("_q")[0].alias("q25"),
                     F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    else:
        q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75], moments).select(
            "column", "mean", "std", "min", "max", F.col("q0").alias("q25"),
            F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(q, "column", "left")
            .select("column", "mean", "std", "min", "q25", "q50", "q75", "max"))


def _moment_schema() -> str:
    return ("col_a string, col_b string, n long, s double, q double, p double, "
            "lo double, hi double")


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sufficient statistics of every ordered column pair over rows where both are non-NULL.

    For (a, b): n rows, sums s = sum(a), q = sum(a^2), p = sum(a b) of values shifted by a's
    overall mean (which keeps the moment formulas well conditioned), and lo / hi = min / max of
    a. Each task multiplies its Arrow batches as matrices with NumPy; the per-task partial sums
    (columns^2 rows each) are then added up by Spark.
    """
    cols = list(columns)
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = np.array([0.0 if means[c] is None else float(means[c]) for c in cols])
    k = len(cols)

    def partial(batches):
        n = np.zeros((k, k))
        s = np.zeros((k, k))
        q = np.zeros((k, k))
        p = np.zeros((k, k))
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan) - shift
            m = ~np.isnan(x)
            mf = m.astype("float64")
            x0 = np.where(m, x, 0.0)
            n += mf.T @ mf
            s += x0.T @ mf
            q += (x0 * x0).T @ mf
            p += x0.T @ x0
            for b in range(k):
                sel = m[:, b]
                if sel.any():
                    xs = x[sel]
                    lo[:, b] = np.fmin(lo[:, b], np.nanmin(np.where(np.isnan(xs), np.inf, xs), 0))
                    hi[:, b] = np.fmax(hi[:, b], np.nanmax(np.where(np.isnan(xs), -np.inf, xs), 0))
        if not seen:
            return
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "col_a": np.array(cols, dtype=object)[a_idx.ravel()],
            "col_b": np.array(cols, dtype=object)[b_idx.ravel()],
            "n": n.ravel().astype("int64"), "s": s.ravel(), "q": q.ravel(), "p": p.ravel(),
            "lo": lo.ravel(), "hi": hi.ravel()})

    parts = df.select(*cols).mapInPandas(partial, _moment_schema())
    return parts.groupBy("col_a", "col_b").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"),
        F.sum("p").alias("p"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair on pairwise-complete rows; NULL below 2 rows or when
    either side is constant on those rows. Also |r| and r rounded half away from zero to 2 places."""
    mom = pairwise_moments(df, columns)
    t = mom.alias("t")
    u = mom.select(F.col("col_a").alias("col_b"), F.col("col_b").alias("col_a"),
                   F.col("s").alias("s_b"), F.col("q").alias("q_b"),
                   F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"))
    j = t.join(u, ["col_a", "col_b"])
    n = F.col("n").cast("double")
    cov = n * F.col("p") - F.col("s") * F.col("s_b")
    va = n * F.col("q") - F.col("s") * F.col("s")
    vb = n * F.col("q_b") - F.col("s_b") * F.col("s_b")
    flat = (F.col("lo") == F.col("hi")) | (F.col("lo_b") == F.col("hi_b"))
    ok = (F.col("n") >= 2) & ~flat & (va > 0) & (vb > 0)
    r = cov / F.sqrt(va * vb)
    # Columns that are equal but for scale differ from 1 by rounding only.
    r = F.when(ok, F.when(F.abs(r) > 1 - 1e-12, F.signum(r)).otherwise(r))
    return j.select("col_a", "col_b", r.alias("corr"), F.abs(r).alias("corr_abs"),
                    F.round(r, 2).alias("corr_2dp"))


def high_corr_pairs(corr: DataFrame, low: float = 0.9, high: float = 1.0) -> DataFrame:
    """Ordered pairs of distinct columns with low < |r| < high."""
    return corr.where((F.col("col_a") != F.col("col_b")) & (F.col("corr_abs") > low)
                      & (F.col("corr_abs") < high)).select("col_a", "col_b", "corr")


def prune_decisions(corr: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                    low: float = 0.9, high: float = 1.0, mode: str = "all") -> DataFrame:
    """Which columns to drop because they are highly correlated with another.

    ``mode="all"`` drops both members of every pair; ``mode="keep_first"`` keeps the earlier
    column of each pair (in ``columns`` order) and drops the later. Columns in ``keep`` (the
    target) are never dropped.
    """
    pairs = high_corr_pairs(corr, low, high)
    if mode == "keep_first":
        order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
        pairs = pairs.where(order[F.col("col_a")] > order[F.col("col_b")])
    elif mode != "all":
        raise ValueError(f"unknown mode {mode!r}")
    flagged = pairs.select(F.col("col_a").alias("column")).distinct().withColumn("_hit", F.lit(True))
    names = corr.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(flagged, "column", "left").select(
        "column", (F.coalesce("_hit", F.lit(False)) & ~F.col("column").isin(*keep)).alias("dropped"))


def drop_flagged(decisions: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Remove the flagged columns from every table (the list of names is bounded by the width)."""
    names = [r["column"] for r in decisions.where("dropped").select("column").collect()]
    return [t.drop(*names) for t in tables]
