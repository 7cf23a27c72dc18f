"""Shared fragments of the restating SQL (DuckDB dialect) that the test suite runs next to the jobs.

The restating SQL restates each job's result declaratively over the raw tables; the tests compare
the two. Columns are the 133 indicators ``Features_0`` .. ``Features_132``.
"""

from __future__ import annotations

N_INDICATORS = 133
INDICATORS = [f"Features_{i}" for i in range(N_INDICATORS)]

_NAMES = ", ".join(f"'{c}'" for c in INDICATORS)
_VALUES = ", ".join(INDICATORS)

SERIES_ORDER = 'ORDER BY "Dates", received_at'

LONG_FEED = f"""
base AS (SELECT DISTINCT * FROM train_days),
raw_long AS (
  SELECT series_id, "Dates", received_at,
         unnest([{_NAMES}]) AS feature, unnest([{_VALUES}]) AS raw
  FROM base),
long AS (
  SELECT series_id, "Dates", received_at, feature,
         CASE WHEN isfinite(raw) THEN raw END AS value
  FROM raw_long)
"""
"""CTEs ``base`` (train_days minus copies) and ``long`` (one row per row and indicator, finite)."""

WIN = f"PARTITION BY series_id, feature {SERIES_ORDER}"


def trailing(n: int) -> str:
    return f"({WIN} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def full_sql(fn: str, x: str, n: int) -> str:
    """``fn(x)`` over the trailing n rows, NULL unless all n are present and non-NULL."""
    return f"CASE WHEN count({x}) OVER {trailing(n)} = {n} THEN {fn}({x}) OVER {trailing(n)} END"


def mean_sql(x: str, n: int) -> str:
    w = trailing(n)
    return (f"CASE WHEN count({x}) OVER {w} = {n} THEN CASE WHEN min({x}) OVER {w} = max({x}) "
            f"OVER {w} THEN max({x}) OVER {w} ELSE avg({x}) OVER {w} END END")


def std_sql(x: str, n: int) -> str:
    w = trailing(n)
    return (f"CASE WHEN count({x}) OVER {w} = {n} THEN CASE WHEN min({x}) OVER {w} = max({x}) "
            f"OVER {w} THEN 0.0 ELSE stddev_samp({x}) OVER {w} END END")


TARGET_FEED = """
base AS (SELECT DISTINCT * FROM train_days),
tgt AS (
  SELECT series_id, "Dates", received_at, CASE WHEN isfinite("ToPredict") THEN "ToPredict" END AS y,
         row_number() OVER (PARTITION BY series_id ORDER BY "Dates", received_at) - 1 AS i
  FROM base)
"""
"""CTEs ``base`` and ``tgt`` (finite target ``y`` with its 0-based row position ``i``)."""
