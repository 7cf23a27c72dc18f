"""Blocked fills and indicators against plain windows over whole series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.operators.clean import fill_gaps
from tidewell.operators.long_series import Blocks, number_rows
from tidewell.spec import LONG


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up series: one long, with a gap of several blocks and flat runs, one short, one without values."""
    rng = np.random.default_rng(4)
    out = []
    for series, n in ((1, 1500), (2, 40), (3, 300)):
        value = np.round(rng.normal(size=n).cumsum() + 3, 1)
        for i in range(n):
            missing = series == 3 or rng.random() < 0.1 or 400 <= i < 760 or series == 1 and i < 130
            out.append((series, i // 2, i % 2, "a", None if missing else float(value[i])))
    return spark.createDataFrame(out, "series_id long, Dates int, received_at int, feature string, value double").repartition(9).cache()


def table(df):
    return df.orderBy("series_id", "Dates", "received_at").toPandas()


def test_rows_are_numbered_in_series_order(rows):
    got = table(number_rows(rows, LONG, "n"))
    assert got.n.tolist() == got.groupby("series_id").cumcount().tolist()


@pytest.mark.parametrize("backfill", [True, False])
def test_fills_carry_over_blocks(rows, backfill):
    got, want = table(Blocks(rows, LONG, block_rows=100).filled(backfill)), table(fill_gaps(rows, "value", LONG, backfill=backfill))
    assert got.value.tolist() == want.value.tolist()


def test_no_task_reads_a_whole_series(rows):
    plan = Blocks(rows, LONG, block_rows=128).filled()._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "value#" in line]
    assert windows and all("_block#" in line for line in windows)
