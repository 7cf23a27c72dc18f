"""Feed audit, drift, revisions and point-in-time folds against pandas and hand-made cases."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tidewell.operators.audit import audit_feed, known_at
from tidewell.operators.drift import distribution_shift
from tidewell.plans import audit_jobs as A
from tidewell.spec import FEED

COLUMNS = [f"Features_{i}" for i in range(133)]


@pytest.fixture(scope="module")
def feeds(root_odd):
    read = lambda name: pd.read_parquet(f"{root_odd}/{name}.parquet").drop_duplicates(["series_id", "Dates", "received_at"])
    return root_odd, read("train_days"), read("test_days")


def finite(x):
    return x[np.isfinite(x)]


def test_drift_matches_sorted_columns(spark, feeds):
    root, train, test = feeds
    got = A.feature_drift_job(spark, root).toPandas().set_index("feature")
    assert list(got.columns) == ["missing_train", "missing_test", "ks", "mean_shift"] and sorted(got.index) == sorted(COLUMNS)
    for c in COLUMNS:
        a, b = finite(train[c].to_numpy(float)), finite(test[c].to_numpy(float))
        at = np.concatenate([a, b])
        shares = [np.searchsorted(np.sort(x), at, side="right") / len(x) for x in (a, b)]
        row = got.loc[c]
        assert np.isclose(row.ks, np.abs(shares[0] - shares[1]).max(), atol=1e-12), c
        assert np.isclose(row.mean_shift, (b.mean() - a.mean()) / (a.std() or 1.0), rtol=1e-7, atol=1e-9), c
        assert np.isclose(row.missing_train, 1 - len(a) / len(train)) and np.isclose(row.missing_test, 1 - len(b) / len(test))


def test_drift_of_constant_and_missing_columns(spark):
    kind = "x double, y double, z double"
    a = spark.createDataFrame([(1.0, None, 0.0), (1.0, None, -0.0)], kind)
    b = spark.createDataFrame([(3.0, 2.0, 0.0), (float("nan"), 2.0, 0.0)], kind)
    got = {r.feature: tuple(r)[1:] for r in distribution_shift(a, b, ["x", "y", "z"]).collect()}
    assert got == {"x": (0.0, 0.5, 1.0, 2.0), "y": (1.0, 0.0, None, None), "z": (0.0, 0.0, 0.0, 0.0)}
    empty = {r.feature: tuple(r)[1:] for r in distribution_shift(a.limit(0), b, ["x"]).collect()}
    assert empty == {"x": (None, 0.5, None, None)}


def audited(rows):
    """The audit of one series by walking its calendar."""
    days = sorted(set(rows.Dates))
    gap = longest = missing = 0
    for day in pd.bdate_range(days[0], days[-1]):
        gap = 0 if day.date() in days else gap + 1
        missing, longest = missing + (gap > 0), max(longest, gap)
    per_day = rows.groupby("Dates").size()
    delay = (pd.to_datetime(rows.received_at).dt.normalize() - pd.to_datetime(rows.Dates)).dt.days
    return (days[0], days[-1], len(days), sum(d.weekday() > 4 for d in days), missing, longest, int((per_day > 1).sum()),
            int((~np.isfinite(rows.ToPredict.to_numpy(float))).sum()), int((~np.isfinite(rows[COLUMNS].to_numpy(float))).sum()), int(delay.max()))


def test_audit_matches_a_walk_through_the_calendar(spark, feeds):
    root, train, _ = feeds
    got = A.feed_audit_job(spark, root).toPandas().set_index("series_id")
    whole = pd.read_parquet(f"{root}/train_days.parquet").groupby("series_id").size()
    assert (got.repeated_rows == (whole - train.groupby("series_id").size())[got.index]).all()
    for series, rows in train.groupby("series_id"):
        assert tuple(got.loc[series].drop("repeated_rows")) == audited(rows), series


def test_gaps_ignore_weekend_rows(spark):
    at = datetime(2024, 3, 1)
    rows = [(s, date(2024, 2, d), at, 1.0, None) for s, days in {1: (1, 3, 6), 2: (3, 10), 3: (4,), 4: (3, 6, 10)}.items() for d in days]
    df = spark.createDataFrame(rows, "series_id long, Dates date, received_at timestamp_ntz, x double, ToPredict double")
    got = {r.series_id: (r.missing_weekdays, r.longest_gap, r.weekend_days) for r in audit_feed(df, FEED, ["x"]).collect()}
    assert got == {1: (2, 2, 1), 2: (5, 5, 2), 3: (0, 0, 1), 4: (4, 3, 2)}


def test_folds_know_only_what_had_arrived(spark, feeds):
    root, train, _ = feeds
    train = train[np.isfinite(train.ToPredict.to_numpy(float))]
    dates = sorted(set(train.Dates))
    step, want = len(dates) // 6, {}
    for fold in range(5):
        begin = pd.Timestamp(dates[len(dates) - (5 - fold) * step])
        known = train[(pd.to_datetime(train.Dates) < begin) & (train.received_at < begin)].sort_values("received_at")
        for r in known.drop_duplicates(["series_id", "Dates"], keep="last").itertuples():
            want[fold, r.series_id, r.Dates] = (r.received_at, r.ToPredict, r.Features_7)
    got = A.point_in_time_folds_job(spark, root).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        received, y, x = want[r.fold, r.series_id, r.Dates]
        assert (r.received_at, r.ToPredict) == (received, y) and len(r.features) == 133
        assert r.features[7] == x or (x != x and (r.features[7] is None or r.features[7] != r.features[7]))


def test_no_moments_give_no_rows(spark):
    df = spark.createDataFrame([(1, date(2024, 1, 1), datetime(2024, 1, 2))], "series_id long, Dates date, received_at timestamp_ntz")
    assert known_at(df, FEED, []).collect() == []
    assert [r.fold for r in known_at(df, FEED, [date(2024, 1, 2), date(2024, 1, 3)]).collect()] == [1]


def test_revisions_lead_from_first_to_last_delivery(spark, feeds):
    root, *tables = feeds
    log = A.revision_log_job(spark, root).toPandas().sort_values("received_at")
    same = lambda a, b: a == b or (pd.isna(a) and pd.isna(b))
    for source, df in zip(("train", "test"), tables):
        changes = {}
        for r in log[log.source == source].itertuples():
            changes.setdefault((r.series_id, r.Dates), []).append(r)
        for day, rows in df.sort_values("received_at").groupby(["series_id", "Dates"]):
            values = rows.iloc[0].to_dict()
            for r in changes.pop(day, []):
                assert same(values[r.column], r.old_value) and not (r.old_value == r.new_value)
                values[r.column] = r.new_value
            last = rows.iloc[-1]
            if len(rows) > 1:
                assert all(same(values[c], last[c]) for c in COLUMNS)
        assert not changes
