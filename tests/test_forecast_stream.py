"""State of the forecast stream: any order and cut of deliveries gives the same forecasts."""

from __future__ import annotations

import numpy as np

from tidewell.streaming.forecast_stream import LinearForecast, SeriesDays


def test_any_order_of_deliveries_gives_the_same_forecasts():
    rng = np.random.default_rng(8)
    model = LinearForecast(rng.normal(size=4), 0.5)
    day, received = rng.integers(0, 30, 80), rng.permutation(80)
    cells = np.where(rng.random((80, 4)) < 0.5, np.nan, rng.normal(size=(80, 4)))
    seed, results = np.array([1.0, 2.0, 0.0, -1.0]), []
    for trial in range(20):
        order, series, table = rng.permutation(80), SeriesDays(seed), {}
        for part in np.array_split(order, rng.integers(1, 12)):
            series = SeriesDays.load(series.dump())
            changed = series.deliver(day[part], received[part], cells[part], model)
            table |= dict(zip(series.days[changed].tolist(), series.forecasts[changed].tolist()))
        results.append(table)
        assert table == dict(zip(series.days.tolist(), series.forecasts.tolist()))
    assert all(r == results[0] for r in results)
    filled, want = seed.copy(), {}
    for d in sorted(set(day.tolist())):
        latest = cells[max(np.flatnonzero(day == d), key=lambda k: received[k])]
        filled = np.where(np.isfinite(latest), latest, filled)
        want[d] = 0.5 + filled @ model.weights
    assert results[0].keys() == want.keys() and all(np.isclose(results[0][d], want[d]) for d in want)


def test_revision_of_a_day_without_effect_emits_nothing():
    series, model = SeriesDays(np.zeros(2)), LinearForecast(np.ones(2), 0.0)
    assert series.deliver(np.array([5, 7]), np.array([1, 1]), np.array([[1.0, 2.0], [np.nan, 1.0]]), model).tolist() == [0, 1]
    assert series.deliver(np.array([5]), np.array([2]), np.array([[1.0, 2.0]]), model).tolist() == []
    assert series.deliver(np.array([5]), np.array([0]), np.array([[9.0, 9.0]]), model).tolist() == []
    assert series.deliver(np.array([6]), np.array([3]), np.array([[4.0, 4.0]]), model).tolist() == [1, 2]
