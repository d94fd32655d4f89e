"""Repair of the stored history, and the monthly backtest of forecasts."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from pricelab.operators.backtest import forecast_errors, monthly_forecasts
from pricelab.operators.indicators import build_features
from pricelab.schemas import BAR_SCHEMA, FEATURES

DAY = [dt.date(2024, 1, d) for d in range(1, 10)]


def bars_of(spark, rows):
    return spark.createDataFrame([(s, d, c, v, *((d.year, d.month, d.day) if d else (None,) * 3)) for s, d, c, v in rows], BAR_SCHEMA)


def made_up_series(symbol, n, seed):
    rng = random.Random(seed)
    close, day, out = 50.0, dt.date(2023, 1, 2), []
    for _ in range(n):
        close += rng.uniform(-1, 1)
        out.append((symbol, day, None if rng.random() < 0.02 else close, rng.uniform(1, 9)))
        day += dt.timedelta(days=rng.choice([1, 1, 1, 3]))
    return out


def test_months_are_forecast_from_the_past_alone(spark):
    rows = made_up_series("A", 400, 1) + made_up_series("B", 60, 2)
    bars = bars_of(spark, rows)
    found = monthly_forecasts(bars)
    got = {r.date: r.forecast for r in found.collect()}

    series = [r for r in build_features(bars).where("symbol = 'A'").orderBy("date").collect()]
    usable = [
        (a.date, b.date, [float(a[f]) for f in FEATURES], b.close, a.close)
        for a, b in zip(series, series[1:])
        if None not in (a.close, b.close, *(a[f] for f in FEATURES))
    ]
    want = {}
    for month in sorted({u[0].replace(day=1) for u in usable}):
        past = [u for u in usable if u[1] < month]
        if len(past) >= 100:
            x = np.array([u[2] for u in past])
            mean, spread = x.mean(axis=0), x.std(axis=0)
            slopes = np.linalg.lstsq(np.hstack([(x - mean) / spread, np.ones((len(x), 1))]), np.array([u[3] for u in past]), rcond=None)[0]
            for u in usable:
                if u[0].replace(day=1) == month:
                    want[u[0]] = float(np.append((np.array(u[2]) - mean) / spread, 1) @ slopes)
    assert want and got.keys() == want.keys()
    assert all(math.isclose(got[d], want[d], rel_tol=1e-6) for d in want)

    (row,) = forecast_errors(found).collect()
    truth = {u[0]: (u[3], u[4]) for u in usable}
    assert (row.symbol, row.n_forecasts, row.n_months) == ("A", len(want), len({d.replace(day=1) for d in want}))
    assert math.isclose(row.rmse, math.sqrt(np.mean([(truth[d][0] - want[d]) ** 2 for d in want])), rel_tol=1e-6)
    assert math.isclose(row.naive_rmse, math.sqrt(np.mean([(truth[d][0] - truth[d][1]) ** 2 for d in want])), rel_tol=1e-9)

    # Later bars change no earlier forecast.
    early = {r.date: r.forecast for r in monthly_forecasts(bars_of(spark, rows[:300])).collect()}
    assert early and all(math.isclose(v, got[d], rel_tol=1e-9) for d, v in early.items())
