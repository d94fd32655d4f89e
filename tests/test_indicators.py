"""Indicators on hand-sized series with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelab.operators import indicators as ind
from tests.helpers import approx, bars_frame

# Six bars of one symbol; windows are shortened to 3 rows (averages, bands, RSI)
# and 2 rows (momentum) so every value can be worked out by hand.
SMALL = [
    ("AAA", "2024-01-02", 10.0, 100.0),
    ("AAA", "2024-01-03", 12.0, 110.0),
    ("AAA", "2024-01-04", 11.0, 120.0),
    ("AAA", "2024-01-05", 11.0, 130.0),
    ("AAA", "2024-01-08", 14.0, 140.0),
    ("AAA", "2024-01-09", 13.0, 150.0),
]
EXPECTED = {
    # date: avg, stddev, upper, lower, momentum, avg_gain, avg_loss, rsi
    "2024-01-02": (10, None, None, None, None, 0, 0, None),
    "2024-01-03": (11, 1.414214, 13.828427, 8.171573, None, 1, 0, None),
    "2024-01-04": (11, 1, 13, 9, 0.1, 0.666667, 0.333333, 66.666667),
    "2024-01-05": (11.333333, 0.577350, 12.488034, 10.178633, -0.083333, 0.666667, 0.333333, 66.666667),
    "2024-01-08": (12, 1.732051, 15.464102, 8.535898, 0.272727, 1, 0.333333, 75),
    "2024-01-09": (12.666667, 1.527525, 15.721717, 9.611616, 0.181818, 1, 0.333333, 75),
}


def small_features(spark, rows=SMALL):
    df = bars_frame(spark, rows)
    df = ind.with_moving_average(df, 3, name="avg")
    df = ind.with_rolling_stddev(df, 3, name="sd")
    df = df.withColumn("upper", F.col("avg") + 2 * F.col("sd")).withColumn(
        "lower", F.col("avg") - 2 * F.col("sd")
    )
    df = ind.with_lags(df)
    df = ind.with_momentum(df, 2)
    df = ind.with_rsi(df, 3)
    return df


def test_hand_worked_series(spark):
    rows = {str(r["date"]): r for r in small_features(spark).collect()}
    for day, want in EXPECTED.items():
        r = rows[day]
        got = (r["avg"], r["sd"], r["upper"], r["lower"], r["momentum_2"], r["avg_gain"],
               r["avg_loss"], r["rsi"])
        for g, w in zip(got, want):
            assert approx(g, w), (day, got, want)


def test_bollinger_law_and_first_row(spark):
    bars = bars_frame(spark, SMALL)
    out = ind.with_bollinger(bars).orderBy("date").collect()
    assert out[0]["stddev_20"] is None and out[0]["upper_bb"] is None
    for r in out[1:]:
        assert approx(r["upper_bb"] + r["lower_bb"], 2 * r["moving_avg_20"], 1e-12)


def test_early_rows_average_what_they_have(spark):
    out = ind.build_features(bars_frame(spark, SMALL)).orderBy("date").collect()
    closes = [r[2] for r in SMALL]
    for i, r in enumerate(out):
        assert approx(r["moving_avg_20"], sum(closes[: i + 1]) / (i + 1), 1e-12)
        assert approx(r["moving_avg_100"], r["moving_avg_20"], 1e-12)


def test_rising_and_flat_closes_give_null_rsi(spark):
    rising = [("R", f"2024-02-{i + 1:02d}", 10.0 + i, 1.0) for i in range(20)]
    flat = [("F", f"2024-02-{i + 1:02d}", 7.0, 1.0) for i in range(20)]
    out = ind.with_rsi(bars_frame(spark, rising + flat)).collect()
    assert all(r["rs"] is None and r["rsi"] is None for r in out)


def test_falling_closes_give_zero_rsi_from_second_row(spark):
    falling = [("D", f"2024-02-{i + 1:02d}", 50.0 - i, 1.0) for i in range(20)]
    out = ind.with_rsi(bars_frame(spark, falling)).orderBy("date").collect()
    assert out[0]["rsi"] is None
    assert all(r["rsi"] == 0.0 for r in out[1:])


def test_one_row(spark):
    out = ind.build_features(bars_frame(spark, [("ONE", "2024-03-01", 5.0, 9.0)])).collect()[0]
    assert out["moving_avg_20"] == 5.0 and out["moving_avg_100"] == 5.0
    assert out["stddev_20"] is None and out["upper_bb"] is None and out["lower_bb"] is None
    assert out["prev_close"] is None and out["prev_volume"] is None
    assert out["gain"] == 0.0 and out["loss"] == 0.0 and out["rsi"] is None


def test_zero_base_gives_null_momentum(spark):
    rows = [("Z", f"2024-04-{i + 1:02d}", 0.0 if i == 0 else 3.0, 1.0) for i in range(16)]
    out = ind.with_momentum(bars_frame(spark, rows)).orderBy("date").collect()
    assert out[14]["momentum_14"] is None  # its base is the zero close
    assert approx(out[15]["momentum_14"], 0.0)


def test_short_series_has_no_momentum(spark):
    rows = [("S", f"2024-04-{i + 1:02d}", 1.0 + i, 1.0) for i in range(14)]
    out = ind.with_momentum(bars_frame(spark, rows)).collect()
    assert all(r["momentum_14"] is None for r in out)


def test_null_close_is_skipped_by_averages_and_breaks_changes(spark):
    rows = [("N", "2024-05-01", 10.0, 1.0), ("N", "2024-05-02", None, 1.0),
            ("N", "2024-05-03", 14.0, 1.0)]
    out = ind.build_features(bars_frame(spark, rows)).orderBy("date").collect()
    assert out[1]["moving_avg_20"] == 10.0 and out[2]["moving_avg_20"] == 12.0
    assert out[1]["price_change"] is None and out[2]["price_change"] is None
    assert out[2]["gain"] == 0.0 and out[2]["prev_close"] is None


def test_gaps_count_rows_not_days(spark):
    rows = [("G", "2024-01-01", 1.0, 1.0), ("G", "2024-06-01", 3.0, 1.0)]
    out = ind.build_features(bars_frame(spark, rows)).orderBy("date").collect()
    assert out[1]["prev_close"] == 1.0 and out[1]["moving_avg_20"] == 2.0


def test_epoch_day(spark):
    out = ind.with_epoch_day(bars_frame(spark, [("E", "2024-01-02", 1.0, 1.0),
                                                ("E", "1970-01-02", 1.0, 1.0)]))
    got = {str(r["date"]): r["days_since_epoch"] for r in out.collect()}
    assert got == {"2024-01-02": 19724, "1970-01-02": 1}


@pytest.mark.parametrize("change_last", [False, True])
def test_other_symbols_and_later_bars_change_nothing(spark, change_last):
    base = ind.build_features(bars_frame(spark, SMALL)).orderBy("date").collect()
    extra = [("BBB", r[1], r[2] * 3, r[3]) for r in SMALL]
    rows = list(SMALL)
    if change_last:
        rows[-1] = ("AAA", "2024-01-09", 99.0, 150.0)
    rows.append(("AAA", "2024-01-10", 20.0, 1.0))
    again = (
        ind.build_features(bars_frame(spark, rows + extra))
        .where("symbol = 'AAA'")
        .orderBy("date")
        .collect()
    )
    last = len(base) - 1 if change_last else len(base)
    for old, new in zip(base[:last], again[:last]):
        assert old.asDict() == new.asDict()


def test_rsi_bounds_on_random_walk(spark):
    import random

    rnd = random.Random(7)
    price, rows = 100.0, []
    for i in range(300):
        price = max(1.0, price + rnd.choice([-1, 1]) * rnd.random() * 3)
        rows.append(("W", f"{2020 + i // 200}-{(i // 20) % 10 + 1:02d}-{i % 20 + 1:02d}", round(price, 2), 1.0))
    out = ind.with_rsi(bars_frame(spark, rows)).collect()
    assert all(r["rsi"] is None or 0.0 <= r["rsi"] <= 100.0 for r in out)
