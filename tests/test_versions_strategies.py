"""Bars as once known, requests that close gaps, and trades on signals.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelab.operators.strategies import strategy_results, strategy_trades
from pricelab.sources.bar_versions import bar_versions, bars_as_of
from pricelab.sources.catch_up import catch_up_requests
from pricelab.sources.payloads import explode_entries, parse_payloads, payload_bars
from tests.helpers import body, d, payload_frame, quote


def test_bars_as_of_any_landing_are_those_ingested_by_then(spark):
    def answer(pid, at, refreshed, **closes):
        return pid, "aaa ", at, 200, body({f"2024-01-0{k[1]}": quote(c) for k, c in closes.items()}, refreshed=refreshed)

    rows = [
        answer(1, "2024-01-03T10:00:00", "2024-01-03", d2="10.0", d3="11.0"),
        answer(2, "2024-01-04T10:00:00", "2024-01-04", d2="12.0", d3="11.0"),
        answer(3, "2024-01-05T10:00:00", "2024-01-02", d2="99.0"),  # ranks behind the one in use
        answer(4, "2024-01-06T10:00:00", "2024-01-06", d2="10.0", d4="n/a"),
        answer(5, "2024-01-06T10:00:00", "2024-01-07", d3="11.5"),
    ]
    landed = payload_frame(spark, [*rows, rows[0]])
    versions = bar_versions(explode_entries(parse_payloads(landed))).cache()
    second = [(r.close, r.known_from.day, r.known_to and r.known_to.day) for r in versions.where("date = '2024-01-02'").orderBy("known_from").collect()]
    assert second == [(10.0, 3, 4), (12.0, 4, 6), (10.0, 6, None)]
    for day in range(2, 8):
        at = dt.datetime(2024, 1, day, 10)
        want = payload_bars(landed.where(F.col("landed_at") <= F.lit(at)))
        assert sorted(map(tuple, bars_as_of(versions, at).collect())) == sorted(map(tuple, want.collect()))


def test_gaps_after_the_first_bar_are_requested(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(150)]
    series = {"QZX": days, "NEW": days[120:], "OLD": days[:10] + days[11:], "GAP": days[:60] + days[61:-1], "LATE": days[:49] + days[51:], "EDGE": days[:50] + days[51:]}
    known = spark.createDataFrame([(s, day) for s, own in series.items() for day in own] + [("OLD", None)], "symbol string, date date")
    asked = spark.createDataFrame([(s, "compact") for s in series] + [("NONE", "full")], "symbol string, output_size string")
    got = sorted(map(tuple, catch_up_requests(asked, known).collect()))
    assert got == [
        ("EDGE", 1, days[50], days[50], "compact"), ("GAP", 2, days[60], days[149], "compact"), ("LATE", 2, days[49], days[50], "full"),
        ("NONE", None, None, None, "full"), ("OLD", 1, days[10], days[10], "full"),
    ]
    empty = catch_up_requests(asked, known.limit(0)).collect()
    assert len(empty) == 7 and all(r.n_missing is None for r in empty)


def test_trades_take_turns_at_the_next_price(spark):
    # (close, rsi): oversold starts on days 2, 5 and 11, overbought on days 4, 8 and 12.
    bars = [(10.0, 50.0), (10.0, 20.0), (0.0, 50.0), (8.0, 80.0), (None, 20.0), (12.0, 50.0), (6.0, 50.0), (9.0, 80.0), (9.0, 50.0), (5.0, 50.0), (4.0, 20.0), (7.0, 80.0)]
    rows = [(s, d(f"2024-01-{k + 1:02}"), close, None, None, None, None, rsi) for s in ("AAA", "BBB") for k, (close, rsi) in enumerate(bars)]
    names = "symbol string, date date, close double, upper_bb double, lower_bb double, moving_avg_20 double, moving_avg_100 double, rsi double"
    features = spark.createDataFrame(rows, names)
    trades = strategy_trades(features)
    own = [(r.side, r.signal_date.day, r.date.day, r.close) for r in trades.where("symbol = 'AAA'").orderBy("signal_date").collect()]
    assert own == [("buy", 2, 4, 8.0), ("sell", 4, 6, 12.0), ("buy", 5, 6, 12.0), ("sell", 8, 9, 9.0), ("buy", 11, 12, 7.0)]
    got = strategy_results(trades, features).where("symbol = 'BBB'").collect()
    assert [(r.strategy, r.n_buys, round(r.growth, 9), r.hold_growth) for r in got] == [("strength", 3, round(12 / 8 * 9 / 12, 9), 0.7)]
