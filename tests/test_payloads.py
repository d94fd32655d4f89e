"""Payload ingestion: acceptance, rejects, entry choice and typing.

All payload bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pricelab.functions import numeric
from pricelab.sources import payloads as pl
from tests.helpers import body, payload_frame, quote

F1 = body({"2024-01-03": quote("12.0", "200"), "2024-01-02": quote("10.0", "100")})


def bars_of(spark, rows):
    return {
        (r["symbol"], str(r["date"])): (r["close"], r["volume"])
        for r in pl.payload_bars(payload_frame(spark, rows)).collect()
    }


def rejects_of(spark, rows):
    parsed = pl.parse_payloads(payload_frame(spark, rows))
    return sorted(
        (r["payload_id"], r["pos"], r["date_key"], r["reason"])
        for r in pl.payload_rejects(parsed).collect()
    )


def test_documented_payload_gives_two_bars(spark):
    got = bars_of(spark, [(1, "AAA", "2024-01-03 20:00:00", 200, F1)])
    assert got == {("AAA", "2024-01-02"): (10.0, 100.0), ("AAA", "2024-01-03"): (12.0, 200.0)}
    bars = pl.payload_bars(payload_frame(spark, [(1, "AAA", "2024-01-03 20:00:00", 200, F1)]))
    row = bars.where("date = DATE'2024-01-03'").collect()[0]
    assert (row["year"], row["month"], row["day"]) == (2024, 1, 3)


def test_bad_responses_are_rejected_with_one_reason_each(spark):
    truncated = F1[: len(F1) // 2]
    rows = [
        (1, "AAA", "2024-01-03 20:00:00", 500, "<html>Service Unavailable</html>"),
        (2, "AAA", "2024-01-03 20:00:00", 200, '{"Note": "quota reached, retry later"}'),
        (3, "AAA", "2024-01-03 20:00:00", 200, truncated),
        (4, "AAA", "2024-01-03 20:00:00", 200, None),
        (5, "AAA", "2024-01-03 20:00:00", 200, '{"Meta Data": {}, "Time Series (Daily)": {}}'),
        (6, "AAA", "2024-01-03 20:00:00", 429, None),
        (7, "AAA", "2024-01-03 20:00:00", 200, ""),
    ]
    assert rejects_of(spark, rows) == [
        (1, None, None, "http_status"),
        (2, None, None, "no_series"),
        (3, None, None, "malformed"),
        (4, None, None, "malformed"),
        (5, None, None, "no_series"),
        (6, None, None, "http_status"),
        (7, None, None, "malformed"),
    ]
    assert bars_of(spark, rows) == {}


def test_json_null_leaf_and_bad_numbers_keep_the_bar(spark):
    text = body({
        "2024-01-02": {"4. close": None, "5. volume": "7"},
        "2024-01-03": quote("n/a", ""),
        "2024-01-04": {"4. close": "0.0000"},
    })
    got = bars_of(spark, [(1, "AAA", "2024-01-05 20:00:00", 200, text)])
    assert got == {
        ("AAA", "2024-01-02"): (None, 7.0),
        ("AAA", "2024-01-03"): (None, None),
        ("AAA", "2024-01-04"): (0.0, None),
    }


def test_invalid_date_keys_are_entry_rejects(spark):
    text = body(None, pairs=[
        ("2024-13-40", quote("1.0")), ("2024-01-05", quote("2.0")), ("2023-02-30", quote("3.0")),
        ("2024/01/05", quote("4.0")), ("2024-01-05T00:00", quote("5.0")), ("2024-1-5", quote("6.0")),
    ])
    rows = [(9, "AAA", "2024-01-05 20:00:00", 200, text)]
    assert bars_of(spark, rows) == {("AAA", "2024-01-05"): (2.0, 100.0)}
    assert rejects_of(spark, rows) == [
        (9, 0, "2024-13-40", "bad_date"),
        (9, 2, "2023-02-30", "bad_date"),
        (9, 3, "2024/01/05", "bad_date"),
        (9, 4, "2024-01-05T00:00", "bad_date"),
        (9, 5, "2024-1-5", "bad_date"),
    ]


def test_repeated_date_key_keeps_the_later_entry(spark):
    text = body(None, pairs=[
        ("2024-01-03", quote("12.0")), ("2024-01-02", quote("10.0")), ("2024-01-03", quote("13.0")),
    ])
    got = bars_of(spark, [(1, "AAA", "2024-01-03 20:00:00", 200, text)])
    assert got[("AAA", "2024-01-03")] == (13.0, 100.0)
    entries = pl.exploded_entries(pl.parse_payloads(payload_frame(spark, [(1, "AAA", "2024-01-03 20:00:00", 200, text)])))
    assert sorted((r["pos"], r["date_key"], r["close"]) for r in entries.collect()) == [
        (0, "2024-01-03", "12.0"), (1, "2024-01-02", "10.0"), (2, "2024-01-03", "13.0"),
    ]


def test_across_payloads_latest_refresh_then_fetch_then_id_wins(spark):
    day = {"2024-01-02": quote("1.0")}
    rows = [
        # refreshed later but fetched earlier: wins on the refresh date
        (10, "AAA", "2024-01-04 10:00:00", 200, body({"2024-01-02": quote("3.0")}, refreshed="2024-01-03 16:00:00")),
        (11, "AAA", "2024-01-05 10:00:00", 200, body(day, refreshed="2024-01-02")),
        # unreadable refresh ranks lowest even when fetched last
        (12, "AAA", "2024-01-09 10:00:00", 200, body({"2024-01-02": quote("9.0")}, refreshed="soon")),
        # same refresh date: the later fetch wins, then the larger id
        (20, "BBB", "2024-01-04 10:00:00", 200, body({"2024-01-02": quote("5.0")})),
        (21, "BBB", "2024-01-05 10:00:00", 200, body({"2024-01-02": quote("6.0")})),
        (30, "CCC", "2024-01-05 10:00:00", 200, body({"2024-01-02": quote("7.0")})),
        (31, "CCC", "2024-01-05 10:00:00", 200, body({"2024-01-02": quote("8.0")})),
    ]
    got = bars_of(spark, rows)
    assert got[("AAA", "2024-01-02")][0] == 3.0
    assert got[("BBB", "2024-01-02")][0] == 6.0
    assert got[("CCC", "2024-01-02")][0] == 8.0


def test_symbol_is_trimmed_and_upper_cased_and_meta_symbol_ignored(spark):
    rows = [
        (1, " aaa ", "2024-01-03 20:00:00", 200, body({"2024-01-02": quote("1.0")}, symbol="zzz")),
        (2, "AAA\t", "2024-01-04 20:00:00", 200, body({"2024-01-03": quote("2.0")})),
    ]
    assert set(bars_of(spark, rows)) == {("AAA", "2024-01-02"), ("AAA", "2024-01-03")}


def test_landing_copies_count_once(spark):
    rows = [(1, "AAA", "2024-01-03 20:00:00", 200, F1)] * 3 + [(2, "AAA", "2024-01-03 20:00:00", 503, None)] * 2
    parsed = pl.parse_payloads(payload_frame(spark, rows))
    assert pl.payload_envelopes(parsed).count() == 2
    assert pl.exploded_entries(parsed).count() == 2
    assert pl.payload_rejects(parsed).count() == 1
    assert len(bars_of(spark, rows)) == 2
    latest = pl.latest_payload_per_symbol(parsed).collect()[0]
    assert latest["n_accepted"] == 1 and latest["last_bar_date"] == dt.date(2024, 1, 3)


def test_envelopes_report_metadata_notice_and_counts(spark):
    text = body(None, pairs=[("2024-01-03", quote("1")), ("2024-01-03", quote("2"))], symbol="aaa")
    rows = [
        (1, " aaa", "2024-01-03 20:00:00", 200, text),
        (2, "BBB", "2024-01-03 20:00:00", 200, '{"Error Message": "Unknown symbol: BBB"}'),
        (3, "CCC", "2024-01-03 20:00:00", 502, "Bad Gateway"),
    ]
    env = {r["payload_id"]: r for r in pl.payload_envelopes(pl.parse_payloads(payload_frame(spark, rows))).collect()}
    assert env[1]["symbol"] == " aaa" and env[1]["meta_symbol"] == "aaa"
    assert env[1]["n_entries"] == 2 and env[1]["is_json"] and env[1]["notice"] is None
    assert env[2]["n_entries"] is None and env[2]["notice"] == "Unknown symbol: BBB"
    assert not env[3]["is_json"] and env[3]["information"] is None


def test_revised_closes_report_the_kept_value(spark):
    rows = [
        (1, "AAA", "2024-01-03 20:00:00", 200, body({"2024-01-02": quote("10.0")}, refreshed="2024-01-02")),
        (2, "AAA", "2024-01-04 20:00:00", 200, body({"2024-01-02": quote("11.0")}, refreshed="2024-01-03")),
        (3, "AAA", "2024-01-05 20:00:00", 200, body({"2024-01-02": quote("10.00")}, refreshed="2024-01-01")),
    ]
    entries = pl.explode_entries(pl.parse_payloads(payload_frame(spark, rows)))
    got = pl.revised_closes(entries).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["n_payloads"], r["n_closes"], r["min_close"], r["max_close"], r["final_close"]) == (3, 2, 10.0, 11.0, 11.0)


def test_only_complete_objects_and_decimal_text_pass(spark):
    """Bodies and numbers that are damaged on purpose."""
    good = json.dumps(quote("1.5"))
    odd = '{"Meta Data": "x", "Time Series (Daily)": {"2024-01-02": %s, "2024-01-03": "n/a", "2024-01-04": %s}}' % (good, good)
    bad = ['{"a": 1}}', '{"a": 1}{"b": 2}', '{"a": 1} junk }', "{'a': 1}", '{"a": 1},{"b": 2}', "[1]", "", '{"a":']
    rows = [(k, "AAA", "2024-01-05", 200, b) for k, b in enumerate([odd, '{"Time Series (Daily)": "none"}', *bad])]
    got = {r.payload_id: r for r in pl.parse_payloads(payload_frame(spark, rows)).collect()}
    assert got[0].accepted and got[0].n_entries == 3
    assert got[1].is_json and got[1].reason == "no_series"
    assert {got[k].reason for k in range(2, len(rows))} == {"malformed"}
    texts = [("NaN",), ("Infinity",), ("1d",), ("1.5f",), ("0x1p3",), ("n/a",), ("",), (None,)]
    df = spark.createDataFrame([*texts, (" 2.5 ",), ("-3",)], "t string")
    assert [r.v for r in df.select(numeric("t").alias("v")).collect()] == [None] * len(texts) + [2.5, -3.0]


def test_bars_parse_only_the_fields_they_hold(spark):
    frame = payload_frame(spark, [(1, "AAA", "2024-01-03T00:00:00", 200, body({"2024-01-02": quote("3.5", "7")}))])
    bars = pl.payload_bars(frame)
    assert [(r.close, r.volume) for r in bars.collect()] == [(3.5, 7.0)]
    plan = bars._jdf.queryExecution().optimizedPlan().toString()
    assert "4. close" in plan and "1. open" not in plan


def test_date_key_before_a_line_end_is_refused(spark):
    frame = payload_frame(spark, [(1, "AAA", "2024-01-03T00:00:00", 200, body({"2024-01-02\n": quote("3.5"), "2024-02-30": quote("1.0")}))])
    assert pl.payload_bars(frame).count() == 0
