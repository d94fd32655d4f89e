"""Requests to the quote service, with made-up answers and clocks instead of a network."""

from __future__ import annotations

import email.utils
import io
import time
import urllib.error
import urllib.parse
from email.message import Message

import pytest
from pyspark.sql import functions as F

from pricelab.sources import fetch
from pricelab.sources.coverage import fetch_run
from pricelab.sources.fetch import Answer
from tests.helpers import body, quote


class Opened(io.BytesIO):
    status = 200


def refused(code, wait=None, text=b"busy"):
    headers = Message()
    if wait is not None:
        headers["Retry-After"] = wait
    return urllib.error.HTTPError("http://quotes.example", code, "no", headers, io.BytesIO(text))


class Clock:
    """Time that passes only while somebody sleeps."""

    def __init__(self):
        self.now, self.slept = 0.0, []

    def sleep(self, seconds):
        self.slept.append(seconds)
        self.now += seconds

    def __call__(self):
        return self.now


def test_http_requests_and_answers(monkeypatch):
    monkeypatch.setenv("QUOTE_KEY", "made-up")  # invented for the test
    seen = []

    def opener(url, timeout):
        seen.append((urllib.parse.parse_qs(urllib.parse.urlsplit(url).query), timeout))
        if len(seen) == 1:
            return Opened("ä".encode() + b"\xff")
        raise refused(429, "7") if len(seen) == 2 else TimeoutError()

    send = fetch.http_transport("http://quotes.example/query", "QUOTE_KEY", timeout=5, opener=opener)
    assert send("A&B", "full") == Answer(200, "ä�")
    assert seen[0] == ({"function": ["TIME_SERIES_DAILY"], "symbol": ["A&B"], "outputsize": ["full"], "apikey": ["made-up"]}, 5)
    assert send("A", "full") == Answer(429, "busy", 7.0)
    with pytest.raises(TimeoutError):
        send("A", "full")


def test_waiting_time_of_the_service():
    assert [fetch.waiting_seconds(h) for h in (None, "", "12", "soon", "-3")] == [0, 0, 12, 0, 0]
    assert 50 < fetch.waiting_seconds(email.utils.formatdate(time.time() + 60)) <= 60
    assert fetch.waiting_seconds(email.utils.formatdate(time.time() - 60)) == 0


def test_retries_keep_the_pace_and_the_waiting_time():
    clock = Clock()
    answers = iter([Answer(503, None), Answer(429, None, 40), TimeoutError(), Answer(200, "a"), Answer(404, "b"), Answer(500, "c"), Answer(500, "d")])
    starts = []

    def transport(symbol, size):
        starts.append((symbol, clock.now))
        answer = next(answers)
        if isinstance(answer, Exception):
            raise answer
        return answer

    send = fetch.paced(transport, 10, clock.sleep, clock)
    assert fetch.ask(send, "A", "full", 3, 1, clock.sleep) == Answer(200, "a")
    assert fetch.ask(send, "B", "full", 3, 1, clock.sleep) == Answer(404, "b")  # not a passing failure
    assert fetch.ask(send, "C", "full", 1, 1, clock.sleep) == Answer(500, "d")
    assert starts == [("A", 0), ("A", 10), ("A", 50), ("A", 60), ("B", 70), ("C", 80), ("C", 90)]


def test_answers_leave_in_groups_and_a_bad_symbol_fails_nothing(spark, monkeypatch):
    monkeypatch.setattr(fetch, "GROUP_ROWS", 3)

    def transport(symbol, size):
        if symbol == "S5":
            raise ConnectionError
        return Answer(200, f"{symbol} {size}")

    requests = spark.createDataFrame([(f"S{k}", "full") for k in range(20)], "symbol string, output_size string")
    rows = fetch.fetch_quotes(requests, transport, partitions=2, retries=1, backoff_seconds=0, per_minute=60_000).collect()
    assert {r.symbol: (r.status, r.body) for r in rows} == {f"S{k}": (599, None) if k == 5 else (200, f"S{k} full") for k in range(20)}
    assert len({r.payload_id for r in rows}) == len(rows) == 20


def test_run_repeats_passing_failures_alone(spark, scratch):
    good, limited = body({"2024-01-02": quote("1.0")}), '{"Note": "too many requests"}'
    answers = {
        "GOOD": [(200, good)], "LATE": [(500, None), (200, limited), (200, good)], "NEVER": [(None, None), (429, "x"), (503, "y"), (200, good)],
        "GONE": [(404, "no"), (200, good)], "ODD": [(200, "{"), (200, good)], "BOTH": [(200, limited), (200, '{"Error Message": "unknown"}'), (200, good)],
    }
    recorded = spark.createDataFrame([(s, n, *a) for s, given in answers.items() for n, a in enumerate(given, 1)], "symbol string, n int, status int, body string")
    requests = spark.createDataFrame([(s, "full") for s in answers], "symbol string, output_size string")
    run = fetch_run(requests, lambda asked, n: asked.join(recorded.where(F.col("n") == n).drop("n"), "symbol", "left"), scratch)
    got = sorted((r.symbol, r.attempt, r.status, r.body) for r in run.collect())
    made = {"GOOD": 1, "LATE": 3, "NEVER": 3, "GONE": 1, "ODD": 1, "BOTH": 2}
    assert got == sorted((s, n, *answers[s][n - 1]) for s, count in made.items() for n in range(1, count + 1))
