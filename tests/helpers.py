"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt
import json
import math

from pricelab.schemas import BAR_SCHEMA


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def bars_frame(spark, rows):
    """Bars from ``(symbol, date, close, volume)`` tuples; calendar parts derived."""
    full = [
        (s, d(day), c, v, d(day).year, d(day).month, d(day).day) for s, day, c, v in rows
    ]
    return spark.createDataFrame(full, BAR_SCHEMA)


def body(series: dict, symbol: str = "AAA", refreshed: str = "2024-01-03", pairs=None) -> str:
    """A quote response body; ``pairs`` writes series members in order, repeats allowed."""
    meta = {
        "1. Information": "Daily prices",
        "2. Symbol": symbol,
        "3. Last Refreshed": refreshed,
        "4. Output Size": "Compact",
        "5. Time Zone": "UTC",
    }
    if pairs is None:
        return json.dumps({"Meta Data": meta, "Time Series (Daily)": series}, indent=4)
    members = ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs)
    return '{"Meta Data": ' + json.dumps(meta) + ', "Time Series (Daily)": {' + members + "}}"


def quote(close, volume="100", open_="1.0", high="2.0", low="0.5") -> dict:
    return {"1. open": open_, "2. high": high, "3. low": low, "4. close": close, "5. volume": volume}


def payload_frame(spark, rows):
    """Landed responses from ``(payload_id, symbol, fetched_at, status, body)`` tuples."""
    full = [
        (pid, sym, "compact", dt.datetime.fromisoformat(at), dt.datetime.fromisoformat(at), status, text)
        for pid, sym, at, status, text in rows
    ]
    return spark.createDataFrame(
        full,
        "payload_id long, symbol string, output_size string, fetched_at timestamp, "
        "landed_at timestamp, status int, body string",
    )


def approx(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
