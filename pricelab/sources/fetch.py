"""Requesting daily series from the quote service, as a Spark job.

``fetch_request_list`` turns the watch list into the symbols to request.
``fetch_quotes`` sends one request per symbol from the executors: the partition
count caps how many requests run at once, ``per_minute`` how many the whole job
starts, repeats included.  A waiting time that the service asks for is kept.
Every answer is kept with its status and text and leaves the worker in small
groups.  The result should be landed (written) once before it is parsed, because
recomputing it would repeat the requests; ``fetch_run`` does so, and requests
symbols again in further rounds.

The transport is a plain function ``(symbol, output_size) -> Answer``, so the
HTTP client can be swapped.  The API key is read on the executors from an
environment variable named by the caller and never enters a column, a plan or an
error message.
"""

from __future__ import annotations

import email.utils
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.functions import normalise_symbol


class Answer(NamedTuple):
    """What the service answered, and the seconds it asks to wait before the next request."""

    status: int
    body: str | None
    wait: float = 0.0


Transport = Callable[[str, str], Answer]

LANDED_SCHEMA = (
    "payload_id long, symbol string, output_size string, fetched_at timestamp, "
    "landed_at timestamp, status int, body string"
)

# Statuses worth asking again for: rate limiting and transient server errors.
RETRY_STATUSES = (408, 429, 500, 502, 503, 504)
# Status of a request that got no answer: a time-out or a refused connection.
NO_ANSWER = 599
# Answers, and characters of their texts, after which a worker passes them on.
GROUP_ROWS, GROUP_CHARS = 50, 8_000_000


def fetch_request_list(tickers: DataFrame) -> DataFrame:
    """``(symbol, output_size)``: the active watch list, normalised and deduplicated.

    ``output_size`` is 'full' when any active row of the symbol asks for it,
    else 'compact'; a null request means compact.
    """
    active = tickers.where(F.col("active") == F.lit(True)).select(
        normalise_symbol("symbol").alias("symbol"),
        F.lower(F.trim("output_size")).alias("_size"),
    )
    active = active.where(F.col("symbol") != "")
    wants_full = F.max((F.col("_size") == "full").cast("int"))
    return active.groupBy("symbol").agg(
        F.when(wants_full == 1, F.lit("full")).otherwise(F.lit("compact")).alias("output_size")
    )


def waiting_seconds(header: str | None) -> float:
    """The value of a ``Retry-After`` header, seconds or a date, as seconds from now; 0 if it has neither."""
    text = (header or "").strip()
    if text.isdecimal():
        return float(text)
    try:
        until = email.utils.parsedate_to_datetime(text)
    except ValueError:
        return 0.0
    return max(0.0, until.timestamp() - time.time())


def http_transport(
    endpoint: str,
    api_key_env: str,
    function: str = "TIME_SERIES_DAILY",
    timeout: float = 30.0,
    opener: Callable = urllib.request.urlopen,
) -> Transport:
    """A transport doing one GET per request against ``endpoint``."""

    def send(symbol: str, output_size: str) -> Answer:
        params = {
            "function": function,
            "symbol": symbol,
            "outputsize": output_size,
            "apikey": os.environ.get(api_key_env, ""),
        }
        url = f"{endpoint}?{urllib.parse.urlencode(params)}"
        try:
            with opener(url, timeout=timeout) as resp:
                return Answer(int(resp.status), resp.read().decode("utf-8", errors="replace"))
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return Answer(int(err.code), body, waiting_seconds(err.headers.get("Retry-After")))

    return send


def paced(transport: Transport, seconds: float, sleep: Callable[[float], None] = time.sleep, clock: Callable[[], float] = time.monotonic) -> Transport:
    """A transport that starts a request at most every ``seconds``, and none while the service asks to wait.

    An exception of the transport becomes an answer without text.
    """
    free = 0.0

    def send(symbol: str, output_size: str) -> Answer:
        nonlocal free
        if (ahead := free - clock()) > 0:
            sleep(ahead)
        started = clock()
        try:
            answer = transport(symbol, output_size)
        except Exception:
            answer = Answer(NO_ANSWER, None)
        free = max(started + seconds, clock() + answer.wait)
        return answer

    return send


def ask(transport: Transport, symbol: str, output_size: str, retries: int, backoff_seconds: float, sleep: Callable[[float], None] = time.sleep) -> Answer:
    """The answer to a request, which is repeated up to ``retries`` times after a passing failure."""
    for attempt in range(retries + 1):
        answer = transport(symbol, output_size)
        if answer.status not in (*RETRY_STATUSES, NO_ANSWER) or attempt == retries:
            break
        sleep(backoff_seconds * 2**attempt)
    return answer


def fetch_quotes(
    requests: DataFrame,
    transport: Transport,
    partitions: int = 4,
    retries: int = 2,
    backoff_seconds: float = 1.0,
    per_minute: float | None = None,
) -> DataFrame:
    """One landed row per requested symbol, in the landed-response schema.

    A request without an answer (time-out, refused connection) has status 599 and
    no body, so one bad symbol never fails the job.
    """
    # Every task keeps its share of the budget, and no more than these run at once.
    seconds = 60.0 * partitions / per_minute if per_minute else 0.0
    names = [column.split()[0] for column in LANDED_SCHEMA.split(", ")]

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = paced(transport, seconds)
        rows: list[tuple] = []
        chars = 0
        for pdf in batches:
            for symbol, size in zip(pdf["symbol"], pdf["output_size"], strict=True):
                answer = ask(send, symbol, size, retries, backoff_seconds)
                now = datetime.now(timezone.utc)
                # A stable 63-bit landing id from the symbol and the answer time.
                number = xxhash.xxh64_intdigest(f"{symbol}|{now.isoformat()}") >> 1
                rows.append((number, symbol, size, now, now, answer.status, answer.body))
                chars += len(answer.body or "")
                if len(rows) >= GROUP_ROWS or chars >= GROUP_CHARS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, chars = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    spread = requests.select("symbol", "output_size").repartition(partitions, "symbol")
    return spread.mapInPandas(fetch_partition, LANDED_SCHEMA)
