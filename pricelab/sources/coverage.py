"""What became of the symbols that were asked for: whole fetch runs, requests to repeat, coverage of the watch list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions import normalise_symbol
from pricelab.sources.fetch import fetch_request_list
from pricelab.sources.payloads import HTTP_STATUS, parse_payloads
from pricelab.storage import write_table

RATE_LIMIT = "rate_limit"


def parse_answers(responses: DataFrame) -> DataFrame:
    """Parsed responses with ``limited``: whether the answer is a notice that too many requests were made."""
    noted = F.when(F.col("status") == 200, F.get_json_object("body", "$.Note").isNotNull())
    return parse_payloads(responses.withColumn("limited", noted)).withColumn("limited", F.col("is_json") & F.col("limited"))


def passing_reason(status: Column, limited: Column) -> Column:
    """Why a request that failed can succeed later; null if it cannot."""
    return F.when(status.isin(408, 429) | status.between(500, 599), F.lit(HTTP_STATUS)).when(limited, F.lit(RATE_LIMIT))


def fetch_run(requests: DataFrame, send: Callable[[DataFrame, int], DataFrame], out_dir: str, attempts: int = 3) -> DataFrame:
    """Request every symbol, repeat requests that failed for a passing reason, and land every answer.

    ``send`` makes one round of requests ``(symbol, output_size)``; it also gets
    the number of the round, and returns ``status`` and ``body`` with each request
    (both null without an answer).  With a live service it is a call of
    ``fetch_quotes`` without retries.  Every round is written before it is read, so
    no request is made twice in it.  Returns all answers, with ``attempt``.
    """
    rounds = []
    for attempt in range(1, attempts + 1):
        landed = write_table(send(requests, attempt), f"{out_dir}/attempt-{attempt}")
        rounds.append(landed.withColumn("attempt", F.lit(attempt)))
        again = F.col("status").isNull() | passing_reason(F.col("status"), F.col("limited")).isNotNull()
        requests = parse_answers(landed).where(~F.col("accepted") & again).select("symbol", "output_size")
        if attempt == attempts or requests.isEmpty():
            break
    out = rounds[0]
    for landed in rounds[1:]:
        out = out.unionByName(landed)
    return out


def fetch_retry_list(responses: DataFrame) -> DataFrame:
    """``(symbol, output_size, reason, status)`` of symbols to request again after the latest run.

    These have no accepted answer in the run, and their last answer was a rate
    limit or a passing HTTP error.  Answers stored twice do not matter.
    """
    latest = responses.agg(F.max("run_at")).first()[0]
    parsed = parse_answers(responses.where(F.col("run_at") == F.lit(latest))).where("symbol <> ''")
    last = F.max_by(F.struct("status", "limited"), F.struct("fetched_at", "response_id"))
    answers = parsed.groupBy("symbol").agg(
        last.alias("last"),
        F.bool_or("accepted").alias("accepted"),
        F.bool_or(F.lower(F.trim("output_size")) == "full").alias("full"),
    )
    status = F.col("last.status")
    reason = passing_reason(status, F.col("last.limited"))
    listed = answers.where(~F.col("accepted")).select(
        "symbol", F.when(F.col("full"), "full").otherwise("compact").alias("output_size"), reason.alias("reason"), status.alias("status")
    )
    return listed.where("reason IS NOT NULL")


def symbol_coverage(tickers: DataFrame, entries: DataFrame, bars: DataFrame, models: DataFrame, history: DataFrame) -> DataFrame:
    """How far each watch-list symbol gets, as one flag a stage.

    ``entries`` are the rows of ``flatten_payloads``.  Each table is reduced to
    its symbols before it is joined.
    """
    watched = tickers.select(normalise_symbol("symbol").alias("symbol")).where("symbol <> ''").distinct()
    landed = entries.groupBy("symbol").agg(F.lit(True).alias("has_response"), F.bool_or(F.col("pos").isNotNull()).alias("has_accepted"))
    out = watched.join(landed, "symbol", "left")
    found = {"requested": fetch_request_list(tickers), "has_bars": bars, "has_model": models, "has_history": history.where("date IS NOT NULL")}
    for flag, table in found.items():
        out = out.join(table.select("symbol").distinct().withColumn(flag, F.lit(True)), "symbol", "left")
    flags = ("requested", "has_response", "has_accepted", "has_bars", "has_model", "has_history")
    return out.select("symbol", *[F.coalesce(f, F.lit(False)).alias(f) for f in flags])
