"""Keep every symbol's latest bar and indicators current while responses land.

A stateful operator keyed by symbol (``applyInPandasWithState``) keeps the
symbol's newest bars, each with the rank of the entry that won it.  No
indicator of the newest bar looks further back than 100 rows, so at most 100
bars per symbol are kept, whatever the length of its history.  Each
micro-batch merges its entries into that state by the latest-refresh rule,
recomputes the newest bar's indicators and emits one row per changed symbol.
A symbol's entries reach the function in Arrow chunks and are folded into the
state chunk by chunk, so a heavily polled symbol never has to fit in memory
at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from pricelab.functions import numeric
from pricelab.schemas import BAR_FIELDS
from pricelab.sources.payloads import explode_entries, parse_payloads, valid_entries
from pricelab.streaming.common import (
    landing_stream,
    merging_writer,
    read_keyed,
    run_available,
)

# Bars kept per symbol: the longest look-back of any indicator of the newest bar.
KEEP = 100
# Rank value of an unreadable refresh date: below every real date.
NO_REFRESH = -(10**9)

LATEST_SCHEMA = (
    "symbol string, date date, close double, moving_avg_20 double, moving_avg_100 double, "
    "upper_bb double, lower_bb double, momentum_14 double, rsi double"
)
_STATE_SCHEMA = (
    "days array<int>, closes array<double>, refreshed array<int>, fetched array<long>, "
    "payload_ids array<long>, positions array<int>"
)
_RANK = ["day", "refreshed", "fetched", "payload_id", "pos"]


def _make_state_functions():
    # Built in a factory so that executors receive these functions by value
    # and need only NumPy and pandas to run them.
    import datetime as dt

    rank = list(_RANK)
    keep_rows = KEEP

    def latest_indicators(closes: np.ndarray) -> dict[str, float | None]:
        """Indicators of the last element of ``closes`` (NaN marks a missing close)."""

        def mean(values: np.ndarray) -> float | None:
            present = values[~np.isnan(values)]
            return float(present.mean()) if present.size else None

        last20 = closes[-20:]
        present20 = last20[~np.isnan(last20)]
        ma20 = mean(last20)
        sd20 = float(present20.std(ddof=1)) if present20.size >= 2 else None
        close = closes[-1]
        base = closes[-15] if closes.size >= 15 else np.nan
        momentum = None
        if not (math.isnan(close) or math.isnan(base)) and base != 0:
            momentum = float((close - base) / base)
        change = np.full(closes.size, np.nan)
        change[1:] = closes[1:] - closes[:-1]
        gain = np.where(change > 0, change, 0.0)[-14:]
        loss = np.where(change < 0, -change, 0.0)[-14:]
        avg_gain, avg_loss = float(gain.mean()), float(loss.mean())
        rsi = None
        if avg_loss != 0:
            rsi = 100.0 - 100.0 / (1.0 + avg_gain / avg_loss)
        return {
            "close": None if math.isnan(close) else float(close),
            "moving_avg_20": ma20,
            "moving_avg_100": mean(closes[-keep_rows:]),
            "upper_bb": None if sd20 is None else ma20 + 2.0 * sd20,
            "lower_bb": None if sd20 is None else ma20 - 2.0 * sd20,
            "momentum_14": momentum,
            "rsi": rsi,
        }

    def merge(kept: pd.DataFrame, incoming: pd.DataFrame) -> pd.DataFrame:
        both = pd.concat([kept, incoming], ignore_index=True)
        both = both.sort_values(rank, kind="mergesort").drop_duplicates("day", keep="last")
        return both.tail(keep_rows).reset_index(drop=True)

    columns = ["day", "close", "refreshed", "fetched", "payload_id", "pos"]

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            kept = pd.DataFrame(dict(zip(columns, state.get)))
        else:
            kept = pd.DataFrame({c: pd.Series(dtype="float64") for c in columns})
        for chunk in chunks:
            kept = merge(kept.astype({"close": "float64"}), chunk[columns].astype({"close": "float64"}))
        kept["close"] = kept["close"].astype("float64")
        state.update(
            (
                [int(v) for v in kept["day"]],
                [None if math.isnan(v) else float(v) for v in kept["close"]],
                [int(v) for v in kept["refreshed"]],
                [int(v) for v in kept["fetched"]],
                [int(v) for v in kept["payload_id"]],
                [int(v) for v in kept["pos"]],
            )
        )
        row = {
            "symbol": key[0],
            "date": dt.date(1970, 1, 1) + dt.timedelta(days=int(kept["day"].iloc[-1])),
        }
        row.update(latest_indicators(kept["close"].to_numpy(dtype=float)))
        yield pd.DataFrame([row])

    return update, latest_indicators


_update, latest_indicators = _make_state_functions()


def start_latest_stream(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query maintaining the latest-indicator table."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    entries = valid_entries(explode_entries(parse_payloads(landing_stream(spark, landing, max_files_per_trigger), fields=BAR_FIELDS)))
    rows = entries.select(
        "symbol",
        F.unix_date("date").alias("day"),
        numeric("close").alias("close"),
        F.coalesce(F.unix_date("refreshed_on"), F.lit(NO_REFRESH)).alias("refreshed"),
        F.unix_micros("fetched_at").alias("fetched"),
        "payload_id",
        "pos",
    )
    latest = rows.groupBy("symbol").applyInPandasWithState(
        _update, LATEST_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return (
        latest.writeStream.queryName(f"latest-{abs(hash(state_dir))}")
        .outputMode("update")
        .foreachBatch(merging_writer(spark, f"{state_dir}/latest", ["symbol"], F.lit("all")))
        .option("checkpointLocation", f"{state_dir}/checkpoints/latest")
        .trigger(**trigger)
        .start()
    )


def current_latest(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained table, one row a symbol."""
    return read_keyed(spark, f"{state_dir}/latest", LATEST_SCHEMA)


def run_latest_stream(spark: SparkSession, landing: str, state_dir: str) -> DataFrame:
    """Process everything landed so far, then return the latest-indicator table."""
    run_available([start_latest_stream(spark, landing, state_dir)])
    return current_latest(spark, state_dir)
