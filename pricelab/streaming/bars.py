"""Keep the bars table current while responses land.

Three chained queries, each with its own checkpoint, so a restart resumes
every stage without loss or repeats:

1. landed responses are parsed once into a flat entry table (one row per
   series member, one per refused response) through the exactly-once file
   sink;
2. the bar choice is a streaming aggregation over those entries keyed by
   ``(symbol, date)``: the state store keeps, per key, the winning entry and
   its rank, so a late landing or one arriving after its successors still
   applies by the same latest-refresh rule.  In update mode each micro-batch
   emits only the keys it changed, which are merged into the table; only months
   with a changed bar are written again, and readers get one row a key as it is;
3. the rejects are a stateless filter over the same entries, a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelab.functions import numeric
from pricelab.operators.indicators import with_calendar
from pricelab.sources.payloads import (
    entries_from_flat,
    entry_rank,
    flatten_payloads,
    parse_payloads,
    valid_entries,
)
from pricelab.storage import path_exists
from pricelab.streaming.common import (
    landing_stream,
    merging_writer,
    read_keyed,
    run_available,
)

FLAT_SCHEMA = (
    "payload_id long, pos int, symbol string, date_key string, open string, high string, "
    "low string, close string, volume string, fetched_at timestamp, landed_at timestamp, "
    "refreshed_on date, reason string"
)
REJECT_SCHEMA = "payload_id long, pos int, symbol string, date_key string, reason string"
UPDATE_SCHEMA = "symbol string, date date, close double, volume double"


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "30 seconds"}


def start_entry_stream(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse landed responses once into the flat entry table of ``state_dir``."""
    flat = flatten_payloads(parse_payloads(landing_stream(spark, landing, max_files_per_trigger)))
    return (
        flat.writeStream.queryName(f"entries-{abs(hash(state_dir))}")
        .format("parquet")
        .option("path", f"{state_dir}/entries")
        .option("checkpointLocation", f"{state_dir}/checkpoints/entries")
        .outputMode("append")
        .trigger(**_trigger(available_now))
        .start()
    )


def entry_stream(spark: SparkSession, state_dir: str) -> DataFrame:
    """The flat entry table as a stream; only committed files are read."""
    return spark.readStream.schema(FLAT_SCHEMA).parquet(f"{state_dir}/entries")


def start_bar_streams(
    spark: SparkSession, state_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the bar aggregation and the rejects output over the entry table."""
    flat = entry_stream(spark, state_dir)
    chosen = (
        valid_entries(entries_from_flat(flat))
        .groupBy("symbol", "date")
        .agg(F.max_by(F.struct("close", "volume"), entry_rank()).alias("e"))
        .select(
            "symbol",
            "date",
            numeric("e.close").alias("close"),
            numeric("e.volume").alias("volume"),
        )
    )
    bars_q = (
        chosen.writeStream.queryName(f"bars-{abs(hash(state_dir))}")
        .outputMode("update")
        .foreachBatch(merging_writer(spark, f"{state_dir}/bars", ["symbol", "date"], F.date_format("date", "yyyy-MM")))
        .option("checkpointLocation", f"{state_dir}/checkpoints/bars")
        .trigger(**_trigger(available_now))
        .start()
    )
    rejects = flat.where(F.col("reason").isNotNull()).select(
        "payload_id", "pos", "symbol", "date_key", "reason"
    )
    rejects_q = (
        rejects.writeStream.queryName(f"rejects-{abs(hash(state_dir))}")
        .format("parquet")
        .option("path", f"{state_dir}/rejects")
        .option("checkpointLocation", f"{state_dir}/checkpoints/rejects")
        .outputMode("append")
        .trigger(**_trigger(available_now))
        .start()
    )
    return [bars_q, rejects_q]


def current_bars(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained bars table: the latest value of every ``(symbol, date)``."""
    return with_calendar(read_keyed(spark, f"{state_dir}/bars", UPDATE_SCHEMA))


def current_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every reject written so far; landing copies count once."""
    path = f"{state_dir}/rejects"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.parquet(path).dropDuplicates(["payload_id", "pos"])


def run_bars_stream(spark: SparkSession, landing: str, state_dir: str) -> DataFrame:
    """Process everything landed so far, then return the bars table."""
    run_available([start_entry_stream(spark, landing, state_dir)])
    run_available(start_bar_streams(spark, state_dir))
    return current_bars(spark, state_dir)
