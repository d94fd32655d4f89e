"""Shared pieces of the streaming jobs: the landing source and keyed tables.

Each stream reads a folder of landed-response Parquet files.  Tables kept by key
have versions: a micro-batch merges the keys it changed and notes its number in
the same step, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelab.sources.fetch import LANDED_SCHEMA
from pricelab.sources.versions import merge_rows, read_parts, read_version
from pricelab.storage import path_exists


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream; files present together come in one batch unless a limit is given."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def merging_writer(spark: SparkSession, table: str, keys: list[str], part: Column):
    """A ``foreachBatch`` function that merges each batch into ``table`` by key; see ``merge_rows``.

    A stream with state runs without adaptive execution, so that each of its tasks
    would write a file for every part it has a row of.  The batch is written as it
    comes first, and merged from there in the session ``spark``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, f"{table}/versions") and read_version(spark, table).notes["batch"] >= batch_id:
            return
        path = f"{table}/batches/{batch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(path)
        merge_rows(spark.read.schema(batch.schema).parquet(path), table, keys, part, {"batch": batch_id})

    return write


def read_keyed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A table that ``merging_writer`` keeps; empty before the first batch."""
    parts = read_version(spark, table).parts if path_exists(spark, f"{table}/versions") else {}
    return read_parts(spark, table, parts.values(), schema)


def run_available(queries: list[StreamingQuery]) -> None:
    """Wait until every query has processed what is available, then raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
