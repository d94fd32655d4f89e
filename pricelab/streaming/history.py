"""Append bars to the stored history continuously, with the strict mark as the late-data rule.

The result is as if accepted responses were taken one at a time in order of
``landed_at`` then ``payload_id``: each appends its bars dated after the
symbol's current mark, and the mark moves to the latest appended date.

The mark before a response is the latest date of any earlier one, so one row a
response is enough to know it.  Of these only *steps* are kept, responses that
moved their symbol's mark: at most one a symbol and calendar day.  A batch merges
its responses into the steps, and a bar is appended if its response is a step and
its date is after the step's former mark.

A response can also arrive after others that landed later.  It may then become a
step and take bars from them; the parts of the history that those batches wrote
are written anew without these bars.  Bars that a compaction or repair has
rewritten since are final.

Each batch publishes one version of the history, which notes the batch.  A
replayed batch finds the note and does nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelab.functions import numeric
from pricelab.operators.indicators import with_calendar
from pricelab.operators.layout import layout
from pricelab.schemas import BAR_DDL, BAR_FIELDS
from pricelab.sources.history import LAYOUT, high_water_marks, read_history
from pricelab.sources.payloads import explode_entries, parse_payloads, valid_entries
from pricelab.sources.versions import publish, read_parts, read_version, write_parts
from pricelab.storage import path_exists
from pricelab.streaming.common import landing_stream, run_available

_ORIGIN = "landed_at timestamp, payload_id long, batch long"
_RESPONSE = ("symbol", "landed_at", "payload_id", "batch")


def stream_name(state_dir: str) -> str:
    """The name under which a stream's parts and progress stand in the versions of the history."""
    return f"stream-{hashlib.sha256(state_dir.rstrip('/').encode()).hexdigest()[:12]}"


def initial_marks(spark: SparkSession, target: str, state_dir: str) -> DataFrame:
    """The history's marks when the stream first started, written once and reused."""
    path = f"{state_dir}/initial_marks"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        high_water_marks(read_history(spark, target)).where("max_date IS NOT NULL").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def steps_of(responses: DataFrame) -> DataFrame:
    """Those of ``symbol, landed_at, payload_id, batch, reach`` that move their symbol's mark, with the mark ``after`` which they append.

    ``reach`` is a response's latest date.  Of responses with equal reach only the
    first can be a step, so a symbol has few rows left before they are ordered.
    """
    first = responses.groupBy("symbol", "reach").agg(F.min(F.struct("landed_at", "payload_id", "batch")).alias("r"))
    order = Window.partitionBy("symbol").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    marked = first.withColumn("after", F.max("reach").over(order))
    return marked.where("after IS NULL OR reach > after").select("symbol", "r.*", "reach", "after")


def _append_batch(spark: SparkSession, target: str, state_dir: str):
    name = stream_name(state_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        before = read_version(spark, target)
        last = before.notes.get(name, -1)
        if last >= batch_id:
            return
        # One pass over the bodies; of entries with one date in a response the last counts.
        chosen = batch.groupBy("symbol", "landed_at", "payload_id", "date").agg(F.max_by(F.struct("close", "volume"), "pos").alias("e"))
        entries = f"{state_dir}/entries/{batch_id}"
        chosen.select("symbol", "date", "e.*", "landed_at", "payload_id", F.lit(batch_id).cast("long").alias("batch")).write.mode("overwrite").parquet(entries)
        fresh = spark.read.parquet(entries)

        if last >= 0:
            known = spark.read.parquet(f"{state_dir}/steps/{last}")
        else:  # the stored mark comes before every response
            origin = [F.lit(None).cast(t).alias(c) for c, t in (("landed_at", "timestamp"), ("payload_id", "long"))]
            marks = initial_marks(spark, target, state_dir)
            known = marks.select("symbol", *origin, F.lit(-1).cast("long").alias("batch"), F.col("max_date").alias("reach"), F.lit(None).cast("date").alias("after"))
        arrived = fresh.groupBy(*_RESPONSE).agg(F.max("date").alias("reach"))
        path = f"{state_dir}/steps/{batch_id}"
        steps_of(known.drop("after").unionByName(arrived)).write.mode("overwrite").parquet(path)
        steps = spark.read.parquet(path)

        # Batches that wrote bars which an earlier response takes from them.
        lost = known.where("batch >= 0").exceptAll(steps).select("batch").distinct().collect()
        redone = {f"{name}-{r.batch}" for r in lost} & before.parts.keys()
        written = read_parts(spark, target, [before.parts[n] for n in sorted(redone)], f"{BAR_DDL}, {_ORIGIN}")
        rows = with_calendar(fresh).unionByName(written)
        rows = rows.join(steps.drop("reach"), list(_RESPONSE)).where("after IS NULL OR date > after")
        parts = write_parts(layout(rows.drop("after"), by=LAYOUT), target, F.concat(F.lit(f"{name}-"), "batch"), LAYOUT)
        kept = {n: folder for n, folder in before.parts.items() if n not in redone}
        publish(spark, target, before, {**kept, **parts}, {name: batch_id})

    return append


def start_history_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that appends new bars to the history ``target``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    marks = initial_marks(spark, target, state_dir)
    entries = valid_entries(explode_entries(parse_payloads(landing_stream(spark, landing, max_files_per_trigger), fields=BAR_FIELDS)))
    rows = entries.select("symbol", "date", numeric("close").alias("close"), numeric("volume").alias("volume"), "landed_at", "payload_id", "pos")
    # Marks only move up, so entries up to the first one can never be appended.
    rows = rows.join(marks, "symbol", "left").where("max_date IS NULL OR date > max_date").drop("max_date")
    return (
        rows.writeStream.queryName(stream_name(state_dir))
        .outputMode("append")
        .foreachBatch(_append_batch(spark, target, state_dir))
        .option("checkpointLocation", f"{state_dir}/checkpoints/history")
        .trigger(**trigger)
        .start()
    )


def appended_rows(spark: SparkSession, target: str, state_dir: str) -> DataFrame:
    """The bars in the history that the stream has appended, with the payload that brought each."""
    parts = read_version(spark, target).parts
    own = [folder for name, folder in parts.items() if name.startswith(f"{stream_name(state_dir)}-")]
    return read_parts(spark, target, own, f"{BAR_DDL}, payload_id long")


def run_history_stream(spark: SparkSession, landing: str, target: str, state_dir: str) -> DataFrame:
    """Append everything landed so far, then return all rows appended by the stream."""
    run_available([start_history_stream(spark, landing, target, state_dir)])
    return appended_rows(spark, target, state_dir)
