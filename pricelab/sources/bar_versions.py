"""What was known of every daily bar at any past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.columns import numeric
from pricelab.operators.indicators import with_calendar
from pricelab.schemas import BAR_COLUMNS
from pricelab.sources.payloads import entry_rank, valid_entries


def bar_versions(entries: DataFrame) -> DataFrame:
    """``(symbol, date, close, volume, known_from, known_to)`` from the entries of accepted responses.

    One row for each unbroken period in which a bar's values were the ones that
    ingestion would have chosen from what had landed by then.  ``known_to`` is
    null while they still hold.  Responses that land at one moment count together.
    """
    values = F.struct(entry_rank().alias("rank"), F.struct(numeric("close").alias("close"), numeric("volume").alias("volume")).alias("bar"))
    # Entries that land together meet before the shuffle, so a window holds one row a landing.
    landings = valid_entries(entries).select("symbol", "date", "landed_at", values.alias("best")).groupBy("symbol", "date", "landed_at").agg(F.max("best").alias("best"))
    by_time = Window.partitionBy("symbol", "date").orderBy("landed_at")
    chosen = landings.withColumn("bar", F.max("best").over(by_time.rowsBetween(Window.unboundedPreceding, 0))["bar"])
    before = F.lag("bar").over(by_time)
    changes = chosen.withColumn("changed", before.isNull() | ~F.col("bar").eqNullSafe(before)).where("changed")
    return changes.select("symbol", "date", "bar.close", "bar.volume", F.col("landed_at").alias("known_from"), F.lead("landed_at").over(by_time).alias("known_to"))


def bars_as_of(versions: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The daily bars as they were known at ``moment``."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    known = versions.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
    return with_calendar(known).select(*BAR_COLUMNS)
