"""One row per symbol and day of the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators.indicators import with_calendar
from pricelab.schemas import BAR_COLUMNS, KEYS
from pricelab.sources.history import read_history, replace_history
from pricelab.sources.versions import Version, read_version


def compacted(history: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The row to keep for each symbol and day, whatever order the rows were appended in.

    A row with a close is preferred, then one with a volume, then the pair of
    close and volume that most rows hold, then larger values.  NaN counts as
    null.  Rows without a date are left out.
    """
    values = [F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("close", "volume")]
    pairs = history.where("date IS NOT NULL").select(*keys, "date", *values).groupBy(*keys, "date", "close", "volume").agg(F.count("*").alias("n"))
    rank = F.struct(F.col("close").isNotNull(), F.col("volume").isNotNull(), "n", "close", "volume")
    kept = pairs.groupBy(*keys, "date").agg(F.max_by(F.struct("close", "volume"), rank).alias("kept"))
    return with_calendar(kept.select(*keys, "date", "kept.close", "kept.volume")).select(*BAR_COLUMNS)


def compact_history(spark: SparkSession, target: str) -> Version:
    """Replace the stored history by its compacted rows and set rows without a date aside."""
    before = read_version(spark, target)
    history = read_history(spark, target, before.number)
    return replace_history(compacted(history), history.where("date IS NULL"), target, before)
