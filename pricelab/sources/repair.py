"""The stored history brought in line with all ingested bars.

Incremental loads only append what is newer than a symbol's mark, so gaps and
outdated values stay.  A repair fills and replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.operators.indicators import with_calendar
from pricelab.schemas import BAR_COLUMNS, KEYS
from pricelab.sources.compaction import compacted
from pricelab.sources.history import read_history, replace_history
from pricelab.sources.versions import read_version


def repaired(history: DataFrame, bars: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """One row for each symbol and day that the history or the bars have, with ``change``.

    A bar's close and volume win, each on its own, unless they are null.
    ``change`` is 'added' without a stored row, 'corrected' when a value differs
    from the stored one (null differs from a value), else 'kept'.
    """
    on = [*keys, "date"]
    stored = compacted(history, keys).select(*on, F.struct("close", "volume").alias("_stored"))
    fresh = bars.select(*on, F.struct("close", "volume").alias("_fresh"))
    both = stored.join(fresh, on, "full_outer")
    values = [F.coalesce(F.col("_fresh")[c], F.col("_stored")[c]).alias(c) for c in ("close", "volume")]
    same = F.col("close").eqNullSafe(F.col("_stored")["close"]) & F.col("volume").eqNullSafe(F.col("_stored")["volume"])
    change = F.when(F.col("_stored").isNull(), "added").when(same, "kept").otherwise("corrected")
    return with_calendar(both.select(*on, *values, "_stored").withColumn("change", change)).select(*BAR_COLUMNS, "change")


def repair_history(bars: DataFrame, target: str) -> DataFrame:
    """Replace the stored history by its repaired rows, set rows without a date aside, and return what changed."""
    spark = bars.sparkSession
    before = read_version(spark, target)
    history = read_history(spark, target, before.number)
    # Readers of the history skip the column that says what changed.
    after = replace_history(repaired(history, bars), history.where("date IS NULL"), target, before)
    return read_history(spark, target, after.number, "change string")
