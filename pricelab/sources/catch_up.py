"""What to request so that no watched symbol's series lacks trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The latest trading days that a compact request returns.
COMPACT_DAYS = 100


def catch_up_requests(requests: DataFrame, known: DataFrame, index_symbol: str = "QZX") -> DataFrame:
    """``(symbol, n_missing, first_missing, last_missing, output_size)`` for requested symbols with gaps.

    Trading days are those on which ``index_symbol`` has a bar in ``known``
    (``symbol``, ``date``).  A symbol misses those after its first bar on which
    it has none.  The smallest request that brings all of them is asked for;
    symbols without any bar keep their request of ``requests`` and have nulls.
    """
    known = known.where("date IS NOT NULL")
    # One array of days at most as long as the calendar, whatever the number of symbols.
    trading = known.where(F.col("symbol") == index_symbol).agg(F.array_sort(F.collect_set("date")).alias("days"))
    series = known.groupBy("symbol").agg(F.collect_set("date").alias("_known"), F.min("date").alias("_first"))
    rows = requests.join(series, "symbol", "left").withColumn("_days", trading.scalar())
    missed = F.array_except(F.filter("_days", lambda day: day > F.col("_first")), F.col("_known"))
    rows = rows.withColumn("_missed", missed).where("_first IS NULL OR size(_missed) > 0")
    recent = F.get("_days", F.greatest(F.size("_days") - COMPACT_DAYS, F.lit(0)))
    size = F.when(F.col("_first").isNull(), F.col("output_size")).when(F.array_min("_missed") >= recent, "compact").otherwise("full")
    return rows.select(
        "symbol",
        F.when(F.col("_first").isNotNull(), F.size("_missed")).alias("n_missing"),
        F.array_min("_missed").alias("first_missing"),
        F.array_max("_missed").alias("last_missing"),
        size.alias("output_size"),
    )
