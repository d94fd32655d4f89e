"""Days on which an indicator signal starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.operators.indicators import series_window
from pricelab.schemas import KEYS

#: Values that differ by no more than this share of the larger one count as equal.
TOLERANCE = 1e-9
#: Bars that the longer moving average needs to be full.
FULL_AVERAGE = 100


def _above(a: str | float, b: str | float) -> Column:
    """Whether ``a`` is clearly larger than ``b``; null if either is null."""
    a, b = (F.col(x) if isinstance(x, str) else F.lit(x) for x in (a, b))
    return a - b > TOLERANCE * F.greatest(F.abs(a), F.abs(b))


def indicator_signals(features: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``(keys, date, signal, close)``: bars on which a signal holds that did not on the bar before.

    Both bars must have the values compared.  The two trend signals also need
    full averages on both, so they start at the 101st bar at the earliest.
    """
    conditions = {
        "above_band": _above("close", "upper_bb"),
        "below_band": _above("lower_bb", "close"),
        "overbought": _above("rsi", 70.0),
        "oversold": _above(30.0, "rsi"),
        "uptrend": _above("moving_avg_20", "moving_avg_100"),
        "downtrend": _above("moving_avg_100", "moving_avg_20"),
    }
    series = series_window(keys)
    rows = features.select(*keys, "date", "close", F.row_number().over(series).alias("_n"), *[c.alias(s) for s, c in conditions.items()])
    for name in ("uptrend", "downtrend"):
        rows = rows.withColumn(name, F.when(F.col("_n") >= FULL_AVERAGE, F.col(name)))
    starts = [F.when(F.col(s) & ~F.lag(s).over(series), F.lit(s)) for s in conditions]
    rows = rows.select(*keys, "date", "close", F.array_compact(F.array(*starts)).alias("_started"))
    return rows.select(*keys, "date", F.explode("_started").alias("signal"), "close")
