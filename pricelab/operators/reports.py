"""The four chart tables, as DataFrames instead of drawings.

Each covers the test dates of modelled symbols and uses the filled indicator
values, which is what the charts show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.schemas import KEYS

BAND_COLUMNS = ("moving_avg_20", "moving_avg_100", "upper_bb", "lower_bb")


def attach_predictions(
    features: DataFrame, predictions: DataFrame, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """Inner equi-join of predictions to filled feature rows on keys and date.

    Only dates with a prediction survive.  ``close`` comes from the predictions.
    """
    feats = features.select(*keys, "date", *BAND_COLUMNS)
    preds = predictions.select(*keys, "date", "close", "prediction")
    joined = preds.join(feats, [*keys, "date"], "inner")
    return joined.select(*keys, "date", "close", "prediction", *BAND_COLUMNS)


def actual_vs_predicted(joined: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Actual and predicted close by date."""
    return joined.select(*keys, "date", "close", "prediction")


def residuals(joined: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``error = close - prediction``; positive means the model was too low."""
    return joined.select(*keys, "date", (F.col("close") - F.col("prediction")).alias("error"))


def parity_points(joined: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Actual against predicted pairs and the end points of the diagonal.

    ``line_min`` and ``line_max`` are one joint range per series over all
    non-null closes and predictions.
    """
    w = Window.partitionBy(*keys)
    low = F.min(F.least("close", "prediction")).over(w)
    high = F.max(F.greatest("close", "prediction")).over(w)
    return joined.select(
        *keys, "date", "close", "prediction", low.alias("line_min"), high.alias("line_max")
    )


def band_overlay(joined: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Close with both moving averages and both Bollinger bands by date."""
    return joined.select(*keys, "date", "close", *BAND_COLUMNS)
