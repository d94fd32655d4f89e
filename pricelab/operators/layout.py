"""Ordering and physical layout of bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.schemas import KEYS


def chronological(df: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """One total order: by the keys (byte order of the text), then ascending date.

    A range-partitioned global sort; use it on final outputs only.
    """
    return df.orderBy(*keys, "date")


def layout(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Spread rows evenly over partitions, newest date first within each value of ``by``.

    Rows with equal ``by`` come together unless they are too many for one
    partition; adaptive execution joins small partitions and splits large ones.
    Without ``by`` rows are dealt round robin.
    """
    spread = df.hint("rebalance", *map(F.col, by))
    return spread.sortWithinPartitions(*by, F.desc("date"))
