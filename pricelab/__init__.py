"""Daily price series analytics on Spark.

Quote responses land as JSON text; this package turns them into typed daily
bars per symbol, adds technical indicators, fills gaps, splits each series in
time, fits one linear model per symbol, produces chart-ready report tables and
appends new bars to a stored history.  Every operator is a function from
DataFrame to DataFrame keyed by ``symbol``; nothing runs on import.
"""

from pricelab.schemas import FEATURES, KEYS

__all__ = ["FEATURES", "KEYS"]
