"""Column expressions used inside the operators; all run JVM-side."""

from pricelab.functions.columns import (
    date_key_to_date,
    normalise_symbol,
    numeric,
    safe_ratio,
)

__all__ = ["date_key_to_date", "normalise_symbol", "numeric", "safe_ratio"]
