"""Names and fixed schemas shared by every stage."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Every operator groups series by these columns; () means one series.
KEYS: tuple[str, ...] = ("symbol",)

# Member names of a quote response, as the quote service writes them.
META = "Meta Data"
SERIES = "Time Series (Daily)"
META_FIELDS = (
    "1. Information",
    "2. Symbol",
    "3. Last Refreshed",
    "4. Output Size",
    "5. Time Zone",
)
QUOTE_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
QUOTE_NAMES = ("open", "high", "low", "close", "volume")
BAR_FIELDS = ("4. close", "5. volume")
NOTICE_FIELDS = ("Note", "Information", "Error Message")

META_SCHEMA = StructType([StructField(f, StringType(), True) for f in META_FIELDS])


def quote_schema(fields: tuple[str, ...] = QUOTE_FIELDS) -> StructType:
    """One entry of a series with the given fields."""
    return StructType([StructField(f, StringType(), True) for f in fields])


def payload_schema(fields: tuple[str, ...] = QUOTE_FIELDS) -> StructType:
    """The fixed payload schema: nothing is inferred, every leaf is a string."""
    return StructType(
        [
            StructField(META, META_SCHEMA, True),
            StructField(SERIES, MapType(StringType(), quote_schema(fields), True), True),
            *[StructField(f, StringType(), True) for f in NOTICE_FIELDS],
        ]
    )


# Columns of a daily bar, which is also the stored history row.
BAR_COLUMNS = ("symbol", "date", "close", "volume", "year", "month", "day")
BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("date", DateType(), True),
        StructField("close", DoubleType(), True),
        StructField("volume", DoubleType(), True),
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("day", IntegerType(), True),
    ]
)

BAR_DDL = "symbol string, date date, close double, volume double, year int, month int, day int"

# The nine model features, in model order.
FEATURES = (
    "prev_close",
    "prev_volume",
    "moving_avg_20",
    "moving_avg_100",
    "upper_bb",
    "lower_bb",
    "momentum_14",
    "rsi",
    "days_since_epoch",
)

# Column order of the feature table.
FEATURE_TABLE_COLUMNS = (
    *BAR_COLUMNS,
    "moving_avg_20",
    "moving_avg_100",
    "stddev_20",
    "upper_bb",
    "lower_bb",
    "prev_close",
    "prev_volume",
    "momentum_14",
    "price_change",
    "gain",
    "loss",
    "avg_gain",
    "avg_loss",
    "rs",
    "rsi",
    "days_since_epoch",
)
