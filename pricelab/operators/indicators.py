"""Technical indicators over each symbol's date-ordered bars.

Frames count rows, not calendar days, and always end at the current row, so
early rows average what they have.  Every window is
``Window.partitionBy(*keys).orderBy("date")``: one exchange on the keys and one
sort serve all indicators, and the second layer (RSI over gains) reuses them.

One symbol's bars are unique per date, so a window partition never exceeds the
number of calendar days in the data however many times a symbol is polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelab.functions import safe_ratio
from pricelab.schemas import FEATURE_TABLE_COLUMNS, KEYS


#: Bars that the indicators of a bar depend on, itself included.
LOOK_BACK = 100


def series_window(keys: tuple[str, ...] = KEYS, order: str = "date") -> WindowSpec:
    """Each series ordered by date; ``keys=()`` treats the frame as one series."""
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, keys: tuple[str, ...] = KEYS) -> WindowSpec:
    """The current row and up to ``n - 1`` rows before it."""
    return series_window(keys).rowsBetween(-(n - 1), Window.currentRow)


def with_moving_average(
    df: DataFrame, n: int = 20, col: str = "close", name: str | None = None,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """``moving_avg_<n>``: mean of the non-null values over the last ``n`` rows."""
    return df.withColumn(name or f"moving_avg_{n}", F.avg(col).over(trailing(n, keys)))


def with_rolling_stddev(
    df: DataFrame, n: int = 20, col: str = "close", name: str | None = None,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """``stddev_<n>``: sample deviation over the last ``n`` rows; null below two values."""
    return df.withColumn(name or f"stddev_{n}", F.stddev_samp(col).over(trailing(n, keys)))


def with_bollinger(
    df: DataFrame, n: int = 20, k: float = 2.0, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """``upper_bb`` and ``lower_bb``: the ``n``-row mean plus and minus ``k`` deviations."""
    ma, sd = f"moving_avg_{n}", f"stddev_{n}"
    if ma not in df.columns:
        df = with_moving_average(df, n, keys=keys)
    if sd not in df.columns:
        df = with_rolling_stddev(df, n, keys=keys)
    return df.withColumn("upper_bb", F.col(ma) + k * F.col(sd)).withColumn(
        "lower_bb", F.col(ma) - k * F.col(sd)
    )


def with_lags(
    df: DataFrame, cols: tuple[str, ...] = ("close", "volume"), offset: int = 1,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """``prev_<col>``: the value ``offset`` rows earlier, null where there is none."""
    w = series_window(keys)
    for c in cols:
        df = df.withColumn(f"prev_{c}", F.lag(c, offset).over(w))
    return df


def with_momentum(df: DataFrame, n: int = 14, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``momentum_<n>``: ``(close - c) / c`` with ``c`` the close ``n`` rows back."""
    base = F.lag("close", n).over(series_window(keys))
    return df.withColumn(f"momentum_{n}", safe_ratio(F.col("close") - base, base))


def with_gain_loss(df: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``price_change`` from the previous close, split into ``gain`` and ``loss``.

    Both parts are 0, never null, where the change is null.
    """
    prev = F.col("prev_close") if "prev_close" in df.columns else F.lag("close", 1).over(
        series_window(keys)
    )
    df = df.withColumn("price_change", F.col("close") - prev)
    change = F.col("price_change")
    return df.withColumn(
        "gain", F.when(change > 0, change).otherwise(F.lit(0.0))
    ).withColumn("loss", F.when(change < 0, -change).otherwise(F.lit(0.0)))


def with_rsi(df: DataFrame, n: int = 14, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Relative strength index from simple ``n``-row means of gains and losses.

    ``rs`` is null when the mean loss is 0, and so is ``rsi``: a window without
    losses gives null, not 100.
    """
    if "gain" not in df.columns:
        df = with_gain_loss(df, keys)
    w = trailing(n, keys)
    df = df.withColumn("avg_gain", F.avg("gain").over(w)).withColumn(
        "avg_loss", F.avg("loss").over(w)
    )
    df = df.withColumn("rs", safe_ratio("avg_gain", "avg_loss"))
    return df.withColumn("rsi", F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("rs")))


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Adds ``year``, ``month`` (1-12) and ``day`` (of month)."""
    return (
        df.withColumn("year", F.year(date))
        .withColumn("month", F.month(date))
        .withColumn("day", F.dayofmonth(date))
    )


def with_epoch_day(df: DataFrame, date: str = "date") -> DataFrame:
    """``days_since_epoch``: calendar days from 1970-01-01, the trend feature."""
    return df.withColumn("days_since_epoch", F.unix_date(date))


def build_features(bars: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The feature table: every indicator for every bar, before gap filling."""
    df = with_moving_average(bars, 20, keys=keys)
    df = with_moving_average(df, 100, keys=keys)
    df = with_rolling_stddev(df, 20, keys=keys)
    df = with_bollinger(df, 20, 2.0, keys=keys)
    df = with_lags(df, ("close", "volume"), 1, keys=keys)
    df = with_momentum(df, 14, keys=keys)
    df = with_gain_loss(df, keys=keys)
    df = with_rsi(df, 14, keys=keys)
    df = with_epoch_day(df)
    return df.select(*keys, *[c for c in FEATURE_TABLE_COLUMNS if c not in keys])
