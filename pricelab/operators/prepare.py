"""Model preparation: means, gap filling, date spans, the time split, assembly.

Per-symbol statistics that feed back into rows (means, cutoffs) are window
aggregates over ``Window.partitionBy(*keys)``.  The feature table is already
hash-partitioned and sorted by the keys from the indicator windows, so these
add no exchange and no join, and no value travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.schemas import FEATURES, KEYS

TRAIN = "train"
TEST = "test"


def _whole(keys: tuple[str, ...]):
    return Window.partitionBy(*keys)


def feature_means(
    features: DataFrame, cols: tuple[str, ...] = FEATURES, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """One row per series: ``mean_<col>`` of the non-null values of each feature."""
    return features.groupBy(*keys).agg(
        *[F.avg(c).cast("double").alias(f"mean_{c}") for c in cols]
    )


def impute_mean(
    features: DataFrame,
    cols: tuple[str, ...] = FEATURES,
    fit_on: Column | None = None,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """Replace nulls in ``cols`` with the series mean of that column.

    ``fit_on`` restricts which rows the means are taken from (for example the
    training dates only); the means are applied to every row.  A column with
    no non-null value to average stays null.  Column types are kept.
    """
    w = _whole(keys)
    out = features
    for c in cols:
        source = F.col(c) if fit_on is None else F.when(fit_on, F.col(c))
        filled = F.coalesce(F.col(c), F.avg(source).over(w))
        out = out.withColumn(c, filled.cast(features.schema[c].dataType))
    return out


def with_date_span(df: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Adds the series' ``min_date``, ``max_date`` and ``span_days`` to each row."""
    w = _whole(keys)
    return (
        df.withColumn("min_date", F.min("date").over(w))
        .withColumn("max_date", F.max("date").over(w))
        .withColumn("span_days", F.datediff("max_date", "min_date"))
    )


def date_span(bars: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """One row per series: first and last date, span in days, bar and null-close counts."""
    out = bars.groupBy(*keys).agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count(F.lit(1)).cast("int").alias("n_bars"),
        F.count_if(F.col("close").isNull()).cast("int").alias("n_null_close"),
    )
    return out.select(
        *keys,
        "min_date",
        "max_date",
        F.datediff("max_date", "min_date").alias("span_days"),
        "n_bars",
        "n_null_close",
    )


def cutoff_expr(train_fraction: float = 0.8) -> Column:
    """``min_date + floor(span_days * fraction)`` days; may fall on a day with no bar."""
    days = F.floor(F.col("span_days") * F.lit(train_fraction)).cast("int")
    return F.date_add(F.col("min_date"), days)


def time_split(
    df: DataFrame, train_fraction: float = 0.8, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """Adds ``cutoff_date`` and ``split``: 'train' on or before the cutoff, else 'test'.

    The split is by calendar span, not row count, and the cutoff day trains.
    """
    spanned = with_date_span(df, keys).withColumn("cutoff_date", cutoff_expr(train_fraction))
    split = F.when(F.col("date") <= F.col("cutoff_date"), F.lit(TRAIN)).otherwise(F.lit(TEST))
    return spanned.withColumn("split", split).drop("min_date", "max_date", "span_days")


def split_cutoffs(
    bars: DataFrame, train_fraction: float = 0.8, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """One row per series: span, cutoff date and the train and test row counts.

    The span comes from a window over the series and the counts from a grouping
    on the same keys, so both share one exchange.
    """
    spanned = with_date_span(bars.select(*keys, "date"), keys)
    spanned = spanned.withColumn("cutoff_date", cutoff_expr(train_fraction))
    return spanned.groupBy(*keys).agg(
        F.min("min_date").alias("min_date"),
        F.min("max_date").alias("max_date"),
        F.min("span_days").alias("span_days"),
        F.min("cutoff_date").alias("cutoff_date"),
        F.count_if(F.col("date") <= F.col("cutoff_date")).cast("int").alias("n_train"),
        F.count_if(F.col("date") > F.col("cutoff_date")).cast("int").alias("n_test"),
    )


def impute_train_only(
    features: DataFrame,
    cols: tuple[str, ...] = FEATURES,
    train_fraction: float = 0.8,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """Fill nulls with means over the training dates only, so test values never leak."""
    split = time_split(features, train_fraction, keys)
    filled = impute_mean(split, cols, fit_on=F.col("split") == TRAIN, keys=keys)
    return filled.drop("cutoff_date", "split")


def complete_series(
    df: DataFrame, cols: tuple[str, ...] = FEATURES, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """Rows of the series whose ``cols`` are non-null on every row."""
    all_set = F.lit(True)
    for c in cols:
        all_set = all_set & F.col(c).isNotNull()
    ok = F.min(all_set.cast("int")).over(_whole(keys))
    return df.withColumn("_complete", ok).where(F.col("_complete") == 1).drop("_complete")


def assemble(
    df: DataFrame,
    cols: tuple[str, ...] = FEATURES,
    label: str = "close",
    keys: tuple[str, ...] = KEYS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(keys, date, features, <label>, split, *keep)``; ``features`` is an ordered double array.

    Series with a null feature anywhere are left out whole, as no model can be
    fitted on them.  ``df`` must already carry ``split`` (see ``time_split``).
    """
    complete = complete_series(df, cols, keys)
    feats = F.array(*[F.col(c).cast("double") for c in cols])
    extra = [c for c in keep if c not in (label, "date", "split", *keys)]
    return complete.select(*keys, "date", feats.alias("features"), label, "split", *extra)


def earliest(
    df: DataFrame, n: int = 5, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """The first ``n`` rows of each series by date, numbered ``rn`` from 1."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    return df.withColumn("rn", rn).where(F.col("rn") <= n)


def latest(df: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The row with the latest date of each series, as a grouped ``max_by``."""
    rest = [c for c in df.columns if c not in keys]
    top = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), "date").alias("_row"))
    return top.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def newest(df: DataFrame, n: int, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The last ``n`` rows of each series by date.

    The limit acts inside the window step, before and after the exchange, so only
    these rows are shuffled and kept.
    """
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("date")))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")
