"""How well next closes could have been forecast, refitting every month on the past only."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from pricelab.operators.indicators import build_features, series_window
from pricelab.operators.model import factor, predict, series_factors, solve
from pricelab.schemas import FEATURES, KEYS
from pricelab.storage import new_run_dir, write_table

#: Bars that a month's fit needs at least.
LEAST_BARS = 100


def monthly_forecasts(bars: DataFrame, least_bars: int = LEAST_BARS, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``(keys, date, month, close, next_close, forecast)`` for every bar that can be forecast.

    A month's bars are forecast by a least-squares fit on the symbol's bars
    whose following close was known before the month began.  Bars without a
    close, a following close or one of the features take no part, nor do months
    with fewer than ``least_bars`` bars to learn from.

    Bars are reduced to one factor a symbol and month in which their following
    close became known.  Each month's factor is merged into the one of all months
    before, which gives the next month's model without another look at the bars.
    """
    ahead = series_window(keys)
    rows = build_features(bars, keys).withColumn("next_close", F.lead("close").over(ahead)).withColumn("next_date", F.lead("date").over(ahead))
    usable = rows.dropna(subset=["close", "next_close", *FEATURES]).select(
        *keys,
        "date",
        F.trunc("date", "month").alias("month"),
        F.trunc("next_date", "month").alias("known"),
        F.col("close").cast("double").alias("close"),
        F.col("next_close").cast("double").alias("next_close"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )
    # The fit and the forecasts both read them.
    usable = write_table(usable, f"{new_run_dir(bars.sparkSession, 'usable-bars')}/bars")
    factors = series_factors(usable, F.col("features"), "next_close", F.col("known"), keys=keys)
    merge, solve_factor, width = factor, solve, len(FEATURES) + 2

    def fits(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("step")
        r, n, out = np.zeros((0, width)), 0, []
        months = series["step"].tolist()
        # The last month's bars are never learned from: no bar is dated after it.
        for known, until, more, count in zip(months, months[1:], series["factor"], series["n"]):
            r, n = merge(np.concatenate([r, more.reshape(-1, width)])), n + count
            if n >= least_bars:
                _, intercept, slopes = solve_factor(r, n)
                out.append((*[series[k].iloc[0] for k in keys], known, until, intercept, slopes))
        return pd.DataFrame(out, columns=[*keys, "known", "until", "intercept", "coefficients"])

    schema = StructType([usable.schema[k] for k in keys]).add("known", "date").add("until", "date").add("intercept", "double").add("coefficients", ArrayType(DoubleType()))
    models = factors.groupBy(*(keys or [F.lit(0)])).applyInPandas(fits, schema)
    # A model holds until more closes are known.
    months = F.explode(F.sequence(F.add_months("known", 1), F.col("until"), F.expr("INTERVAL 1 MONTH")))
    models = models.select(*keys, months.alias("month"), "intercept", "coefficients")
    return predict(usable, models, (*keys, "month")).select(*keys, "date", "month", "close", "next_close", F.col("prediction").alias("forecast"))


def forecast_errors(forecasts: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Per symbol the error of its forecasts, and of guessing that the close stays."""

    def error(guess: str):
        return F.sqrt(F.avg(F.pow(F.col("next_close") - F.col(guess), 2)))

    return forecasts.groupBy(*keys).agg(
        F.count_distinct("month").cast("int").alias("n_months"),
        F.count("*").cast("int").alias("n_forecasts"),
        error("forecast").alias("rmse"),
        error("close").alias("naive_rmse"),
    )
