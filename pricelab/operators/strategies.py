"""Trades that follow indicator signals, and what they would have brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.operators.signals import indicator_signals
from pricelab.schemas import KEYS

#: For each strategy, the signal to buy at and the one to sell at.
STRATEGIES = {"trend": ("uptrend", "downtrend"), "strength": ("oversold", "overbought"), "bands": ("below_band", "above_band")}


def strategy_trades(features: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``(keys, strategy, side, signal_date, date, close)``: purchases and sales, which take turns.

    A trade is made at the first later bar with a close above 0; signals without
    one are ignored, as are those to buy what is held or to sell what is not.
    ``features`` is read twice and best a written table.
    """
    # In descending order the later bars come before, so one pass finds the next price.
    later = Window.partitionBy(*keys).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    price = F.when(F.col("close") > 0, F.struct("date", "close"))
    fills = features.select(*keys, F.col("date").alias("signal_date"), F.last(price, ignorenulls=True).over(later).alias("fill")).where("fill IS NOT NULL")
    orders = F.create_map(*[F.lit(x) for name, pair in STRATEGIES.items() for signal, side in zip(pair, ("buy", "sell"), strict=True) for x in (signal, f"{name} {side}")])
    order = F.split(orders[F.col("signal")], " ")
    signals = indicator_signals(features, keys).select(*keys, F.col("date").alias("signal_date"), order[0].alias("strategy"), order[1].alias("side"))
    rows = signals.join(fills, [*keys, "signal_date"])
    before = F.lag("side", 1, "sell").over(Window.partitionBy(*keys, "strategy").orderBy("signal_date"))
    rows = rows.withColumn("_before", before).where("side <> _before")
    return rows.select(*keys, "strategy", "side", "signal_date", "fill.date", "fill.close")


def strategy_results(trades: DataFrame, bars: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``(keys, strategy, n_buys, growth, hold_growth)`` for each strategy that bought.

    A position left open is valued at the last close above 0.  ``hold_growth`` is
    that close divided by the first one.  Costs are left out.
    """
    ends = bars.where("close > 0").groupBy(*keys).agg(F.min_by("close", "date").alias("_first"), F.max_by("close", "date").alias("_last"))
    sold = F.lead("close").over(Window.partitionBy(*keys, "strategy").orderBy("signal_date"))
    bought = trades.withColumn("_sold", sold).where("side = 'buy'").join(ends, [*keys])
    growth = F.product(F.coalesce("_sold", "_last") / F.col("close"))
    return bought.groupBy(*keys, "strategy").agg(F.count("*").cast("int").alias("n_buys"), growth.alias("growth"), F.first(F.col("_last") / F.col("_first")).alias("hold_growth"))
