"""One job per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as Parquet:
``quote_payloads.parquet`` (landed quote responses), ``price_history.parquet``
(the stored history), ``tickers.parquet`` (the watch list) and
``run_responses.parquet`` (answers by fetch run).  Jobs that must
write tables write them under a fresh folder in the cluster's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import indicators as ind
from pricelab.operators import prepare as prep
from pricelab.operators.backtest import forecast_errors, monthly_forecasts
from pricelab.operators.layout import chronological
from pricelab.operators.model import (
    coefficients,
    evaluate,
    feature_importance as rank_features,
)
from pricelab.operators.reports import (
    actual_vs_predicted as actual_vs_predicted_table,
    BAND_COLUMNS,
    band_overlay as band_overlay_table,
    parity_points as parity_points_table,
    residuals as residuals_table,
)
from pricelab.operators.signals import indicator_signals as signal_starts
from pricelab.operators.strategies import strategy_results, strategy_trades
from pricelab.plans import flows
from pricelab.plans.single import single_series_model
from pricelab.schemas import BAR_COLUMNS, FEATURE_TABLE_COLUMNS, FEATURES
from pricelab.sources import bar_versions as versions
from pricelab.sources import catch_up
from pricelab.sources import coverage
from pricelab.sources.compaction import compacted
from pricelab.sources import fetch as fetching
from pricelab.sources import history as hist
from pricelab.sources import payloads as pl
from pricelab.sources.repair import repaired
from pricelab.storage import new_run_dir, write_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.read_payloads(spark, f"{data_dir.rstrip('/')}/quote_payloads.parquet")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.parse_payloads(_payloads(spark, data_dir))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.payload_bars(_payloads(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.build_features(_bars(spark, data_dir))


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.impute_mean(_features(spark, data_dir), FEATURES)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.model_run(_filled(spark, data_dir)).scored


# History -----------------------------------------------------------------


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored date per symbol of the stored history."""
    return hist.high_water_marks(_history(spark, data_dir))


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested bars newer than their symbol's stored mark."""
    marks = hist.high_water_marks(_history(spark, data_dir))
    return hist.new_rows(_bars(spark, data_dir), marks).select(*BAR_COLUMNS)


def history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days stored more than once, with their close range."""
    return hist.history_duplicates(_history(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested bars at or before the mark that the history lacks."""
    return hist.history_gaps(_bars(spark, data_dir), _history(spark, data_dir))


# Indicators --------------------------------------------------------------


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with year, month and day of month."""
    return _bars(spark, data_dir).select("symbol", "date", "close", "year", "month", "day")


def epoch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with days since 1970-01-01."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return ind.with_epoch_day(bars)


def moving_avg_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar mean close."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return ind.with_moving_average(bars, 20)


def moving_avg_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bar mean close."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return ind.with_moving_average(bars, 100)


def rolling_stddev_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar sample deviation of the close."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return ind.with_rolling_stddev(bars, 20)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close, 20-bar mean and the bands two deviations around it."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return ind.with_bollinger(bars, 20, 2.0)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous bar's close and volume."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close", "volume")
    return ind.with_lags(bars, ("close", "volume"), 1)


def momentum_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of change against the close 14 bars earlier."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return ind.with_momentum(bars, 14)


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the previous close, split into gain and loss."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return ind.with_gain_loss(bars)


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar relative strength index from simple means."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return ind.with_rsi(bars, 14).select(
        "symbol", "date", "close", "avg_gain", "avg_loss", "rs", "rsi"
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All indicators per bar, before gap filling; written for later stages."""
    out = new_run_dir(spark, "feature_table")
    return write_table(_features(spark, data_dir), f"{out}/features")


# Ingestion ---------------------------------------------------------------


def fetch_request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols a fetch run requests, with the output size to ask for."""
    return fetching.fetch_request_list(read_table(spark, data_dir, "tickers"))


def payload_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata, entry count and notice of every landed response."""
    return pl.payload_envelopes(_parsed(spark, data_dir))


def exploded_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per series member of accepted responses."""
    return pl.exploded_entries(_parsed(spark, data_dir))


def payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily bars; rejects and bars are written as tables."""
    out = new_run_dir(spark, "payload_bars")
    return flows.ingest(_payloads(spark, data_dir), out)["bars"]


def payload_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with open, high, low, close and volume."""
    return pl.payload_ohlcv(_payloads(spark, data_dir))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused responses and entries with a reason; written as a side table."""
    out = new_run_dir(spark, "payload_rejects")
    return flows.ingest(_payloads(spark, data_dir), out)["rejects"]


def revised_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days whose entries disagree on the close."""
    entries = pl.explode_entries(_parsed(spark, data_dir)).drop("open", "high", "low", "volume", "landed_at")
    return pl.revised_closes(write_table(entries, f"{new_run_dir(spark, 'revised_closes')}/entries"))


def latest_payload_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest accepted response per symbol."""
    return pl.latest_payload_per_symbol(_parsed(spark, data_dir))


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of the latest fetch run to request again."""
    return coverage.fetch_retry_list(read_table(spark, data_dir, "run_responses"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each watch-list symbol gets, from request to stored history."""
    tables = flows.ingest(_payloads(spark, data_dir), new_run_dir(spark, "symbol_coverage"))
    models = flows.model_run(flows.filled_features(tables["bars"])).models
    return coverage.symbol_coverage(
        read_table(spark, data_dir, "tickers"), tables["entries"], tables["bars"], models, _history(spark, data_dir)
    )


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily bar with the periods in which its values were the known ones."""
    return versions.bar_versions(pl.explode_entries(_parsed(spark, data_dir)))


def catch_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to request so that no watched symbol lacks trading days."""
    known = repaired(_history(spark, data_dir), _bars(spark, data_dir)).select("symbol", "date")
    known = write_table(known, f"{new_run_dir(spark, 'catch_up')}/known")
    return catch_up.catch_up_requests(fetch_request_list(spark, data_dir), known)


# Preparation -------------------------------------------------------------


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-series mean of each model feature."""
    return prep.feature_means(_features(spark, data_dir), FEATURES)


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table with nulls filled by whole-series means."""
    return _filled(spark, data_dir)


def imputed_features_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table with nulls filled by training-date means."""
    return prep.impute_train_only(_features(spark, data_dir), FEATURES).select(
        *FEATURE_TABLE_COLUMNS
    )


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date, span and counts per symbol."""
    return prep.date_span(_bars(spark, data_dir))


def split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 80% cutoff and row counts per symbol."""
    return prep.split_cutoffs(_bars(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar labelled train or test."""
    bars = _bars(spark, data_dir).select("symbol", "date", "close")
    return prep.time_split(bars)


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine filled features as an ordered array next to the close."""
    split = prep.time_split(_filled(spark, data_dir))
    return prep.assemble(split, FEATURES, "close")


def chronological_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bars ordered by symbol, then date."""
    return chronological(_bars(spark, data_dir))


def earliest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five earliest filled rows per symbol."""
    first = prep.earliest(_filled(spark, data_dir), 5)
    return first.select(
        "symbol",
        "date",
        F.col("rn").cast("int").alias("rn"),
        "close",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
    )


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent bar with its current indicators."""
    cols = ("date", "close", "moving_avg_20", "moving_avg_100", "upper_bb", "lower_bb",
            "momentum_14", "rsi")
    recent = prep.newest(_bars(spark, data_dir), ind.LOOK_BACK)
    return prep.latest(ind.build_features(recent).select("symbol", *cols))


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars on which a band, strength or trend signal starts."""
    return signal_starts(_features(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trading on the signals would have brought, against holding; the trades are written."""
    out = new_run_dir(spark, "strategies")
    features = write_table(_features(spark, data_dir), f"{out}/features")
    return strategy_results(write_table(strategy_trades(features), f"{out}/trades"), features)


# Models ------------------------------------------------------------------


def fit_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares model per symbol; the model table is written."""
    out = new_run_dir(spark, "models")
    return write_table(flows.model_run(_filled(spark, data_dir)).models, f"{out}/models")


def model_single_series(spark: SparkSession, data_dir: str, symbol: str = "QZX") -> DataFrame:
    """The one-series run with MLlib for one symbol, QZX by default."""
    return single_series_model(_bars(spark, data_dir), symbol)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-date predictions of every modelled symbol."""
    return _scored(spark, data_dir).select("symbol", "date", "close", "prediction")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and R squared per symbol; the metrics table is written."""
    out = new_run_dir(spark, "metrics")
    return write_table(evaluate(_scored(spark, data_dir)), f"{out}/model_metrics")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and nine coefficients per symbol, as rows."""
    return coefficients(flows.model_run(_filled(spark, data_dir)).models)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by absolute coefficient per symbol."""
    return rank_features(flows.model_run(_filled(spark, data_dir)).models)


def next_day_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models of the next bar's close, with test metrics."""
    return flows.next_day_summary(_filled(spark, data_dir))


def leak_free_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics when gaps are filled with training-date means only."""
    return flows.leak_free_summary(_bars(spark, data_dir))


def next_close_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The close expected after every symbol's latest bar, from stored and ingested bars."""
    known = repaired(_history(spark, data_dir), _bars(spark, data_dir)).drop("change")
    return flows.next_close_forecasts(known)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of next-close forecasts refitted every month on the past; the forecasts are written."""
    forecasts = monthly_forecasts(compacted(_history(spark, data_dir)))
    return forecast_errors(write_table(forecasts, f"{new_run_dir(spark, 'backtest')}/forecasts"))


# Whole flows -------------------------------------------------------------


def payload_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses to the filled feature table, every stage written."""
    out = new_run_dir(spark, "payload_to_features")
    return flows.payload_to_features(_payloads(spark, data_dir), out)["filled_features"]


def features_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled features to models, scores and reports; returns the metrics."""
    out = new_run_dir(spark, "features_to_reports")
    return flows.features_to_reports(_filled(spark, data_dir), out)["model_metrics"]


# Reports -----------------------------------------------------------------


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-date predictions joined to their filled feature rows."""
    # The scored rows keep their filled features, so no join is needed to find them again.
    return _scored(spark, data_dir).select("symbol", "date", "close", "prediction", *BAND_COLUMNS)


def _report(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    out = new_run_dir(spark, name)
    return write_table(build(_scored(spark, data_dir)), f"{out}/{name}")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table of actual and predicted closes; written."""
    return _report(spark, data_dir, "actual_vs_predicted", actual_vs_predicted_table)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table of prediction errors; written."""
    return _report(spark, data_dir, "residuals", residuals_table)


def parity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table of actual against predicted with the diagonal; written."""
    return _report(spark, data_dir, "parity_points", parity_points_table)


def band_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table of close, moving averages and bands; written."""
    return _report(spark, data_dir, "band_overlay", band_overlay_table)
