"""The analysis flows, composed from the operators.

1. **Ingest**: landed responses to rejects and daily bars.
2. **Features**: bars to the indicator table, then gap filling.
3. **Models**: time split, one linear model per symbol, test scores, metrics,
   coefficients, importance and the four report tables.
4. **History**: append the new bars to the stored history.

Each stage writes its tables under ``out_dir`` and the next stage reads them
back: the bodies are parsed once, the fits run once, and a lost executor only
recomputes from the last written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.operators.backtest import LEAST_BARS
from pricelab.operators.indicators import build_features
from pricelab.operators.model import (
    coefficients,
    evaluate,
    feature_importance,
    fit_linear,
    predict,
)
from pricelab.operators.prepare import (
    TEST,
    TRAIN,
    assemble,
    complete_series,
    impute_mean,
    impute_train_only,
    latest,
    time_split,
)
from pricelab.operators.reports import (
    BAND_COLUMNS,
    actual_vs_predicted,
    band_overlay,
    parity_points,
    residuals,
)
from pricelab.schemas import BAR_COLUMNS, FEATURES, KEYS
from pricelab.sources.compaction import compact_history
from pricelab.sources.history import high_water_marks, load_incremental, read_history, version_changes
from pricelab.sources.payloads import (
    bars_from_entries,
    entries_from_flat,
    flatten_payloads,
    parse_payloads,
    rejects_from_flat,
)
from pricelab.sources.repair import repair_history
from pricelab.sources.versions import read_version
from pricelab.storage import new_run_dir, path_exists, write_table


def filled_features(bars: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Indicators with the nine model features filled by whole-series means."""
    return impute_mean(build_features(bars, keys), FEATURES, keys=keys)


@dataclass
class ModelRun:
    """Lazy tables of one modelling pass; ``scored`` carries the band columns."""

    assembled: DataFrame
    models: DataFrame
    scored: DataFrame

    def predictions(self, label: str = "close", keys: tuple[str, ...] = KEYS) -> DataFrame:
        return self.scored.select(*keys, "date", label, "prediction")

    def metrics(self, label: str = "close", keys: tuple[str, ...] = KEYS) -> DataFrame:
        return evaluate(self.scored, label, keys)


def model_run(
    filled: DataFrame,
    label: str = "close",
    keys: tuple[str, ...] = KEYS,
    train_fraction: float = 0.8,
    materialize: bool = True,
) -> ModelRun:
    """Split, assemble, fit on training dates and score the test dates.

    ``filled`` must hold ``label``; rows with a null label are left out of the
    fit (and of the metrics) but still scored.  The assembled rows feed both
    the fit and the scoring, so by default they are written once to the
    shared folder and both read that table instead of recomputing it.
    """
    split = time_split(filled, train_fraction, keys)
    assembled = assemble(split, FEATURES, label, keys, keep=("close", *BAND_COLUMNS))
    if materialize:
        spark = filled.sparkSession
        assembled = write_table(assembled, f"{new_run_dir(spark, 'model-input')}/assembled")
    models = fit_linear(assembled.where(F.col("split") == TRAIN), len(FEATURES), label, keys)
    scored = predict(assembled.where(F.col("split") == TEST), models, keys)
    return ModelRun(assembled, models, scored)


def with_next_close(filled: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Adds ``next_close``: the close of the series' following bar."""
    from pricelab.operators.indicators import series_window

    return filled.withColumn("next_close", F.lead("close", 1).over(series_window(keys)))


def summary_of(models: DataFrame, metrics: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``(keys, n_train, rank, n_test, rmse, r2)`` for modelled series with a scored row."""
    return models.select(*keys, "n_train", "rank").join(metrics, list(keys), "inner")


def scored_summary(run: ModelRun, label: str, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``summary_of`` a modelling pass whose models are written first, so that they are fitted once."""
    models = write_table(run.models, f"{new_run_dir(run.models.sparkSession, 'models')}/models")
    scored = predict(run.assembled.where(F.col("split") == TEST), models, keys)
    return summary_of(models, evaluate(scored, label, keys), keys)


def next_day_summary(filled: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Models whose label is the next bar's close, with their test metrics."""
    return scored_summary(model_run(with_next_close(filled, keys), "next_close", keys), "next_close", keys)


def next_close_forecasts(bars: DataFrame, least_bars: int = LEAST_BARS, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``(keys, date, close, n_train, forecast)``: the close expected after each series' latest bar.

    A model learns the next bar's close from all bars that have one.  Series with
    fewer than ``least_bars`` of these, or without any value of a feature, are left out.
    """
    rows = complete_series(with_next_close(filled_features(bars, keys), keys), FEATURES, keys)
    features = F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features")
    rows = write_table(rows.select(*keys, "date", "close", "next_close", features), f"{new_run_dir(bars.sparkSession, 'forecast')}/rows")
    models = fit_linear(rows, len(FEATURES), "next_close", keys).where(F.col("n_train") >= least_bars)
    forecasts = predict(latest(rows, keys), models, keys)
    return forecasts.join(models.select(*keys, "n_train"), list(keys)).select(*keys, "date", "close", "n_train", F.col("prediction").alias("forecast"))


def leak_free_summary(bars: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Models on features filled with training-date means only, with test metrics."""
    filled = impute_train_only(build_features(bars, keys), FEATURES, keys=keys)
    return scored_summary(model_run(filled, "close", keys), "close", keys)


def ingest(payloads: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the rejects and the bars of landed responses; returns both tables.

    The bodies are parsed once into a flat entry table; rejects and bars are
    both read from it.
    """
    flat = write_table(flatten_payloads(parse_payloads(payloads)), f"{out_dir}/entries")
    rejects = write_table(rejects_from_flat(flat), f"{out_dir}/rejects")
    bars = write_table(bars_from_entries(entries_from_flat(flat)), f"{out_dir}/bars")
    return {"entries": flat, "rejects": rejects, "bars": bars}


def payload_to_features(payloads: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """First flow: landed responses to the filled feature table, rejects set aside."""
    tables = ingest(payloads, out_dir)
    features = write_table(build_features(tables["bars"]), f"{out_dir}/features")
    filled = write_table(impute_mean(features, FEATURES), f"{out_dir}/filled_features")
    tables.update(features=features, filled_features=filled)
    return tables


def features_to_reports(filled: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Second flow: filled features to models, scores, metrics and report tables."""
    run = model_run(filled)
    models = write_table(run.models, f"{out_dir}/models")
    scored = write_table(predict(run.assembled.where(F.col("split") == TEST), models), f"{out_dir}/scored")
    tables = {
        "models": models,
        "predictions": write_table(
            scored.select(*KEYS, "date", "close", "prediction"), f"{out_dir}/predictions"
        ),
        "model_metrics": write_table(evaluate(scored), f"{out_dir}/model_metrics"),
        "model_coefficients": write_table(coefficients(models), f"{out_dir}/model_coefficients"),
        "feature_importance": write_table(feature_importance(models), f"{out_dir}/feature_importance"),
        "actual_vs_predicted": write_table(actual_vs_predicted(scored), f"{out_dir}/actual_vs_predicted"),
        "residuals": write_table(residuals(scored), f"{out_dir}/residuals"),
        "parity_points": write_table(parity_points(scored), f"{out_dir}/parity_points"),
        "band_overlay": write_table(band_overlay(scored), f"{out_dir}/band_overlay"),
    }
    return tables


def daily_run(
    payloads: DataFrame,
    history_target: str,
    out_dir: str,
    n_batches: int = 1,
) -> dict[str, DataFrame]:
    """The scheduled run: ingest, features, models, reports, then the history append.

    The marks of the history are read before the modelling starts, so an
    unreadable history stops the run before any append.  Returns every table plus ``summary``:
    ``(symbol, n_bars, n_appended, has_model, rmse, r2)`` per symbol of the bars.
    """
    spark = payloads.sparkSession
    if path_exists(spark, history_target):  # a first run creates it
        write_table(high_water_marks(read_history(spark, history_target)), f"{out_dir}/marks_before")
    tables = payload_to_features(payloads, out_dir)
    tables.update(features_to_reports(tables["filled_features"], out_dir))
    appended = load_incremental(tables["bars"].select(*BAR_COLUMNS), history_target, n_batches)
    tables["appended"] = appended
    bars = tables["bars"].groupBy(*KEYS).agg(F.count(F.lit(1)).cast("int").alias("n_bars"))
    added = appended.groupBy(*KEYS).agg(F.count(F.lit(1)).cast("int").alias("n_appended"))
    modelled = tables["models"].select(*KEYS, F.lit(True).alias("has_model"))
    summary = (
        bars.join(added, list(KEYS), "left")
        .join(modelled, list(KEYS), "left")
        .join(tables["model_metrics"].select(*KEYS, "rmse", "r2"), list(KEYS), "left")
        .select(
            *KEYS,
            "n_bars",
            F.coalesce("n_appended", F.lit(0)).alias("n_appended"),
            F.coalesce("has_model", F.lit(False)).alias("has_model"),
            "rmse",
            "r2",
        )
    )
    tables["summary"] = write_table(summary, f"{out_dir}/summary")
    return tables


def maintain_history(bars: DataFrame, target: str) -> DataFrame:
    """Load new bars, compact and repair the stored history, and tell what each step changed.

    Every step publishes a version of its own; earlier ones stay readable.  One
    row per ``version`` and symbol whose stored rows changed, see ``version_changes``.
    """
    spark = bars.sparkSession
    start = read_version(spark, target).number
    load_incremental(bars, target)
    compact_history(spark, target)
    repair_history(bars, target)
    steps = [F.lit(n).alias("version") for n in range(start + 1, start + 4)]
    changes = [version_changes(spark, target, start + k).select(number, "*") for k, number in enumerate(steps, 1)]
    return changes[0].unionByName(changes[1]).unionByName(changes[2])
