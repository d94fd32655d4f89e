"""Per-symbol least squares, scores, metrics and importance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricelab.operators import model as m
from pricelab.operators import prepare as prep
from pricelab.operators.reports import attach_predictions
from pricelab.plans import flows, jobs
from pricelab.schemas import FEATURES
from tests.helpers import approx


def test_least_squares_matches_numpy_on_random_full_rank_data():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 9)) * np.array([1, 1e6, 50, 50, 60, 40, 0.01, 30, 1e4])
    y = 3.0 + x @ np.arange(1, 10) * 1e-3 + rng.normal(size=200) * 0.1
    rank, b0, b = m.least_squares(x, y)
    design = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert rank == 9
    assert np.allclose(np.r_[b0, b], want, rtol=1e-6, atol=1e-9)


def test_least_squares_rank_deficient_and_constant_columns():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 9))
    x[:, 5] = 2 * x[:, 2] - x[:, 4]  # exact linear dependence
    x[:, 8] = 7.0  # constant column
    y = 1.0 + x[:, 0] - 2 * x[:, 2]
    rank, b0, b = m.least_squares(x, y)
    assert rank == 7 and b[8] == 0.0
    assert np.allclose(b0 + x @ b, y, atol=1e-9)


def test_rank_does_not_depend_on_units():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(80, 9))
    for scale in (1e15, 1e-12):
        rank, b0, b = m.least_squares(x * np.r_[np.ones(8), scale], 2 + x.sum(axis=1))
        assert rank == 9 and np.allclose(np.r_[b0, b[:8], b[8] * scale], [2, *np.ones(9)])


def test_merged_factors_stand_for_all_rows():
    rng = np.random.default_rng(7)
    x = 1000 + rng.normal(size=(300, 9))
    rows = np.column_stack([np.ones(300), x, x @ np.arange(9.0) + rng.normal(size=300)])
    parts = [m.factor(rows[a:b]) for a, b in ((0, 3), (3, 150), (150, 151), (151, 300))]
    rank, b0, b = m.solve(m.factor(np.concatenate(parts)), 300)
    want = m.least_squares(x, rows[:, -1])
    assert rank == want[0] == 9 and np.allclose([b0, *b], [want[1], *want[2]], rtol=1e-7)


def test_one_training_row():
    rank, b0, b = m.least_squares(np.ones((1, 9)), np.array([4.0]))
    assert rank == 0 and b0 == 4.0 and not b.any()


def test_metrics_use_sse_over_sst(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0), ("A", 2.0, 3.0), ("A", 3.0, 4.0),
                                ("C", 5.0, 4.0), ("C", 5.0, 6.0), ("N", None, 1.0)],
                               "symbol string, close double, prediction double")
    got = {r["symbol"]: r for r in m.evaluate(df).collect()}
    assert approx(got["A"]["rmse"], 1.0) and approx(got["A"]["r2"], -0.5)
    assert got["A"]["n_test"] == 3
    assert got["C"]["r2"] is None and approx(got["C"]["rmse"], 1.0)
    assert "N" not in got


def test_importance_labels_and_ranks(spark):
    models = spark.createDataFrame(
        [("A", 10, 9, 1.0, [0.5, -0.001, 0.0, 2.0, -2.0, 0.1, 0.3, 5.0, 0.0])],
        "symbol string, n_train int, rank int, intercept double, coefficients array<double>",
    )
    got = {r["feature"]: (r["importance"], r["rank"]) for r in m.feature_importance(models).collect()}
    assert got["rsi"] == (5.0, 1)
    assert got["moving_avg_100"] == (2.0, 2) and got["upper_bb"] == (2.0, 3)  # tie: earlier first
    assert got["moving_avg_20"][1] == 8 and got["days_since_epoch"][1] == 9
    terms = sorted((r["position"], r["term"], r["value"]) for r in m.coefficients(models).collect())
    assert terms[0] == (0, "intercept", 1.0) and terms[8] == (8, "rsi", 5.0)


def test_label_exactly_linear_in_rsi_ranks_rsi_first(spark, data_root):
    filled = jobs.imputed_features(spark, f"{data_root}/sf0.001")
    synthetic = filled.withColumn("close", 5 * F.col("rsi") + 1)
    run = flows.model_run(synthetic)
    importance = m.feature_importance(run.models.where("rank = 9")).where("rank = 1").collect()
    assert importance and all(r["feature"] == "rsi" and approx(r["importance"], 5.0, 1e-5) for r in importance)


def test_per_symbol_fit_matches_mllib(spark, data_root):
    filled = jobs.imputed_features(spark, f"{data_root}/sf0.01")
    run = flows.model_run(filled)
    models = {r["symbol"]: r for r in run.models.collect()}
    symbol = max((s for s in models if models[s]["rank"] == 9), key=lambda s: models[s]["n_train"])
    split = prep.complete_series(prep.time_split(filled.where(F.col("symbol") == symbol)))
    train = split.where("split = 'train' AND close IS NOT NULL").select(
        "close", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )
    lr = m.fit_single(train).stages[-1]
    ours = models[symbol]
    design_scale = np.abs(np.array(ours["coefficients"])) + 1e-9
    assert np.allclose(ours["coefficients"], lr.coefficients.toArray(), rtol=1e-4, atol=1e-6 * design_scale.max())
    preds = {r["date"]: r["prediction"] for r in run.scored.where(F.col("symbol") == symbol).collect()}
    test_rows = split.where("split = 'test'").select(
        "date", "close", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )
    theirs = m.fit_single(train).transform(test_rows).collect()
    assert len(theirs) == len(preds)
    for r in theirs:
        assert approx(preds[r["date"]], r["prediction"], 1e-6)


def test_warm_up_rows_dropped_gives_rank_eight_with_matching_predictions(spark, data_root):
    features = jobs.feature_table(spark, f"{data_root}/sf0.01").where(F.col("stddev_20").isNotNull())
    filled = prep.impute_mean(features)
    run = flows.model_run(filled)
    ranks = {r["rank"] for r in run.models.collect()}
    assert 8 in ranks
    symbol = [r["symbol"] for r in run.models.where("rank = 8").collect()][0]
    split = prep.complete_series(prep.time_split(filled.where(F.col("symbol") == symbol)))
    cols = [F.col(c).cast("double").alias(c) for c in FEATURES]
    model = m.fit_single(split.where("split = 'train' AND close IS NOT NULL").select("close", *cols))
    theirs = {r["date"]: r["prediction"] for r in model.transform(split.where("split = 'test'").select("date", "close", *cols)).collect()}
    ours = {r["date"]: r["prediction"] for r in run.scored.where(F.col("symbol") == symbol).collect()}
    assert set(theirs) == set(ours)
    for k in ours:
        assert approx(ours[k], theirs[k], 1e-5)


def test_single_series_equals_many_series_rows(spark, data_root):
    sf = f"{data_root}/sf0.01"
    single = jobs.model_single_series(spark, sf).collect()
    assert len(single) == 1
    s = single[0]
    model = jobs.fit_linear_models(spark, sf).where(F.col("symbol") == s["symbol"]).collect()[0]
    metrics = jobs.model_metrics(spark, sf).where(F.col("symbol") == s["symbol"]).collect()[0]
    assert (s["n_train"], s["rank"], s["n_test"]) == (model["n_train"], model["rank"], metrics["n_test"])
    assert approx(s["rmse"], metrics["rmse"], 1e-5) and approx(s["r2"], metrics["r2"], 1e-5)
    if model["rank"] == 9:
        assert approx(s["intercept"], model["intercept"], 1e-4)


def test_models_do_not_change_when_symbols_are_added(spark, data_root):
    filled = jobs.imputed_features(spark, f"{data_root}/sf0.001")
    symbols = sorted(r["symbol"] for r in filled.select("symbol").distinct().collect())
    alone = flows.model_run(filled.where(F.col("symbol") == symbols[0])).models.collect()
    together = flows.model_run(filled).models.where(F.col("symbol") == symbols[0]).collect()
    assert alone[0].asDict() == together[0].asDict()


def test_reports_cover_exactly_the_test_dates(spark, data_root):
    sf = f"{data_root}/sf0.001"
    preds = jobs.predictions(spark, sf)
    keys = {(r["symbol"], r["date"]) for r in preds.collect()}
    for job in (jobs.actual_vs_predicted, jobs.residuals, jobs.parity_points, jobs.band_overlay,
                jobs.attach_predictions):
        assert {(r["symbol"], r["date"]) for r in job(spark, sf).collect()} == keys
    # The join with the filled features finds what the scored rows carry along.
    joined = attach_predictions(jobs.imputed_features(spark, sf), preds)
    assert sorted(map(str, joined.collect())) == sorted(map(str, jobs.attach_predictions(spark, sf).collect()))
    parity = jobs.parity_points(spark, sf).collect()
    for r in parity:
        values = [v for v in (r["close"], r["prediction"]) if v is not None]
        assert all(r["line_min"] <= v <= r["line_max"] for v in values)


def plain_fit(rows, label):
    x = np.array([[float(r[c]) for c in FEATURES] for r in rows])
    mean, spread = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    slopes = np.linalg.lstsq(np.column_stack([(x - mean) / spread, np.ones(len(x))]), np.array([label[r["date"]] for r in rows]), rcond=None)[0]
    return lambda r: float(np.append((np.array([float(r[c]) for c in FEATURES]) - mean) / spread, 1) @ slopes)


def following(rows):
    return {a["date"]: b["close"] for a, b in zip(rows, rows[1:]) if b["close"] is not None}


def by_symbol(df):
    out = {}
    for r in df.orderBy("symbol", "date").collect():
        out.setdefault(r["symbol"], []).append(r)
    return out


def check_summary(got, series, label_of):
    """Errors on test dates of plain fits on training dates."""
    assert got
    for r in got:
        rows = series[r["symbol"]]
        label = label_of(rows)
        train = [x for x in rows if x["split"] == "train" and x["date"] in label]
        test = [x for x in rows if x["split"] == "test" and x["date"] in label]
        fit = plain_fit(train, label)
        errors = np.array([label[x["date"]] - fit(x) for x in test])
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        assert approx(r["rmse"], float(np.sqrt((errors**2).mean())), 1e-5)


def test_next_day_models(spark, data_root):
    sf = f"{data_root}/sf0.001"
    series = by_symbol(prep.complete_series(prep.time_split(jobs.imputed_features(spark, sf))))
    check_summary(jobs.next_day_models(spark, sf).collect(), series, following)


def test_leak_free_metrics(spark, data_root):
    sf = f"{data_root}/sf0.001"
    filled = prep.impute_train_only(jobs.feature_table(spark, sf))
    series = by_symbol(prep.complete_series(prep.time_split(filled)))
    check_summary(jobs.leak_free_metrics(spark, sf).collect(), series, lambda rows: {r["date"]: r["close"] for r in rows if r["close"] is not None})


def test_next_close_is_forecast_from_all_bars(spark, data_root):
    bars = jobs.chronological_bars(spark, f"{data_root}/sf0.001")
    series = by_symbol(prep.complete_series(flows.filled_features(bars)))
    want = {s: (rows[-1]["date"], len(following(rows)), plain_fit([r for r in rows if r["date"] in following(rows)], following(rows))(rows[-1])) for s, rows in series.items() if len(following(rows)) >= 100}
    got = {r["symbol"]: r for r in flows.next_close_forecasts(bars).collect()}
    assert want and got.keys() == want.keys()
    for s, (date, n, forecast) in want.items():
        assert (got[s]["date"], got[s]["n_train"]) == (date, n) and approx(got[s]["forecast"], forecast, 1e-6)
    doubled = {r["symbol"]: r["forecast"] for r in flows.next_close_forecasts(bars.withColumn("close", F.col("close") * 2)).collect()}
    assert all(approx(doubled[s], 2 * got[s]["forecast"], 1e-6) for s in got)
