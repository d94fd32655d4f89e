"""Gap filling, spans, the chronological split and assembly."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelab.operators import prepare as prep
from pricelab.operators.indicators import build_features
from pricelab.plans.flows import filled_features
from pricelab.schemas import FEATURES
from tests.helpers import approx, bars_frame, d
from tests.test_indicators import SMALL, small_features


def test_whole_series_means_fill_the_gaps(spark):
    df = small_features(spark).withColumnRenamed("momentum_2", "momentum")
    filled = prep.impute_mean(df, ("prev_close", "rsi")).orderBy("date").collect()
    assert approx(filled[0]["prev_close"], 11.6)
    assert approx(filled[0]["rsi"], 70.833333) and approx(filled[1]["rsi"], 70.833333)
    assert filled[0]["sd"] is None  # not a model feature, never filled


def test_all_null_feature_stays_null(spark):
    rows = [("S", f"2024-04-{i + 1:02d}", 1.0 + i, 1.0) for i in range(10)]
    out = filled_features(bars_frame(spark, rows)).collect()
    assert all(r["momentum_14"] is None for r in out)
    assert all(r["prev_close"] is not None for r in out)


def test_split_on_the_hand_series(spark):
    split = prep.time_split(bars_frame(spark, SMALL)).orderBy("date").collect()
    assert {r["cutoff_date"] for r in split} == {d("2024-01-07")}
    assert [r["split"] for r in split] == ["train"] * 4 + ["test"] * 2
    cut = prep.split_cutoffs(bars_frame(spark, SMALL)).collect()[0]
    assert (cut["span_days"], cut["n_train"], cut["n_test"]) == (7, 4, 2)


def test_single_bar_has_empty_test_set(spark):
    cut = prep.split_cutoffs(bars_frame(spark, [("ONE", "2024-03-01", 5.0, 1.0)])).collect()[0]
    assert cut["cutoff_date"] == cut["min_date"] and cut["n_train"] == 1 and cut["n_test"] == 0


def test_every_bar_in_exactly_one_set_and_train_precedes_test(spark):
    rows = [(s, f"2024-{m:02d}-{day:02d}", float(m + day), 1.0)
            for s in ("A", "B") for m in range(1, 7) for day in (3, 17)]
    split = prep.time_split(bars_frame(spark, rows))
    assert split.count() == len(rows)
    bounds = split.groupBy("symbol").agg(
        F.max(F.when(F.col("split") == "train", F.col("date"))).alias("last_train"),
        F.min(F.when(F.col("split") == "test", F.col("date"))).alias("first_test"),
    ).collect()
    assert all(b["last_train"] < b["first_test"] for b in bounds)


def test_train_only_means_ignore_test_values(spark):
    base = build_features(bars_frame(spark, SMALL))
    changed = list(SMALL)
    changed[-1] = ("AAA", "2024-01-09", 500.0, 150.0)
    other = build_features(bars_frame(spark, changed))
    a = prep.impute_train_only(base).orderBy("date").collect()
    b = prep.impute_train_only(other).orderBy("date").collect()
    # Row 0 is filled; its filled values depend on training rows only.
    for c in ("prev_close", "prev_volume", "upper_bb", "lower_bb"):
        assert approx(a[0][c], b[0][c], 1e-12)


def test_date_span_counts_null_closes(spark):
    rows = [("A", "2024-01-01", None, 1.0), ("A", "2024-01-11", 3.0, 1.0)]
    span = prep.date_span(bars_frame(spark, rows)).collect()[0]
    assert (span["span_days"], span["n_bars"], span["n_null_close"]) == (10, 2, 1)


def test_assemble_orders_features_and_drops_incomplete_series(spark):
    long_rows = [("L", f"2024-{m:02d}-{day:02d}", float(m * day), 1.0) for m in range(1, 5) for day in range(1, 9)]
    short_rows = [("T", f"2024-05-{i + 1:02d}", 1.0 + i, 1.0) for i in range(5)]
    filled = filled_features(bars_frame(spark, long_rows + short_rows))
    assembled = prep.assemble(prep.time_split(filled))
    assert {r["symbol"] for r in assembled.select("symbol").distinct().collect()} == {"L"}
    one = assembled.orderBy("date").first()
    source = filled.where("symbol = 'L'").orderBy("date").first()
    assert one["features"] == [float(source[c]) for c in FEATURES]


def test_earliest_and_latest(spark):
    bars = bars_frame(spark, SMALL)
    first = prep.earliest(bars, 2).orderBy("date").collect()
    assert [(str(r["date"]), r["rn"]) for r in first] == [("2024-01-02", 1), ("2024-01-03", 2)]
    last = prep.latest(bars).collect()
    assert len(last) == 1 and str(last[0]["date"]) == "2024-01-09" and last[0]["close"] == 13.0
