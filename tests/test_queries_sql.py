"""Each query with a SQL statement of its result, checked against DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from pricelab.plans import jobs, sql

CASES = {
    "high_water_marks": (jobs.high_water_marks, sql.HIGH_WATER_MARKS_SQL, ["symbol"]),
    "new_rows": (jobs.new_rows, sql.NEW_ROWS_SQL, ["symbol", "date"]),
    "history_duplicates": (jobs.history_duplicates, sql.HISTORY_DUPLICATES_SQL, ["symbol", "date"]),
    "history_gaps": (jobs.history_gaps, sql.HISTORY_GAPS_SQL, ["symbol", "date"]),
    "calendar_parts": (jobs.calendar_parts, sql.CALENDAR_PARTS_SQL, ["symbol", "date"]),
    "epoch_day": (jobs.epoch_day, sql.EPOCH_DAY_SQL, ["symbol", "date"]),
    "moving_avg_20": (jobs.moving_avg_20, sql.MOVING_AVG_20_SQL, ["symbol", "date"]),
    "moving_avg_100": (jobs.moving_avg_100, sql.MOVING_AVG_100_SQL, ["symbol", "date"]),
    "rolling_stddev_20": (jobs.rolling_stddev_20, sql.ROLLING_STDDEV_20_SQL, ["symbol", "date"]),
    "bollinger_bands": (jobs.bollinger_bands, sql.BOLLINGER_BANDS_SQL, ["symbol", "date"]),
    "lag_features": (jobs.lag_features, sql.LAG_FEATURES_SQL, ["symbol", "date"]),
    "momentum_14": (jobs.momentum_14, sql.MOMENTUM_14_SQL, ["symbol", "date"]),
    "gain_loss": (jobs.gain_loss, sql.GAIN_LOSS_SQL, ["symbol", "date"]),
    "rsi_14": (jobs.rsi_14, sql.RSI_14_SQL, ["symbol", "date"]),
    "feature_table": (jobs.feature_table, sql.FEATURE_TABLE_SQL, ["symbol", "date"]),
    "fetch_request_list": (jobs.fetch_request_list, sql.FETCH_REQUEST_LIST_SQL, ["symbol"]),
    "payload_envelopes": (jobs.payload_envelopes, sql.PAYLOAD_ENVELOPES_SQL, ["payload_id"]),
    "exploded_entries": (jobs.exploded_entries, sql.EXPLODED_ENTRIES_SQL, ["payload_id", "pos"]),
    "payload_bars": (jobs.payload_bars, sql.PAYLOAD_BARS_SQL, ["symbol", "date"]),
    "payload_ohlcv": (jobs.payload_ohlcv, sql.PAYLOAD_OHLCV_SQL, ["symbol", "date"]),
    "payload_rejects": (jobs.payload_rejects, sql.PAYLOAD_REJECTS_SQL, ["payload_id", "pos"]),
    "revised_closes": (jobs.revised_closes, sql.REVISED_CLOSES_SQL, ["symbol", "date"]),
    "latest_payload_per_symbol": (jobs.latest_payload_per_symbol, sql.LATEST_PAYLOAD_PER_SYMBOL_SQL, ["symbol"]),
    "feature_means": (jobs.feature_means, sql.FEATURE_MEANS_SQL, ["symbol"]),
    "imputed_features": (jobs.imputed_features, sql.IMPUTED_FEATURES_SQL, ["symbol", "date"]),
    "imputed_features_train_only": (jobs.imputed_features_train_only, sql.IMPUTED_FEATURES_TRAIN_ONLY_SQL, ["symbol", "date"]),
    "date_span": (jobs.date_span, sql.DATE_SPAN_SQL, ["symbol"]),
    "split_cutoffs": (jobs.split_cutoffs, sql.SPLIT_CUTOFFS_SQL, ["symbol"]),
    "time_split": (jobs.time_split, sql.TIME_SPLIT_SQL, ["symbol", "date"]),
    "assembled_features": (jobs.assembled_features, sql.ASSEMBLED_FEATURES_SQL, ["symbol", "date"]),
    "chronological_bars": (jobs.chronological_bars, sql.CHRONOLOGICAL_BARS_SQL, None),
    "earliest_rows": (jobs.earliest_rows, sql.EARLIEST_ROWS_SQL, ["symbol", "date"]),
    "latest_indicators": (jobs.latest_indicators, sql.LATEST_INDICATORS_SQL, ["symbol"]),
    "payload_to_features": (jobs.payload_to_features, sql.IMPUTED_FEATURES_SQL, ["symbol", "date"]),
}


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("quote_payloads", "price_history", "tickers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same(a, b) -> bool:
    a, b = norm(a), norm(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, sf):
    job, statement, keys = CASES[name]
    sf_dir = f"{data_root}/{sf}"
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no data set {sf}")
    got_df = job(spark, sf_dir)
    want = duck(sf_dir).execute(statement)
    cols = [c[0] for c in want.description]
    want_rows = [dict(zip(cols, r)) for r in want.fetchall()]
    got_rows = [r.asDict() for r in got_df.collect()]
    assert got_df.columns == cols
    assert len(got_rows) == len(want_rows)
    if keys is not None:

        def order(row):
            return tuple((norm(row[k]) is None, str(norm(row[k]))) for k in keys)

        got_rows.sort(key=order)
        want_rows.sort(key=order)
    for g, w in zip(got_rows, want_rows):
        for c in cols:
            assert same(g[c], w[c]), (name, c, g, w)
