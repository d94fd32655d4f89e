"""The published queries as DuckDB SQL, used to cross-check the Spark jobs.

Each constant states, over views named ``quote_payloads``, ``price_history``
and ``tickers``, what the job of the same name returns.  They are written for
DuckDB's JSON functions: ``json_each`` keeps repeated keys in text order, which
is what the Spark jobs get from ``from_json`` and ``posexplode``.
Floating-point sums are taken in another order than Spark's, so results agree
to rounding, not bit for bit.
"""

from __future__ import annotations


def _with(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


# Building blocks -----------------------------------------------------------

_PAYLOADS = r"""
payloads AS (
  SELECT DISTINCT ON (payload_id) * FROM quote_payloads
),
parsed AS (
  SELECT payload_id, symbol AS requested_symbol,
         upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         output_size, fetched_at, landed_at, status, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_json
  FROM payloads
),
classified AS (
  SELECT *,
         CASE WHEN is_json THEN json_extract(body, '$."Time Series (Daily)"') END AS series,
         CASE WHEN is_json THEN json_extract_string(body, '$."Meta Data"."3. Last Refreshed"') END AS last_refreshed
  FROM parsed
),
envelopes AS (
  SELECT *,
         CASE WHEN json_type(series) = 'OBJECT' THEN (SELECT count(*) FROM json_each(series)) END AS n_entries,
         CASE WHEN regexp_full_match(substr(last_refreshed, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(last_refreshed, 1, 10), '%Y-%m-%d') AS DATE) END AS refreshed_on
  FROM classified
),
screened AS (
  SELECT *,
         CASE WHEN status <> 200 THEN 'http_status'
              WHEN NOT is_json THEN 'malformed'
              WHEN coalesce(n_entries, 0) = 0 THEN 'no_series' END AS reason
  FROM envelopes
),
accepted AS (
  SELECT * FROM screened WHERE reason IS NULL
),
entries AS (
  SELECT a.payload_id, a.symbol, a.fetched_at, a.landed_at, a.refreshed_on,
         CAST(row_number() OVER (PARTITION BY a.payload_id ORDER BY e.id) - 1 AS INTEGER) AS pos,
         e.key AS date_key,
         json_extract_string(e.value, '$."1. open"') AS open,
         json_extract_string(e.value, '$."2. high"') AS high,
         json_extract_string(e.value, '$."3. low"') AS low,
         json_extract_string(e.value, '$."4. close"') AS close,
         json_extract_string(e.value, '$."5. volume"') AS volume
  FROM accepted a, json_each(a.series) e
),
dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_key, '%Y-%m-%d') AS DATE) END AS date
  FROM entries
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY refreshed_on DESC NULLS LAST, fetched_at DESC, payload_id DESC, pos DESC) AS rk
    FROM dated WHERE date IS NOT NULL)
  WHERE rk = 1
),
bars AS (
  SELECT symbol, date,
         TRY_CAST(close AS DOUBLE) AS close,
         TRY_CAST(volume AS DOUBLE) AS volume,
         CAST(year(date) AS INTEGER) AS year,
         CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day
  FROM chosen
)"""

_FEATURES = r"""
lagged AS (
  SELECT *,
         avg(close) OVER w20 AS moving_avg_20,
         avg(close) OVER w100 AS moving_avg_100,
         stddev_samp(close) OVER w20 AS stddev_20,
         lag(close, 1) OVER w AS prev_close,
         lag(volume, 1) OVER w AS prev_volume,
         lag(close, 14) OVER w AS close_14
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w100 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
),
changes AS (
  SELECT *,
         moving_avg_20 + 2 * stddev_20 AS upper_bb,
         moving_avg_20 - 2 * stddev_20 AS lower_bb,
         CASE WHEN close_14 = 0 THEN NULL ELSE (close - close_14) / close_14 END AS momentum_14,
         close - prev_close AS price_change,
         CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
         CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0.0 END AS loss
  FROM lagged
),
averaged AS (
  SELECT *,
         avg(gain) OVER w14 AS avg_gain,
         avg(loss) OVER w14 AS avg_loss
  FROM changes
  WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT symbol, date, close, volume, year, month, day,
         moving_avg_20, moving_avg_100, stddev_20, upper_bb, lower_bb,
         prev_close, prev_volume, momentum_14, price_change, gain, loss,
         avg_gain, avg_loss, rs,
         100 - 100 / (1 + rs) AS rsi,
         CAST(date - DATE '1970-01-01' AS INTEGER) AS days_since_epoch
  FROM (SELECT *, CASE WHEN avg_loss = 0 THEN NULL ELSE avg_gain / avg_loss END AS rs FROM averaged)
)"""

_FEATURE_COLUMNS = """symbol, date, close, volume, year, month, day,
       moving_avg_20, moving_avg_100, stddev_20, upper_bb, lower_bb,
       prev_close, prev_volume, momentum_14, price_change, gain, loss,
       avg_gain, avg_loss, rs, rsi, days_since_epoch"""

_MODEL_FEATURES = (
    "prev_close", "prev_volume", "moving_avg_20", "moving_avg_100",
    "upper_bb", "lower_bb", "momentum_14", "rsi", "days_since_epoch",
)


def _filled_cte(name: str, mean_source: str) -> str:
    """Features with the nine model features filled by a per-symbol mean."""
    cols = []
    for c in (
        "symbol", "date", "close", "volume", "year", "month", "day",
        "moving_avg_20", "moving_avg_100", "stddev_20", "upper_bb", "lower_bb",
        "prev_close", "prev_volume", "momentum_14", "price_change", "gain", "loss",
        "avg_gain", "avg_loss", "rs", "rsi", "days_since_epoch",
    ):
        if c in _MODEL_FEATURES:
            mean = f"avg({mean_source.format(c=c)}) OVER (PARTITION BY symbol)"
            cast = "INTEGER" if c == "days_since_epoch" else "DOUBLE"
            cols.append(f"CAST(coalesce({c}, {mean}) AS {cast}) AS {c}")
        else:
            cols.append(c)
    return f"{name} AS (\n  SELECT " + ",\n         ".join(cols) + "\n  FROM split_rows\n)"


_SPLIT = r"""
split_rows AS (
  SELECT *,
         min(date) OVER (PARTITION BY symbol)
           + CAST(floor(datediff('day', min(date) OVER (PARTITION BY symbol),
                                        max(date) OVER (PARTITION BY symbol)) * 0.8) AS INTEGER)
           AS cutoff_date
  FROM features
)"""

_FILLED = _filled_cte("filled", "{c}")
_FILLED_TRAIN_ONLY = _filled_cte("filled", "CASE WHEN date <= cutoff_date THEN {c} END")

_MARKS = r"""
marks AS (
  SELECT symbol, max(date) AS max_date FROM price_history GROUP BY symbol
)"""


# Ingestion ------------------------------------------------------------------

PAYLOAD_BARS_SQL = _with(_PAYLOADS, body="SELECT * FROM bars")

PAYLOAD_OHLCV_SQL = _with(
    _PAYLOADS,
    body="""SELECT symbol, date, TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high,
       TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(close AS DOUBLE) AS close,
       TRY_CAST(volume AS DOUBLE) AS volume
FROM chosen""",
)

PAYLOAD_ENVELOPES_SQL = _with(
    _PAYLOADS,
    body="""SELECT payload_id, requested_symbol AS symbol, status, is_json,
       CASE WHEN is_json THEN json_extract_string(body, '$."Meta Data"."1. Information"') END AS information,
       CASE WHEN is_json THEN json_extract_string(body, '$."Meta Data"."2. Symbol"') END AS meta_symbol,
       last_refreshed,
       CASE WHEN is_json THEN json_extract_string(body, '$."Meta Data"."4. Output Size"') END AS meta_output_size,
       CASE WHEN is_json THEN json_extract_string(body, '$."Meta Data"."5. Time Zone"') END AS time_zone,
       CAST(n_entries AS INTEGER) AS n_entries,
       CASE WHEN is_json THEN coalesce(json_extract_string(body, '$.Note'),
                                       json_extract_string(body, '$.Information'),
                                       json_extract_string(body, '$."Error Message"')) END AS notice
FROM screened""",
)

EXPLODED_ENTRIES_SQL = _with(
    _PAYLOADS,
    body="SELECT payload_id, pos, symbol, date_key, open, high, low, close, volume FROM entries",
)

PAYLOAD_REJECTS_SQL = _with(
    _PAYLOADS,
    body="""SELECT payload_id, CAST(NULL AS INTEGER) AS pos, symbol, CAST(NULL AS VARCHAR) AS date_key, reason
FROM screened WHERE reason IS NOT NULL
UNION ALL
SELECT payload_id, pos, symbol, date_key, 'bad_date' AS reason FROM dated WHERE date IS NULL""",
)

REVISED_CLOSES_SQL = _with(
    _PAYLOADS,
    body="""SELECT d.symbol, d.date,
       CAST(count(DISTINCT CASE WHEN TRY_CAST(d.close AS DOUBLE) IS NOT NULL THEN d.payload_id END) AS INTEGER) AS n_payloads,
       CAST(count(DISTINCT TRY_CAST(d.close AS DOUBLE)) AS INTEGER) AS n_closes,
       min(TRY_CAST(d.close AS DOUBLE)) AS min_close,
       max(TRY_CAST(d.close AS DOUBLE)) AS max_close,
       any_value(b.close) AS final_close
FROM dated d JOIN bars b ON b.symbol = d.symbol AND b.date = d.date
WHERE d.date IS NOT NULL
GROUP BY d.symbol, d.date
HAVING count(DISTINCT TRY_CAST(d.close AS DOUBLE)) > 1""",
)

LATEST_PAYLOAD_PER_SYMBOL_SQL = _with(
    _PAYLOADS,
    """
last_bars AS (
  SELECT payload_id, max(date) AS last_bar_date FROM dated GROUP BY payload_id
),
ranked AS (
  SELECT a.symbol, a.payload_id, a.refreshed_on, a.fetched_at, l.last_bar_date,
         row_number() OVER (PARTITION BY a.symbol
                            ORDER BY a.refreshed_on DESC NULLS LAST, a.fetched_at DESC, a.payload_id DESC) AS rk,
         count(*) OVER (PARTITION BY a.symbol) AS n_accepted
  FROM accepted a LEFT JOIN last_bars l ON l.payload_id = a.payload_id
)""",
    body="""SELECT symbol, payload_id, refreshed_on AS last_refreshed, last_bar_date, fetched_at,
       CAST(n_accepted AS INTEGER) AS n_accepted
FROM ranked WHERE rk = 1""",
)

FETCH_REQUEST_LIST_SQL = r"""
SELECT symbol,
       CASE WHEN bool_or(coalesce(lower(trim(output_size)) = 'full', false)) THEN 'full' ELSE 'compact' END AS output_size
FROM (SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, output_size
      FROM tickers WHERE active)
WHERE symbol <> ''
GROUP BY symbol"""


# Indicators ----------------------------------------------------------------

FEATURE_TABLE_SQL = _with(_PAYLOADS, _FEATURES, body=f"SELECT {_FEATURE_COLUMNS} FROM features")


def _feature_projection(cols: str) -> str:
    return _with(_PAYLOADS, _FEATURES, body=f"SELECT {cols} FROM features")


CALENDAR_PARTS_SQL = _with(_PAYLOADS, body="SELECT symbol, date, close, year, month, day FROM bars")
EPOCH_DAY_SQL = _feature_projection("symbol, date, close, days_since_epoch")
MOVING_AVG_20_SQL = _feature_projection("symbol, date, close, moving_avg_20")
MOVING_AVG_100_SQL = _feature_projection("symbol, date, close, moving_avg_100")
ROLLING_STDDEV_20_SQL = _feature_projection("symbol, date, close, stddev_20")
BOLLINGER_BANDS_SQL = _feature_projection(
    "symbol, date, close, moving_avg_20, stddev_20, upper_bb, lower_bb"
)
LAG_FEATURES_SQL = _feature_projection("symbol, date, close, volume, prev_close, prev_volume")
MOMENTUM_14_SQL = _feature_projection("symbol, date, close, momentum_14")
GAIN_LOSS_SQL = _feature_projection("symbol, date, close, price_change, gain, loss")
RSI_14_SQL = _feature_projection("symbol, date, close, avg_gain, avg_loss, rs, rsi")

LATEST_INDICATORS_SQL = _with(
    _PAYLOADS,
    _FEATURES,
    body="""SELECT symbol, date, close, moving_avg_20, moving_avg_100, upper_bb, lower_bb, momentum_14, rsi
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM features)
WHERE rk = 1""",
)

CHRONOLOGICAL_BARS_SQL = _with(_PAYLOADS, body="SELECT * FROM bars ORDER BY symbol, date")


# Preparation ---------------------------------------------------------------

FEATURE_MEANS_SQL = _with(
    _PAYLOADS,
    _FEATURES,
    body="SELECT symbol, "
    + ", ".join(f"CAST(avg({c}) AS DOUBLE) AS mean_{c}" for c in _MODEL_FEATURES)
    + " FROM features GROUP BY symbol",
)

IMPUTED_FEATURES_SQL = _with(
    _PAYLOADS, _FEATURES, _SPLIT, _FILLED, body=f"SELECT {_FEATURE_COLUMNS} FROM filled"
)

IMPUTED_FEATURES_TRAIN_ONLY_SQL = _with(
    _PAYLOADS,
    _FEATURES,
    _SPLIT,
    _FILLED_TRAIN_ONLY,
    body=f"SELECT {_FEATURE_COLUMNS} FROM filled",
)

DATE_SPAN_SQL = _with(
    _PAYLOADS,
    body="""SELECT symbol, min(date) AS min_date, max(date) AS max_date,
       CAST(datediff('day', min(date), max(date)) AS INTEGER) AS span_days,
       CAST(count(*) AS INTEGER) AS n_bars,
       CAST(count(*) FILTER (WHERE close IS NULL) AS INTEGER) AS n_null_close
FROM bars GROUP BY symbol""",
)

SPLIT_CUTOFFS_SQL = _with(
    _PAYLOADS,
    """
spans AS (
  SELECT symbol, min(date) AS min_date, max(date) AS max_date,
         CAST(datediff('day', min(date), max(date)) AS INTEGER) AS span_days
  FROM bars GROUP BY symbol
),
cutoffs AS (
  SELECT *, min_date + CAST(floor(span_days * 0.8) AS INTEGER) AS cutoff_date FROM spans
)""",
    body="""SELECT c.symbol, c.min_date, c.max_date, c.span_days, c.cutoff_date,
       CAST(count(*) FILTER (WHERE b.date <= c.cutoff_date) AS INTEGER) AS n_train,
       CAST(count(*) FILTER (WHERE b.date > c.cutoff_date) AS INTEGER) AS n_test
FROM cutoffs c JOIN bars b ON b.symbol = c.symbol
GROUP BY c.symbol, c.min_date, c.max_date, c.span_days, c.cutoff_date""",
)

TIME_SPLIT_SQL = _with(
    _PAYLOADS,
    _FEATURES,
    _SPLIT,
    body="""SELECT symbol, date, close, cutoff_date,
       CASE WHEN date <= cutoff_date THEN 'train' ELSE 'test' END AS split
FROM split_rows""",
)

ASSEMBLED_FEATURES_SQL = _with(
    _PAYLOADS,
    _FEATURES,
    _SPLIT,
    _FILLED,
    """
complete AS (
  SELECT filled.*, s.cutoff_date,
         min(CASE WHEN """
    + " AND ".join(f"filled.{c} IS NOT NULL" for c in _MODEL_FEATURES)
    + """ THEN 1 ELSE 0 END) OVER (PARTITION BY filled.symbol) AS ok
  FROM filled JOIN split_rows s ON s.symbol = filled.symbol AND s.date = filled.date
)""",
    body="SELECT symbol, date, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in _MODEL_FEATURES)
    + """] AS features, close,
       CASE WHEN date <= cutoff_date THEN 'train' ELSE 'test' END AS split
FROM complete WHERE ok = 1""",
)

EARLIEST_ROWS_SQL = _with(
    _PAYLOADS,
    _FEATURES,
    _SPLIT,
    _FILLED,
    body="SELECT symbol, date, CAST(rn AS INTEGER) AS rn, close, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _MODEL_FEATURES)
    + """
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM filled)
WHERE rn <= 5""",
)


# History -------------------------------------------------------------------

HIGH_WATER_MARKS_SQL = "SELECT symbol, max(date) AS max_date FROM price_history GROUP BY symbol"

NEW_ROWS_SQL = _with(
    _PAYLOADS,
    _MARKS,
    body="""SELECT b.* FROM bars b LEFT JOIN marks m ON m.symbol = b.symbol
WHERE m.max_date IS NULL OR b.date > m.max_date""",
)

HISTORY_DUPLICATES_SQL = """
SELECT symbol, date, CAST(count(*) AS INTEGER) AS n_rows,
       CAST(count(DISTINCT close) AS INTEGER) AS n_closes,
       min(close) AS min_close, max(close) AS max_close
FROM price_history WHERE date IS NOT NULL
GROUP BY symbol, date HAVING count(*) > 1"""

HISTORY_GAPS_SQL = _with(
    _PAYLOADS,
    _MARKS,
    body="""SELECT b.symbol, b.date, b.close, b.volume
FROM bars b JOIN marks m ON m.symbol = b.symbol
WHERE b.date <= m.max_date
  AND NOT EXISTS (SELECT 1 FROM price_history h WHERE h.symbol = b.symbol AND h.date = b.date)""",
)
