"""Landed quote responses to typed daily bars.

A landed response is a row ``(payload_id, symbol, output_size, fetched_at,
landed_at, status, body)``.  The body is parsed once, under the fixed payload
schema, with ``from_json``; the series map is exploded with ``posexplode`` so
that repeated date keys and their text order survive.  The winning entry for
each ``(symbol, date)`` is chosen with one grouped ``max_by``: within a payload
the later entry wins, across payloads the one with the latest
``3. Last Refreshed`` date, then the latest ``fetched_at``, then the largest
``payload_id``.

Exact duplicate landings (same ``payload_id``) need no shuffle on the bar path:
choosing a maximum is idempotent, so copies cannot change a bar.  Tables keyed
by payload (envelopes, entries, rejects) drop copies after the body has been
reduced to small columns, never while the large text is still attached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from pricelab.functions import date_key_to_date, normalise_symbol, numeric
from pricelab.operators.indicators import with_calendar
from pricelab.schemas import (
    BAR_FIELDS,
    META,
    META_FIELDS,
    NOTICE_FIELDS,
    QUOTE_FIELDS,
    QUOTE_NAMES,
    SERIES,
    payload_schema,
    quote_schema,
)

# Reject reasons, in the order they are tested.
HTTP_STATUS = "http_status"
MALFORMED = "malformed"
NO_SERIES = "no_series"
BAD_DATE = "bad_date"


def read_payloads(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """Landed responses stored as Parquet.

    Parsing dominates ingestion and runs in as many tasks as the scan has.  For
    a few large files ``spread`` deals the rows into that many tasks first, at
    the price of a shuffle of all bodies.
    """
    df = spark.read.parquet(path)
    return df.repartition(spread, "payload_id") if spread else df


def _series_with_odd_entries(text: Column, fields: tuple[str, ...]) -> Column:
    """The series of a body in which some entry is no object; such an entry has null fields."""
    outer = F.from_json(text, StructType([StructField(SERIES, StringType())]))[SERIES]
    entries = F.when(outer.rlike(r"^\s*\{"), F.from_json(outer, MapType(StringType(), StringType())))
    return F.transform_values(entries, lambda _, quote: F.from_json(quote, quote_schema(fields)))


def parse_payloads(payloads: DataFrame, body: str = "body", fields: tuple[str, ...] = QUOTE_FIELDS) -> DataFrame:
    """Parse each body under the fixed schema and classify the response.

    Adds ``requested_symbol`` (as landed), ``symbol`` (trimmed, upper-case),
    ``is_json``, ``meta``, ``series``, ``notice``, ``n_entries``,
    ``last_refreshed``, ``refreshed_on``, ``accepted`` and ``reason``, and drops
    the body text.  Quotes hold only ``fields``; no values are made of the others,
    which are most of the text.
    """
    text = F.col(body)
    # As the only element of an array a body must be complete and alone: the
    # parser would accept text that trails an object by itself.
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), ArrayType(payload_schema(fields)), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    )
    # The parse is the output of a one-row generator: a filter on its fields
    # can then not be rewritten into a filter that parses the body again.
    staged = payloads.select("*", F.explode(F.array(parsed)).alias("_all"))
    one = F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))
    odd = one.isNotNull() & one[SERIES].isNull() & text.contains(SERIES)
    staged = staged.select(
        "*", F.explode(F.array(F.struct(one.alias("p"), F.when(odd, _series_with_odd_entries(text, fields)).alias("odd")))).alias("_parsed")
    )
    p = F.col("_parsed")["p"]
    out = staged.select(
        *[c for c in payloads.columns if c not in (body, "symbol")],
        F.col("symbol").alias("requested_symbol"),
        normalise_symbol("symbol").alias("symbol"),
        p.isNotNull().alias("is_json"),
        p[META].alias("meta"),
        F.coalesce(p[SERIES], F.col("_parsed")["odd"]).alias("series"),
        F.coalesce(*[p[f] for f in NOTICE_FIELDS]).alias("notice"),
    )
    n_entries = F.when(F.col("series").isNotNull(), F.size("series"))
    last_refreshed = F.col("meta")[META_FIELDS[2]]
    out = out.withColumn("n_entries", n_entries.cast("int")).withColumn(
        "last_refreshed", last_refreshed
    )
    out = out.withColumn(
        "refreshed_on", date_key_to_date(F.substring("last_refreshed", 1, 10))
    )
    reason = (
        F.when(F.col("status") != 200, F.lit(HTTP_STATUS))
        .when(~F.col("is_json"), F.lit(MALFORMED))
        .when(F.coalesce(F.col("n_entries"), F.lit(0)) == 0, F.lit(NO_SERIES))
    )
    return out.withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull()
    )


def payload_envelopes(parsed: DataFrame) -> DataFrame:
    """One row per payload: metadata strings, entry count and any notice."""
    meta = F.col("meta")
    out = parsed.select(
        "payload_id",
        F.col("requested_symbol").alias("symbol"),
        "status",
        "is_json",
        *[
            meta[f].alias(n)
            for f, n in zip(
                META_FIELDS,
                (
                    "information",
                    "meta_symbol",
                    "last_refreshed",
                    "meta_output_size",
                    "time_zone",
                ),
            )
        ],
        "n_entries",
        "notice",
    )
    return out.dropDuplicates(["payload_id"])


def explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per series member of every accepted payload, in text order.

    Keeps the raw key and the raw value strings that were parsed; nothing is validated
    or deduplicated.  Carries the payload's ranking columns for bar selection.
    """
    parsed_fields = parsed.schema["series"].dataType.valueType.names
    entries = parsed.where("accepted").select(
        "payload_id",
        "symbol",
        "fetched_at",
        "landed_at",
        "refreshed_on",
        F.posexplode("series").alias("pos", "date_key", "quote"),
    )
    return entries.select(
        "payload_id",
        "pos",
        "symbol",
        "date_key",
        *[F.col("quote")[f].alias(n) for f, n in zip(QUOTE_FIELDS, QUOTE_NAMES) if f in parsed_fields],
        "fetched_at",
        "landed_at",
        "refreshed_on",
    )


def flatten_payloads(parsed: DataFrame) -> DataFrame:
    """One pass over the parsed responses giving both bars input and rejects.

    One row per series member of an accepted payload (``reason`` null, or
    ``bad_date`` for a key that is not a calendar date) and one row per refused
    payload (``pos`` null, ``reason`` set).  Written once, it lets rejects and
    bars be derived without parsing the bodies twice.
    """
    rows = parsed.select(
        "payload_id",
        "symbol",
        "fetched_at",
        "landed_at",
        "refreshed_on",
        F.col("reason").alias("_refused"),
        F.posexplode_outer(F.when(F.col("accepted"), F.col("series"))).alias("pos", "date_key", "quote"),
    )
    bad = F.col("pos").isNotNull() & date_key_to_date("date_key").isNull()
    return rows.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "symbol",
        "date_key",
        *[F.col("quote")[f].alias(n) for f, n in zip(QUOTE_FIELDS, QUOTE_NAMES)],
        "fetched_at",
        "landed_at",
        "refreshed_on",
        F.when(bad, F.lit(BAD_DATE)).otherwise(F.col("_refused")).alias("reason"),
    )


def rejects_from_flat(flat: DataFrame) -> DataFrame:
    """The reject table from ``flatten_payloads`` rows; landing copies count once."""
    return (
        flat.where(F.col("reason").isNotNull())
        .select("payload_id", "pos", "symbol", "date_key", "reason")
        .dropDuplicates(["payload_id", "pos"])
    )


def entries_from_flat(flat: DataFrame) -> DataFrame:
    """The series entries of accepted payloads from ``flatten_payloads`` rows."""
    return flat.where(F.col("pos").isNotNull()).drop("reason")


def exploded_entries(parsed: DataFrame) -> DataFrame:
    """The raw entry table keyed by ``(payload_id, pos)``, landing copies removed."""
    return (
        explode_entries(parsed)
        .select("payload_id", "pos", "symbol", "date_key", *QUOTE_NAMES)
        .dropDuplicates(["payload_id", "pos"])
    )


def valid_entries(entries: DataFrame) -> DataFrame:
    """Entries whose key is a real calendar date, with the parsed ``date``."""
    return entries.withColumn("date", date_key_to_date("date_key")).where(
        F.col("date").isNotNull()
    )


def entry_rank() -> Column:
    """Ordering of competing entries: larger wins.

    A null refresh date compares lowest, so unreadable metadata ranks last.
    """
    return F.struct("refreshed_on", "fetched_at", "payload_id", "pos")


def choose_entries(entries: DataFrame, fields: tuple[str, ...] = QUOTE_NAMES) -> DataFrame:
    """``(symbol, date, *fields)``: the numbers of the winning entry per symbol and date.

    A single grouped ``max_by`` with partial aggregation: repeated polls of one
    symbol collapse map-side before the shuffle, and the shuffle key includes
    the date, so a heavily polled symbol still spreads across tasks.  Texts are
    read as numbers first, which makes the shuffled rows small.
    """
    valid = valid_entries(entries).select("symbol", "date", F.struct(*[numeric(f).alias(f) for f in fields]).alias("e"), entry_rank().alias("rank"))
    return valid.groupBy("symbol", "date").agg(F.max_by("e", "rank").alias("e")).select("symbol", "date", "e.*")


def bars_from_entries(entries: DataFrame) -> DataFrame:
    """Typed daily bars ``(symbol, date, close, volume, year, month, day)``."""
    return with_calendar(choose_entries(entries, ("close", "volume")))


def payload_bars(payloads: DataFrame) -> DataFrame:
    """Landed responses to daily bars, one per symbol and trading day."""
    return bars_from_entries(explode_entries(parse_payloads(payloads, fields=BAR_FIELDS)))


def payload_ohlcv(payloads: DataFrame) -> DataFrame:
    """Bars with all five quote fields, chosen exactly like ``payload_bars``."""
    return choose_entries(explode_entries(parse_payloads(payloads)))


def reject_rows(parsed: DataFrame) -> DataFrame:
    """Refused responses and refused series entries, landing copies included.

    Payload-level rejects have null ``pos`` and ``date_key``; entry-level
    rejects are members of accepted payloads whose key is not a calendar date.
    """
    refused = parsed.where(~F.col("accepted")).select(
        "payload_id",
        F.lit(None).cast("int").alias("pos"),
        "symbol",
        F.lit(None).cast("string").alias("date_key"),
        "reason",
    )
    bad_dates = (
        explode_entries(parsed)
        .where(date_key_to_date("date_key").isNull())
        .select(
            "payload_id",
            "pos",
            "symbol",
            "date_key",
            F.lit(BAD_DATE).alias("reason"),
        )
    )
    return refused.unionByName(bad_dates)


def payload_rejects(parsed: DataFrame) -> DataFrame:
    """Every refused response and every refused series entry, with one reason each."""
    return reject_rows(parsed).dropDuplicates(["payload_id", "pos"])


def revised_closes(entries: DataFrame) -> DataFrame:
    """Symbol-days whose entries carry more than one distinct close.

    Statistics are over entries with a non-null close; ``final_close`` is the
    close of the entry that bar selection keeps.  Days whose lowest and highest
    close differ are found first, so only their entries are counted; ``entries``
    is read twice and best a written table.
    """
    valid = valid_entries(entries).withColumn("close_value", numeric("close"))
    range_ = valid.groupBy("symbol", "date").agg(F.min("close_value").alias("low"), F.max("close_value").alias("high"))
    valid = valid.join(range_.where("low < high"), ["symbol", "date"], "left_semi")
    has_close = F.col("close_value").isNotNull()
    stats = valid.groupBy("symbol", "date").agg(
        F.count_distinct(F.when(has_close, F.col("payload_id"))).alias("n_payloads"),
        F.count_distinct("close_value").alias("n_closes"),
        F.min("close_value").alias("min_close"),
        F.max("close_value").alias("max_close"),
        F.max_by("close_value", entry_rank()).alias("final_close"),
    )
    return stats.select(
        "symbol",
        "date",
        F.col("n_payloads").cast("int").alias("n_payloads"),
        F.col("n_closes").cast("int").alias("n_closes"),
        "min_close",
        "max_close",
        "final_close",
    )


def latest_payload_per_symbol(parsed: DataFrame) -> DataFrame:
    """Per symbol, the accepted response that bar selection treats as newest.

    The newest bar date of a payload is read from its map keys with higher-order
    functions, so no explode is needed.
    """
    keys = F.map_keys("series")
    bar_dates = F.filter(F.transform(keys, date_key_to_date), lambda d: d.isNotNull())
    accepted = parsed.where("accepted").select(
        "symbol",
        "payload_id",
        "refreshed_on",
        "fetched_at",
        F.array_max(bar_dates).alias("last_bar_date"),
    )
    rank = F.struct("refreshed_on", "fetched_at", "payload_id")
    latest = accepted.groupBy("symbol").agg(
        F.max_by(
            F.struct("payload_id", "refreshed_on", "last_bar_date", "fetched_at"), rank
        ).alias("w"),
        F.count_distinct("payload_id").alias("n_accepted"),
    )
    return latest.select(
        "symbol",
        F.col("w.payload_id").alias("payload_id"),
        F.col("w.refreshed_on").alias("last_refreshed"),
        F.col("w.last_bar_date").alias("last_bar_date"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("n_accepted").cast("int").alias("n_accepted"),
    )
