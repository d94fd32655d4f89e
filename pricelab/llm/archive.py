"""A content-addressed archive of web pages in the WARC format.

Every page has a record, but equal payloads are stored once, under their
SHA-256 digest.  An archive is a folder with two Parquet tables:

* ``payloads``: ``digest``, ``payload`` (bytes), ``first_id``, the smallest page
  id with this payload, and ``n``, the number of its records;
* ``records``: ``digest``, ``part`` and ``head``, the exact text of the record
  before its payload, that is the WARC fields and the HTTP response head.

Reading joins both by digest and hashes every stored payload again, so a
damaged one stops the read.  Records of a very common payload are dealt into
parts, so that none of the joins brings them all to one task.  ``record_bytes``
gives whole WARC records, whose concatenation is a valid WARC file.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.storage import write_table

#: Payloads of fewer bytes are never replaced by a reference to another record.
LEAST_SHARED = 100
#: Records of one payload that a task may get, about.
PART_RECORDS = 10_000
#: The most common payloads, whose records are dealt into parts; any other has under a thousandth of all records.
N_COMMON = 1_000
_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))


def _head(captured: str) -> Column:
    """WARC fields and HTTP head of a row with ``page_id, url, digest, n_bytes, refers_to``."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("n_bytes").cast("string"), F.lit(_END * 2)
    )
    revisit = F.col("refers_to").isNotNull()
    # A line break inside an address would start another header line.
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _field("WARC-Profile", F.when(revisit, _PROFILE)),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))).cast("string")),
        F.lit(_END),
        http,
    )


def _in_parts(payloads: DataFrame) -> DataFrame:
    """A row for each part that the records of a payload can be in."""
    return payloads.withColumn("part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / PART_RECORDS).cast("int") - 1))).drop("n")


def write_archive(pages: DataFrame, folder: str, captured: datetime | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every row of ``pages`` to the new archive ``folder``.

    Of rows with equal payloads of at least ``LEAST_SHARED`` bytes the one with
    the smallest id is a response and the others are revisits of it.  A null
    page counts as an empty one.  Rows that repeat an id each get a record of the
    same type; a row without an id is a response only if no equal page has one.
    ``captured`` is the time written into the records, now by default.
    """
    moment = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("n_bytes"))
    check = F.xxhash64("payload")
    stored = rows.groupBy("digest").agg(
        F.first("payload").alias("payload"), F.min("page_id").alias("first_id"), F.count("*").alias("n"), F.min(check).alias("low"), F.max(check).alias("high")
    )
    same = F.when(F.col("low") == F.col("high"), F.col("payload")).otherwise(F.raise_error(F.lit("different payloads share a SHA-256 digest")).cast("binary"))
    payloads = write_table(stored.select("digest", same.alias("payload"), "first_id", "n"), f"{folder}/payloads")

    common = payloads.where(F.col("n") > PART_RECORDS).select("digest", "n").orderBy(F.desc("n"), "digest").limit(N_COMMON)
    known = rows.drop("payload").join(F.broadcast(common), "digest", "left")
    part = F.pmod(F.xxhash64("page_id", "url"), F.ceil(F.coalesce("n", F.lit(1)) / PART_RECORDS)).cast("int")
    known = known.withColumn("part", part).drop("n").join(_in_parts(payloads.select("digest", "first_id", "n")), ["digest", "part"])
    other = (F.col("n_bytes") >= LEAST_SHARED) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    known = known.withColumn("refers_to", F.when(other, F.col("first_id")))
    write_table(known.select("digest", "part", _head(moment).alias("head")), f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its fields, its ``head`` and its whole ``payload``, revisits included.

    Columns: ``page_id, url, record_type, refers_to, digest, head, payload``.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload", "n")
    found = F.sha2("payload", 256)
    sound = F.when(found == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    payloads = _in_parts(payloads.select("digest", sound.alias("payload"), "n"))

    def field(name: str, pattern: str = "([^\r]*)") -> Column:
        value = F.regexp_extract("head", f"\r\n{name}: {pattern}\r\n", 1)
        return F.when(value != "", value)

    records = spark.read.parquet(f"{folder}/records").select(
        field("WARC-Record-ID", "<urn:x-page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:x-page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})").alias("digest"),
        "part",
        "head",
    )
    return records.join(payloads, ["digest", "part"]).select("page_id", "url", "record_type", "refers_to", "digest", "head", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """``page_id, record``: whole WARC records of ``read_archive`` rows, a revisit without the payload it refers to."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", F.concat(F.col("head").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))
