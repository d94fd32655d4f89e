"""Round trips through the page archive.  All pages are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime

import pytest

from pricelab.llm import archive, queries

LONG = "<p>ä word</p>" * 30
PAGES = [
    (5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, "http://b/9\r\nWARC-Type: x", LONG + " "), (1, "http://a/1", "short"), (2, None, "short"),
    (4, "http://c", None), (6, "http://c", ""), (7, "http://d", "x" * 99), (8, "http://d", "x" * 99), (10, "http://e", "y" * 100), (11, "http://e", "y" * 100),
    (11, "http://e", "y" * 100), (None, "http://f", LONG), (12, "http://g", "\x00\r\n\r\nWARC/1.1\r\n" * 20), (13, "http://h", "long " * 200_000),
]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "not the page's", 0) for r in rows], "page_id long, url string, html string, digest string, n long")


def test_payloads_are_stored_once_and_come_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive, "PART_RECORDS", 1)  # several parts for a payload with two records
    archive.write_archive(frame(spark, PAGES), f"{scratch}/a", datetime(2024, 5, 6, 7, 8, 9))
    stored = [bytes(r.payload) for r in spark.read.parquet(f"{scratch}/a/payloads").collect()]
    assert sorted(stored) == sorted({(html or "").encode() for *_, html in PAGES})
    rows = archive.read_archive(spark, f"{scratch}/a").collect()
    assert sorted((str(r.page_id), bytes(r.payload)) for r in rows) == sorted((str(k), (html or "").encode()) for k, _, html in PAGES)
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in rows}
    revisits = {5: 3, 11: 10, None: 3}
    # Both rows with the smallest id 10 or 11 of a payload are of the same type.
    assert kinds == {k: ("revisit", revisits[k]) if k in revisits else ("response", None) for k, *_ in PAGES}
    assert {r.page_id: r.url for r in rows}[9] == "http://b/9%0D%0AWARC-Type: x"


def test_whole_records_follow_the_format(spark, scratch):
    archive.write_archive(frame(spark, PAGES), f"{scratch}/a", datetime(2024, 5, 6, 7, 8, 9))
    data = b"".join(bytes(r.record) for r in archive.record_bytes(archive.read_archive(spark, f"{scratch}/a")).collect())
    found = 0
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block, data = data[: int(fields["Content-Length"])], data[int(fields["Content-Length"]) :]
        http, body = block.split(b"\r\n\r\n", 1)
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert data.startswith(b"\r\n\r\n")
        data = data[4:]
        if fields["WARC-Type"] == "response":
            assert fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(body).hexdigest()
            assert int(re.search(rb"Content-Length: (\d+)", http)[1]) == len(body)
        else:
            assert body == b"" and "WARC-Refers-To" in fields
        found += 1
    assert found == len(PAGES)


def test_damaged_payload_stops_the_read(spark, scratch):
    archive.write_archive(frame(spark, PAGES[:3]), f"{scratch}/a")
    spark.createDataFrame([(hashlib.sha256(LONG.encode()).hexdigest(), b"other", 3, 2)], "digest string, payload binary, first_id long, n long").write.parquet(f"{scratch}/b/payloads")
    spark.read.parquet(f"{scratch}/a/records").write.parquet(f"{scratch}/b/records")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, f"{scratch}/b").collect()


def test_no_pages_and_report(spark, scratch):
    archive.write_archive(frame(spark, PAGES).limit(0), f"{scratch}/a")
    assert archive.read_archive(spark, f"{scratch}/a").collect() == []
    frame(spark, PAGES[:4]).write.parquet(f"{scratch}/pages.parquet")
    digest = hashlib.sha256(LONG.encode()).hexdigest()
    got = {r.page_id: tuple(r)[1:] for r in queries.page_archive(spark, scratch).collect()}
    assert got[3] == (len(LONG.encode()), digest, "response", None) and got[5] == (len(LONG.encode()), digest, "revisit", 3)
