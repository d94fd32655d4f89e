"""Streams over small landed responses, made up for the tests."""

from __future__ import annotations

import glob
import itertools
from pricelab.sources.versions import read_version
from pricelab.streaming.bars import current_bars, run_bars_stream
from tests.helpers import body, payload_frame, quote


def response(number, landed, days, symbol="AAA"):
    return (number, symbol, f"2024-02-{landed:02d}T00:00:00", 200, body({f"2024-01-{d:02d}": quote(f"{number}.{d:02d}") for d in days}, symbol))


RESPONSES = [
    response(1, 1, [2, 3, 4]),  # 2 is at the stored mark
    response(2, 2, [3, 5, 6]),
    response(3, 3, [6, 7]),
    response(4, 4, [4, 5]),
    response(5, 5, [8, 10]),
    response(6, 5, [9, 10, 11]),  # landed together with the one before
    response(7, 1, [1, 2], "NEW"),
]
WANT = {("AAA", 3): 1, ("AAA", 4): 1, ("AAA", 5): 2, ("AAA", 6): 2, ("AAA", 7): 3, ("AAA", 8): 5, ("AAA", 10): 5, ("AAA", 11): 6, ("NEW", 1): 7, ("NEW", 2): 7}


def test_bars_are_kept_by_key(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    best: dict = {}
    for batch in itertools.batched(RESPONSES[::-1], 3):
        payload_frame(spark, batch).write.mode("append").parquet(landing)
        run_bars_stream(spark, landing, state)
        for number, symbol, fetched, *_ in batch:
            days = [d for (n, *_), ds in zip(RESPONSES, ([2, 3, 4], [3, 5, 6], [6, 7], [4, 5], [8, 10], [9, 10, 11], [1, 2])) for d in ds if n == number]
            for d in days:
                best[symbol, d] = max(best.get((symbol, d), ("", 0)), (fetched, number))
        got = current_bars(spark, state).collect()
        assert {(r.symbol, r.date.day): r.close for r in got} == {k: float(f"{n}.{k[1]:02d}") for k, (_, n) in best.items()} and len(got) == len(best)


def test_a_batch_writes_one_file_a_month(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    series = {f"2024-{m:02d}-{d:02d}": quote(f"{m}.{d}") for m in (1, 2, 3) for d in range(1, 21)}
    rows = [(n, f"S{n}", "2024-04-01T00:00:00", 200, body(series, f"S{n}")) for n in range(12)]
    for some in (rows[:8], rows[8:]):
        payload_frame(spark, some).write.mode("append").parquet(landing)
        assert run_bars_stream(spark, landing, state).count() == 60 * (some[-1][0] + 1)
    folders = read_version(spark, f"{state}/bars").parts
    assert sorted(folders) == ["2024-01", "2024-02", "2024-03"]
    assert all(len(glob.glob(f"{state}/bars/{folder}/*.parquet")) == 1 for folder in folders.values())
