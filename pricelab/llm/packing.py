"""Pack tokenized texts into as few training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled.  Its
configuration linear program (how often to use each way of filling a sequence)
is solved by multiplicative weights: lengths still short of their count gain
weight, and a knapsack over the room of a sequence finds the filling of most
weight.  The solution is rounded down, and the pieces left over go best-fit
into free room.  Spark ranks the pieces of each length and looks up their
places, so the driver holds no more than the histogram and the fillings.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.llm.texts import tidy
from pricelab.llm.tokens import word_tokens
from pricelab.storage import new_run_dir, write_table

ROOM = 2048
#: Knapsacks solved for the linear program at most (each uses up one length or more), and fillings taken from each.
STEPS = ROOM
PRICED = 64
#: Pieces of each length that the linear program leaves to best fit, to close gaps with.
HELD_BACK = 30
#: Texts of a batch that are Python strings at the same time.
TEXTS = 500

_PIECES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "task": pa.int32(), "nth": pa.int64()}


def _knapsack(worth: np.ndarray, lengths: np.ndarray, room: int) -> np.ndarray:
    """For each amount of room, the place of the length to put in next for the most worth, or -1 to leave one unit free."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for size in range(int(lengths[0]), room + 1):
        usable = np.searchsorted(lengths, size, side="right")
        values = best[size - lengths[:usable]] + worth[:usable]
        k = int(np.argmax(values))
        best[size] = best[size - 1]
        if values[k] > best[size]:
            best[size], last[size] = values[k], k
    return last


def _filling(last: np.ndarray, lengths: np.ndarray, first: int, room: int) -> Counter:
    """The most worthwhile filling that contains the length at place ``first``."""
    filling = Counter({first: 1})
    size = room - int(lengths[first])
    while size > 0:
        if last[size] < 0:
            size -= 1
        else:
            filling[int(last[size])] += 1
            size -= int(lengths[last[size]])
    return filling


def fractional_fillings(counts: dict[int, int], room: int = ROOM, steps: int = STEPS) -> list[tuple[Counter, float]]:
    """Fillings with how often to use each, covering about every count, by multiplicative weights."""
    lengths = np.array(sorted(counts), dtype=np.int64)
    wanted = np.array([counts[n] for n in lengths], dtype=float)
    open_ = wanted.copy()
    # A length's weight starts at its share of a sequence, its dual value if all room were used.
    weight = lengths / room
    used: dict[tuple, float] = {}
    for _ in range(steps):
        some = np.flatnonzero(open_ > 1e-6 * wanted)
        if not len(some):
            break
        last = _knapsack(weight[some], lengths[some], room)
        for first in np.argsort(-(open_ * lengths)[some], kind="stable")[:PRICED]:
            filling = {int(some[k]): n for k, n in _filling(last, lengths[some], int(first), room).items()}
            times = min(open_[k] / n for k, n in filling.items())
            if times > 0:
                key = tuple(sorted((int(lengths[k]), n) for k, n in filling.items()))
                used[key] = used.get(key, 0.0) + times
                for k, n in filling.items():
                    open_[k] -= n * times
                    weight[k] *= 1 - 0.1 * min(1.0, n * times / wanted[k])
        # Weights are relative to those of all lengths; what is still short gains.
        weight *= (lengths / room).sum() / weight.sum()
    return [(Counter(dict(key)), times) for key, times in used.items()]


def fill_sequences(counts: dict[int, int], room: int = ROOM) -> list[tuple[list[int], int]]:
    """(lengths in order of place, number of such sequences), together holding each length as often as counted."""
    left = Counter({n: c for n, c in counts.items() if c > 0})
    plan = [([room], left.pop(room))] if left.get(room) else []
    common = {n: c - HELD_BACK for n, c in left.items() if c > HELD_BACK}
    for filling, times in fractional_fillings(common, room) if common else []:
        times = int(min([times, *(left[n] // k for n, k in filling.items())]))
        if times > 0:
            left.subtract({n: k * times for n, k in filling.items()})
            plan.append((sorted(filling.elements(), reverse=True), times))
    # One sequence of each kind with free room may take pieces that are left over.
    opened: list[tuple[int, int]] = []
    single: list[list[int]] = []
    for lengths, times in [p for p in plan if sum(p[0]) < room]:
        plan.remove((lengths, times))
        if times > 1:
            plan.append((lengths, times - 1))
        insort(opened, (room - sum(lengths), len(single)))
        single.append(list(lengths))
    for n in sorted(left, reverse=True):
        for _ in range(left[n]):
            k = bisect_left(opened, (n, -1))
            free, at = opened.pop(k) if k < len(opened) else (room, len(single))
            if at == len(single):
                single.append([])
            single[at].append(n)
            if free > n:
                insort(opened, (free - n, at))
    return plan + [(lengths, 1) for lengths in single]


def _pieces(definition: str, end_id: int, room: int):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                some, rows = batch.slice(first, TEXTS), []
                for doc, ids in zip(some["doc_id"].to_pylist(), word_tokens(definition).encode(some["text"].to_pylist()), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for k, start in enumerate(range(0, len(ids), room)):
                        own = ids[start : start + room]
                        rows.append((doc, k, start, len(own), zlib.crc32(own.tobytes()), task, seen[len(own)]))
                        seen[len(own)] += 1
                columns = zip(zip(*rows, strict=True), _PIECES.values(), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], names=list(_PIECES))

    return run


def _place(plan: list[tuple[list[int], int]]):
    """Looks up the sequence and the place in it of the n-th piece of a length."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    first = 0
    for lengths, times in plan:
        at = 0
        for n in lengths:
            slots.setdefault(n, []).append((taken[n], first, at))
            taken[n] += times
            at += n
        first += times
    tables = {n: np.array(rows, dtype=np.int64) for n, rows in slots.items()}

    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            ranks = batch["nth"].to_numpy()
            for n, rows in batch.groupby("length").indices.items():
                table = tables[n]
                k = np.searchsorted(table[:, 0], ranks[rows], side="right") - 1
                sequence[rows] = table[k, 1] + ranks[rows] - table[k, 0]
                offset[rows] = table[k, 2]
            yield batch.drop(columns="nth").assign(sequence_id=sequence, offset=offset)

    return run


def pack(documents: DataFrame, tokenizer: str, end_id: int = 0, room: int = ROOM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each text goes: one row a piece.

    ``tokenizer`` is the definition of a tokenizer, as text.  A text's ids are
    followed by ``end_id``; only longer ones are cut, every ``room`` ids.  Null
    and empty texts are the end id alone.  Every row is packed, repeated rows too.
    """
    spark: SparkSession = documents.sparkSession
    folder = new_run_dir(spark, "packing")
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    pieces = write_table(docs.mapInArrow(_pieces(tokenizer, end_id, room), schema), f"{folder}/pieces")

    by_task = write_table(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), f"{folder}/counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # At most one row for each length up to the room of a sequence.
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    ranked = pieces.join(starts, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("nth"))
    out = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInPandas(_place(fill_sequences(counts, room)), out)
