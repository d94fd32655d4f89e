"""Helpers shared by the text operators: keys of whole texts, picking rows by key, and memory of Python workers."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.storage import new_run_dir, write_table

#: Tables of up to this many bytes, written as JSON, are broadcast to pick rows; larger ones are joined by a shuffle.
BROADCAST_BYTES = 100_000_000

#: Names of the two columns that identify a text by 96 bits of hash.
TEXT_KEY = ["text_key_1", "text_key_2"]


Batch = TypeVar("Batch")


def release_memory() -> None:
    """Return memory that this process has freed to the system: that of Arrow, and that of NumPy and Python where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[Batch]], Iterator[Batch]]) -> Callable[[Iterator[Batch]], Iterator[Batch]]:
    """``run``, a function for ``mapInPandas`` or ``mapInArrow``, which then gives the freed memory of its batches back at the end of a task.

    A Python worker waits for further tasks and would hold that memory meanwhile,
    beside whatever else its executor does.
    """

    @wraps(run)
    def tidied(batches: Iterator[Batch]) -> Iterator[Batch]:
        yield from run(batches)
        release_memory()

    return tidied


def text_key(text: Column) -> list[Column]:
    """Two hashes that stand for a whole text, so that equal texts are worked on once."""
    return [F.xxhash64(text).alias(TEXT_KEY[0]), F.hash(text).alias(TEXT_KEY[1])]


def small_side(keys: DataFrame) -> DataFrame:
    """``keys`` (a written table) with a broadcast hint if all its values, arrays included, are small enough for one."""
    size = keys.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(keys) if size <= BROADCAST_BYTES else keys


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and all else as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike("[^\\x00-\\x7F]"), F.translate(text, upper, upper.lower())).otherwise(F.lower(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, size: int, learn_from: Column | None = None, id_col: str = "doc_id") -> DataFrame:
    """``text, label`` of at most ``size`` labelled rows of ``docs`` (``doc_id``, ``text``), as a written table.

    Ids are drawn by their hash, so the sample is spread over all labels and the
    same on every run.  Rows of ``labels`` without a label are left out.
    """
    known = labels.where(learn_from) if learn_from is not None else labels
    known = known.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    rows = docs.join(F.broadcast(drawn), "doc_id").select("text", "label")
    return write_table(rows, new_run_dir(docs.sparkSession, "labelled"))
