"""Token ids in seekable compressed files.

A file is a row of independent zstandard frames, each holding the ids of some
texts as little-endian unsigned 32-bit integers.  One more frame lists the
texts: id, number of tokens, frame.  A skippable frame at the end is the seek
table: compressed size, size and checksum of every frame, in the layout of the
public "zstd seekable format", so other readers of that format can use it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.llm.tokens import word_tokens
from pricelab.storage import new_run_dir, write_table

#: Tokens after which a frame is closed.
FRAME_TOKENS = 1 << 17
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("frame", "<i8"), ("null_id", "<i8")])


class TokenFileWriter:
    """Writes texts' ids to an open binary file, in the order given."""

    def __init__(self, out):
        self._out, self._table, self._index = out, [], []
        self._held: list[np.ndarray] = []
        self._size = 0

    def _frame(self, data: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self._out.write(packed)
        self._table.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def _flush(self) -> None:
        if self._held:
            self._frame(np.concatenate(self._held).tobytes())
            self._held, self._size = [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if self._size and self._size + len(ids) > FRAME_TOKENS:
            self._flush()
        self._index.append((doc_id or 0, len(ids), len(self._table), doc_id is None))
        self._held.append(ids.astype("<u4"))
        self._size += len(ids)

    def finish(self) -> None:
        self._flush()
        self._frame(np.array(self._index, dtype=_INDEX).tobytes())
        table = b"".join(self._table) + struct.pack("<IBI", len(self._table), 0x80, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Reads single texts; only the frames that hold them are read and decompressed."""

    def __init__(self, source):
        self._in = source
        source.seek(0, 2)
        end = source.tell()
        source.seek(end - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(end - 9 - 12 * frames)
        self._table = np.frombuffer(source.read(12 * frames), dtype="<u4").reshape(-1, 3).astype(np.int64)
        self._at = np.cumsum(self._table[:, 0]) - self._table[:, 0]
        self.index = np.frombuffer(self._frame(frames - 1), dtype=_INDEX)
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0, dtype="<u4"))
        n = self.index["n_tokens"]
        before = np.cumsum(n) - n
        first = np.searchsorted(self.index["frame"], self.index["frame"])
        self._offset = before - before[first] if len(n) else before

    def _frame(self, k: int) -> bytes:
        packed, size, check = self._table[k]
        self._in.seek(int(self._at[k]))
        data = zstandard.ZstdDecompressor().decompress(self._in.read(int(packed)), max_output_size=int(size)) if size else b""
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        return data

    def ids(self, place: int) -> np.ndarray:
        """The ids of the text at ``place`` in the file's order."""
        frame = int(self.index["frame"][place])
        if self._last[0] != frame:
            self._last = (frame, np.frombuffer(self._frame(frame), dtype="<u4"))
        at = int(self._offset[place])
        return self._last[1][at : at + int(self.index["n_tokens"][place])]

    def find(self, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
        """The ids of the texts with these document ids, as far as the file has them."""
        wanted = set(doc_ids)
        return {int(d): self.ids(k) for k, d in enumerate(self.index["doc_id"]) if int(d) in wanted and not self.index["null_id"][k]}


def _write(folder: str, definition: str, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        # A task that is run again writes another file; only files of tasks that ended well are listed.
        part = TaskContext.get().partitionId()
        name = f"{path}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
        total = 0
        with store.open_output_stream(name, compression=None) as out:
            writer = TokenFileWriter(out)
            for batch in batches:
                for doc, ids in zip(batch["doc_id"], word_tokens(definition).encode(list(batch["text"])), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    writer.add(None if pd.isna(doc) else int(doc), ids)
                    total += len(ids)
            writer.finish()
        yield pd.DataFrame({"part": [part], "file": [name], "n_tokens": [total]})

    return run


def store_uri(folder: str) -> str:
    """``file:/x`` and ``/x`` as ``file:///x``; other addresses as they are."""
    path = folder.removeprefix("file:")
    return "file:///" + path.lstrip("/") if path.startswith("/") else folder


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every text's ids, each followed by ``end_id``, in ascending order of document id to files in ``folder``.

    Returns the list of files, in order: ``part, file, n_tokens`` and ``start``,
    the number of ids in files before.  Null texts are empty; rows without an id
    come first; rows that repeat an id stand next to each other.
    """
    spark: SparkSession = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    files = write_table(ordered.mapInPandas(_write(store_uri(folder), tokenizer, end_id), "part int, file string, n_tokens long"), new_run_dir(spark, "token-files"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("part", "file", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def _read(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"], strict=True):
                with store.open_input_file(name) as source:
                    reader = TokenFileReader(source)
                    n = reader.index["n_tokens"]
                    for a in range(0, len(n), 5000):
                        rows = range(a, min(a + 5000, len(n)))
                        out = pd.DataFrame({"doc_id": reader.index["doc_id"][a : rows.stop], "n_tokens": n[a : rows.stop]})
                        out["doc_id"] = out["doc_id"].astype("Int64").mask(reader.index["null_id"][a : rows.stop] == 1)
                        out["start"] = start + np.cumsum(n)[a : rows.stop] - n[a : rows.stop]
                        out["ids_crc32"] = [zlib.crc32(reader.ids(k).tobytes()) for k in rows]
                        yield out[["doc_id", "start", "n_tokens", "ids_crc32"]]

    return run


def token_digests(files: DataFrame, folder: str) -> DataFrame:
    """Read listed files back: one row a text with its place among all ids, number of ids and their crc32."""
    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInPandas(_read(store_uri(folder)), "doc_id long, start long, n_tokens long, ids_crc32 long")
