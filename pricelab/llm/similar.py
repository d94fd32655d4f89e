"""Similarity join of texts on their word shingles, with partition signatures.

Two texts link when the Jaccard similarity of their sets of distinct 5-word
shingles is at least 0.8.  Such sets of sizes x and y differ in at most
(x + y) / 9 shingles.  The shingle hashes' domain is cut into parts, and a set
has one signature for each part that it uses: the hash of all its shingles in
that part.  A difference spoils one part at most, so two linked sets share at
least (parts used - allowed differences) signatures.  The number of parts
depends on the size band; a set near the lower end of its band also has the
signatures of the band below, so that any two linkable sets meet in the band of
the smaller one.  Sets under ``SMALL`` shingles get a part for each shingle.

A text goes on only if enough of its signatures occur in other texts too, and
of these it is looked up by its rarest ones alone, as many as the bound needs.
Widespread passages (licences, menus) are thereby never used to pair texts
unless they make up most of them.  To count signatures they are dealt into slots,
as many as there are signatures for, and a worker holds one slot at a time.  The
most common signatures are known beforehand and skip the count, so that none
fills a slot with its texts.  Each look-up group is first linked to its
smallest member; only members that stay apart from it are then paired with the
others, if their parity bits allow a link.  Every pair is checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.links import components
from pricelab.llm.shingles import mix, shingle_sets
from pricelab.llm.texts import tidy
from pricelab.storage import new_run_dir, write_table

#: Linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Sets of fewer shingles have one part for each shingle.
SMALL = 256
#: Up to this many ids (8 bytes each) are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Shingles whose signatures are packed in one go, which bounds a worker's memory.
BLOCK_SHINGLES = 200_000
#: Signatures in a slot and in a task, about.
SLOT_SIGNATURES, TASK_SIGNATURES = 200_000, 5_000_000
#: Common signatures are sought in one of ``ONE_OF`` texts and must be in ``LEAST_SEEN`` of these.
ONE_OF, LEAST_SEEN = 64, 16
#: At most this many common signatures (8 bytes each) are sent to all tasks; any other is in a 100,000th of the entries at most, about.
N_COMMON = 100_000
#: Stands for the number of texts that have a common signature.
_MANY = np.int32(2**31 - 1)

#: Names of the 64-bit words of a set's parity bits.
_PARITY = [f"parity_{k}" for k in range(8)]

_BLOCK = "slot int, sigs binary, docs binary, needs binary, sizes binary, counts binary"
_KINDS = {"sigs": np.uint64, "docs": np.int64, "needs": np.int32, "sizes": np.int32, "counts": np.int32}


def _band(size: int) -> int:
    """Number of leading hash bits that name a part; 64 for a part to each shingle."""
    return 64 if size < SMALL else size.bit_length() - 1


def signatures(own: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """A set's signatures in each of its bands, and how many of them any linked set must share."""
    size = len(own)
    at = _band(size)
    least = -(-size * PERCENT // 100)
    for band in {at, _band(least)} if size else ():
        # The largest linked set is size / 0.8 in the own band, and no larger than this one in the band below.
        spoiled = size // 4 if band == at else 2 * size // 9
        if band == 64:
            sums = own
        else:
            part = own >> np.uint64(64 - band)
            sums = np.add.reduceat(mix(own), np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])))
        yield mix(sums + np.uint64(band * 7919)), max(1, len(sums) - spoiled)


def _fingerprint(own: np.ndarray) -> tuple[int, int]:
    return int(own.sum().astype(np.int64)), int(mix(own).sum().astype(np.int64))


@tidy
def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [(len(own), *_fingerprint(own)) for own in shingle_sets(list(batch["text"]))]
        yield pd.DataFrame(sets, columns=["n_shingles", "key_1", "key_2"]).assign(doc_id=batch["doc_id"].to_numpy())


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second ones and so on: the zeros of small numbers lie together and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(kind).ravel()


def _scatter(fields: dict[str, np.ndarray], by: np.ndarray, slots: int) -> pd.DataFrame:
    """Rows of packed arrays, one for each slot that the values of ``by`` fall into."""
    slot = (mix(by) % np.uint64(slots)).astype(np.int32)
    order = np.argsort(slot, kind="stable")
    cuts = np.flatnonzero(np.diff(slot[order], prepend=-1)) if len(order) else np.zeros(0, dtype=np.int64)
    out = {"slot": slot[order][cuts]}
    for name in _KINDS:
        parts = np.split(fields[name][order], cuts[1:]) if len(order) else []
        out[name] = [_planes(p) for p in parts]
    return pd.DataFrame(out)


def _gather(slot: pd.DataFrame) -> dict[str, np.ndarray]:
    return {name: np.concatenate([_numbers(planes, kind) for planes in slot[name]]) for name, kind in _KINDS.items()}


def _packed(rows: Iterable[tuple[np.ndarray, int, int, int]], slots: int, common: np.ndarray) -> Iterator[pd.DataFrame]:
    """Blocks of one entry a signature, from (signatures, document, least shared, set size).

    Entries go to the slot of their signature to be counted, those of common
    signatures straight to the slot of their document.
    """
    held: list[tuple[np.ndarray, int, int, int]] = []

    def block() -> pd.DataFrame:
        lengths = [len(r[0]) for r in held]
        fields = {"sigs": np.concatenate([r[0] for r in held])}
        for k, name in ((1, "docs"), (2, "needs"), (3, "sizes")):
            fields[name] = np.repeat(np.array([r[k] for r in held], dtype=_KINDS[name]), lengths)
        known = np.isin(fields["sigs"], common)
        fields["counts"] = np.where(known, _MANY, np.int32(0))
        return _scatter(fields, np.where(known, fields["docs"].astype(np.uint64), fields["sigs"]), slots)

    n = 0
    for row in rows:
        held.append(row)
        n += len(row[0])
        if n > BLOCK_SHINGLES:
            yield block()
            held, n = [], 0
    if held:
        yield block()


def _signed(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, int, int, int]]:
    """Signatures of whole texts.  Of equal sets in a batch only the smallest id is kept, as later steps would."""
    batch, seen = batch[batch["doc_id"].notna()].sort_values("doc_id"), set()
    for doc, own in zip(batch["doc_id"], shingle_sets(list(batch["text"])), strict=True):
        if len(own) and (key := _fingerprint(own)) not in seen:
            seen.add(key)
            for sigs, need in signatures(own):
                yield sigs, int(doc), need, len(own)


@tidy
def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every signature with the number of texts in the batch that have it."""
    for batch in batches:
        sigs, n = np.unique(np.concatenate([r[0] for r in _signed(batch)] or [np.zeros(0, dtype=np.uint64)]), return_counts=True)
        yield pd.DataFrame({"sig": sigs.astype(np.int64), "n": n})


def _emit(slots: int, common: np.ndarray):
    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _packed(_signed(batch), slots, common)

    return run


def _reemit(slots: int, common: np.ndarray):
    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["sigs"], batch["doc_id"], batch["need"], batch["size"], strict=True)
            yield from _packed(((np.frombuffer(s, dtype=np.uint64), int(d), int(n), int(z)) for s, d, n, z in rows), slots, common)

    return run


def _count(slots: int):
    """Keep signatures that several sets have, with their number, and send them back by document."""

    def run(slot: pd.DataFrame) -> pd.DataFrame:
        held = _gather(slot)
        order = np.argsort(held["sigs"], kind="stable")
        sigs, given = held["sigs"][order], held["counts"][order]
        first = np.flatnonzero(np.concatenate([[True], sigs[1:] != sigs[:-1]]))
        counts = np.diff(np.append(first, len(sigs)))
        counts = np.maximum(np.repeat(counts, counts).astype(np.int32), given)
        keep = counts > 1
        kept = {name: held[name][order[keep]] for name in _KINDS} | {"counts": counts[keep]}
        return _scatter(kept, kept["docs"].astype(np.uint64), slots)

    return run


def _sets_of(slot: pd.DataFrame) -> Iterator[tuple[dict[str, np.ndarray], int, int]]:
    """Runs of one document's entries, rarest signature first, if they are enough for a link."""
    held = _gather(slot)
    order = np.lexsort((held["sigs"], held["counts"], held["needs"], held["sizes"], held["docs"]))
    held = {name: values[order] for name, values in held.items()}
    new = np.zeros(len(order), dtype=bool)
    for name in ("docs", "sizes", "needs"):
        new |= np.diff(held[name], prepend=held[name][:1] - 1) != 0
    cuts = np.append(np.flatnonzero(new), len(order))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a >= held["needs"][a]:
            yield held, int(a), int(b)


def _regroup(slot: pd.DataFrame) -> pd.DataFrame:
    rows = [(int(h["docs"][a]), int(h["needs"][a]), int(h["sizes"][a]), h["sigs"][a:b].tobytes()) for h, a, b in _sets_of(slot)]
    return pd.DataFrame(rows, columns=["doc_id", "need", "size", "sigs"])


def _rarest(slot: pd.DataFrame) -> pd.DataFrame:
    """The signatures to look a document up by: as many of its rarest as make sure to meet one of any linked set."""
    parts: dict[str, list[np.ndarray]] = {"sigs": [], "docs": [], "sizes": []}
    for h, a, b in _sets_of(slot):
        for name, values in parts.items():
            values.append(h[name][a : b - int(h["needs"][a]) + 1])
    sigs, docs, sizes = (np.concatenate(values or [np.zeros(0, dtype=_KINDS[name])]) for name, values in parts.items())
    return pd.DataFrame({"sig": sigs.astype(np.int64), "doc_id": docs, "size": sizes})


def _shared(blocks: DataFrame, tasks: int, slots: int) -> GroupedData:
    """Entries by slot of their document, holding only signatures that more than one set has."""
    counted = blocks.repartition(tasks, "slot").groupBy("slot").applyInPandas(_count(slots), _BLOCK)
    return counted.repartition(tasks, "slot").groupBy("slot")


def _common_signatures(docs: DataFrame) -> np.ndarray:
    """The most common signatures.  Which ones are found changes no result, only where entries are counted."""
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ONE_OF)) == 0)
    seen = some.mapInPandas(_listed, "sig long, n long").groupBy("sig").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_SEEN)
    return seen.orderBy(F.desc("n"), "sig").limit(N_COMMON).toPandas()["sig"].to_numpy(dtype=np.int64).astype(np.uint64)


def parity(own: np.ndarray) -> np.ndarray:
    """For each of 512 places, whether an odd number of the set's shingles fall there, as 64-bit words.

    Each shingle in only one of two sets changes one bit, so the sets differ in
    at least as many shingles as their parities do in bits.
    """
    odd = np.bincount((mix(own) % np.uint64(64 * len(_PARITY))).astype(np.int64), minlength=64 * len(_PARITY)) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@tidy
def _whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, own in zip(batch["doc_id"], shingle_sets(list(batch["text"])), strict=True):
            yield pd.DataFrame({"doc_id": [doc], "shingles": [own.tobytes()]} | dict(zip(_PARITY, parity(own)[:, None], strict=True)))


@tidy
def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        yield batch.loc[keep, ["a", "b"]]


def _checked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInPandas(_compare, "a long, b long")


def _possible(pairs: DataFrame) -> DataFrame:
    """Distinct pairs whose sizes alone allow a link."""
    fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * PERCENT
    return pairs.where(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _renamed(entries: DataFrame, side: str) -> DataFrame:
    """Entries as one side of a pair: ``doc_id`` becomes ``side`` and other columns end in it."""
    return entries.select([F.col(c).alias(side if c == "doc_id" else f"{c}_{side}") for c in entries.columns])


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Texts that are null or have no word link with nothing.  Equal
    rows get equal results; an id that repeats with different texts links to
    whatever any of its texts links to.  A row without an id gets the component
    of documents with the same shingles, or null.
    """
    spark: SparkSession = documents.sparkSession
    folder = new_run_dir(spark, "similar")
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    described = write_table(docs.mapInPandas(_describe, "n_shingles long, key_1 long, key_2 long, doc_id long"), f"{folder}/described")
    key = ["n_shingles", "key_1", "key_2"]
    firsts = write_table(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(F.min("doc_id").alias("first_id")), f"{folder}/firsts"
    )

    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_SIGNATURES)
    slots = 1 + total // SLOT_SIGNATURES
    common = _common_signatures(docs)
    entries = _shared(docs.mapInPandas(_emit(slots, common), _BLOCK), tasks, slots)
    entries = entries.applyInPandas(_regroup, "doc_id long, need int, size int, sigs binary")
    entries = entries.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    rare = write_table(
        _shared(entries.mapInPandas(_reemit(slots, common), _BLOCK), tasks, slots).applyInPandas(_rarest, "sig long, doc_id long, size int"),
        f"{folder}/rare",
    )

    suspects = write_table(rare.select("doc_id").distinct(), f"{folder}/suspects")
    picked = F.broadcast(suspects) if suspects.count() <= BROADCAST_IDS else suspects
    sets = write_table(
        docs.join(picked, "doc_id", "left_semi").mapInPandas(_whole_sets, ", ".join(["doc_id long, shingles binary", *(f"{c} long" for c in _PARITY)])), f"{folder}/sets"
    )

    heads = rare.groupBy("sig").agg(F.min(F.struct("doc_id", "size")).alias("head"), F.count("*").alias("n")).where("n > 1")
    heads = heads.select("sig", F.col("head.doc_id").alias("a"), F.col("head.size").alias("size_a"))
    stars = heads.join(rare.select("sig", F.col("doc_id").alias("b"), F.col("size").alias("size_b")), "sig").where("a <> b")
    links = write_table(_checked(_possible(stars), sets), f"{folder}/links-0")

    part = components(links)
    placed = write_table(
        rare.join(part.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "sig", "doc_id", "size", F.coalesce("component", "doc_id").alias("part")
        ),
        f"{folder}/placed",
    )
    main = placed.groupBy("sig").agg(F.min(F.struct("doc_id", "part")).alias("head"), F.min("part").alias("lo"), F.max("part").alias("hi"))
    apart = placed.join(main.where("lo <> hi").select("sig", F.col("head.part").alias("main")), "sig")
    bits = sets.select("doc_id", *_PARITY)
    strays = _renamed(apart.where("part <> main").drop("main").join(bits, "doc_id"), "a")
    others = _renamed(apart.drop("main").join(bits, "doc_id"), "b")
    sized = F.expr(f"least(size_a, size_b) * 100 >= greatest(size_a, size_b) * {PERCENT}")
    changed = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _PARITY), F.lit(0))
    close = changed * (100 + PERCENT) <= (F.col("size_a") + F.col("size_b")) * (100 - PERCENT)
    rest = strays.join(others, (F.col("sig_a") == F.col("sig_b")) & (F.col("part_a") != F.col("part_b")) & sized & close)
    rest = _possible(rest).join(_possible(stars), ["a", "b"], "left_anti")
    links = links.union(write_table(_checked(rest, sets), f"{folder}/links-1"))

    groups = firsts.join(components(links).withColumnRenamed("node", "first_id"), "first_id", "left")
    groups = groups.select(*key, F.coalesce("component", "first_id").alias("component_id"))
    return described.join(groups, key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest id.

    Columns are left as they are.  Rows without an id are kept; of rows that
    repeat the kept id, all are kept.
    """
    groups = similar_groups(documents, id_col, text_col)
    drop = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return documents.join(drop, documents[id_col].cast("long") == drop["__dropped"], "left_anti")
