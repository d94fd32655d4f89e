"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are scaled and given one more component so that the largest inner
product is the smallest distance on the unit sphere.  Centroids are fitted on a
bounded sample; every vector joins the lists of all centroids about as near as
its nearest.  A query is compared with all centroids and reads every list that
is not much farther than the nearest; how many these are depends on the data
alone, so recall holds as the table grows.  The nearest list is read first;
from the others only vectors come back that are as good as its k-th best.  Lists
are cut into parts of bounded size, and queries of one list too, so no list or
cluster of equal vectors falls to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.storage import new_run_dir, write_table

#: Vectors that the centroids are fitted on, at most; every vector is indexed.
SAMPLE = 20_000
#: Intended vectors a list, and most lists.
LIST_SIZE = 400
MOST_LISTS = 2_000
#: A vector joins lists up to this many times as far as its nearest centroid, at most COPIES of them.
BOUNDARY, COPIES = 1.1, 4
#: A query looks into all lists up to this many times as far as the nearest.
PRUNE = 1.25
#: Vectors and queries that meet in one group, about.
PART, BLOCK = 2_000, 1_000


class Centroids:
    """Unit centroids of the posting lists."""

    def __init__(self, sample: np.ndarray, count: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.points = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
        for _ in range(12):
            near = np.argmax(sample @ self.points.T, axis=1)
            total = np.zeros_like(self.points)
            np.add.at(total, near, sample)
            size = np.linalg.norm(total, axis=1, keepdims=True)
            self.points = np.where(size > 0, total / np.maximum(size, 1e-12), self.points)
        self.usual = float(np.median(self.distance((sample @ self.points.T).max(axis=1))))

    @staticmethod
    def distance(products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * products, 1e-12))

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and lists: each vector's nearest list and others at its boundary.

        A list is left out if its centroid is nearer to that of a chosen list than
        to the vector: queries that read the one then mostly read the other too.
        """
        far = self.distance(vectors @ self.points.T)
        order = np.argsort(far, axis=1, kind="stable")[:, :COPIES]
        own = np.take_along_axis(far, order, axis=1)
        keep = own <= BOUNDARY * own[:, :1]
        for j in range(1, order.shape[1]):
            for i in range(j):
                apart = self.distance(np.einsum("nd,nd->n", self.points[order[:, i]], self.points[order[:, j]]))
                keep[:, j] &= ~(keep[:, i] & (apart < own[:, j]))
        row, k = np.nonzero(keep)
        return row, order[row, k]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and lists: every list up to PRUNE times as far from a query as its nearest, however many they are.

        A query that lies on a centroid counts as far from it as vectors usually
        are, else it would read that list alone.
        """
        far = self.distance(queries @ self.points.T)
        return np.nonzero(far <= PRUNE * np.maximum(far.min(axis=1, keepdims=True), self.usual))


def _unit(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Scaled into the unit ball and lifted onto the sphere."""
    scaled = vectors / longest
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])


def _assign(index: Centroids, longest: float, queries: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"].to_numpy()).astype(float)
            if queries:
                unit = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros((len(vectors), 1))])
                row, lists = index.near(unit)
                first = lists == np.argmax(unit @ index.points.T, axis=1)[row]
            else:
                row, lists = index.lists_of(_unit(vectors, longest))
                first = np.zeros(len(row), dtype=bool)
            ids = batch["id"].to_numpy()
            for a in range(0, len(row), 20_000):
                some = slice(a, a + 20_000)
                yield pd.DataFrame({"list": lists[some], "id": ids[row[some]], "vector": [batch["vector"].iloc[r] for r in row[some]], "first": first[some]})

    return run


def _meet(k: int):
    """The ``k`` best vectors of a part of a list for each query, if they reach its score ``least``."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype=float)})
        if not len(vectors) or not len(queries):
            return empty
        vectors = vectors.sort_values("id", kind="stable")
        ids, members = vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(float)
        out = [empty]
        for a in range(0, len(queries), 200):
            some = queries.iloc[a : a + 200]
            # einsum adds up every pair in the same order, so equal vectors tie exactly.
            scores = np.einsum("ij,kj->ik", np.stack(some["vector"].to_numpy()).astype(float), members)
            scores[some["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            top = np.take_along_axis(scores, best, axis=1)
            row, col = np.nonzero(np.isfinite(top) & (top >= some["least"].to_numpy()[:, None]))
            out.append(pd.DataFrame({"query_id": some["id"].to_numpy()[row], "vec_id": ids[best[row, col]], "score": top[row, col]}))
        return pd.concat(out)

    return run


def _read(lists: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the best vectors in the lists that ``asked`` names."""
    parts = lists.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    blocks = asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cut = F.broadcast(parts.join(blocks, "list"))  # at most MOST_LISTS rows
    own_part, own_block = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    left = lists.join(cut, "list").select("list", own_part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "vector")
    right = asked.join(cut, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), own_block.alias("block"), "id", "vector", "least")
    key = ["list", "part", "block"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_meet(k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best; a vector found in several lists counts once."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(embeddings: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``queries`` holds, its ``k`` nearest other rows found.

    Ties go to the smaller id.  Rows without an id, and vectors that are null,
    zero, hold null or non-finite components or have another length than most,
    take no part.  Rows that repeat an id with the same vector count once.
    """
    spark: SparkSession = embeddings.sparkSession
    folder = new_run_dir(spark, "nearest")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.max("norm").alias("longest")).orderBy(F.desc("n"), "d").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sizes.d)

    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()
    sample = _unit(np.stack(drawn["vector"].to_numpy()).astype(float), sizes.longest)
    index = Centroids(sample, max(1, min(MOST_LISTS, -(-sizes.n // LIST_SIZE))))

    listed = "list int, id long, vector array<double>, first boolean"
    lists = write_table(rows.select("id", "vector").mapInPandas(_assign(index, sizes.longest, False), listed), f"{folder}/lists")
    asked = write_table(rows.where("asks").select("id", "vector").mapInPandas(_assign(index, sizes.longest, True), listed), f"{folder}/asked")
    anything = F.lit(float("-inf"))
    near = write_table(_best(_read(lists, asked.where("first").withColumn("least", anything), k), k), f"{folder}/near")
    least = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    others = asked.where("NOT first").join(least, "id", "left").withColumn("least", F.coalesce("least", anything))
    return _best(near.drop("rank").union(_read(lists, others, k)), k)
