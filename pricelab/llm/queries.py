"""The text operators applied to whole tables: each function takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm import archive, decontaminate, divergence, extract, language, nearest, negatives, packing, personal, quality, similar, tokenfile, tokens, toxicity
from pricelab.storage import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """The remainder by which documents are held out of a fit."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and the smallest id of its group of near duplicates."""
    return similar.similar_groups(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is covered by benchmark windows, and by which items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts of personal data by kind, and where all of it is."""
    found = personal.with_personal_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in personal.KINDS]
    fixed = F.filter("spans", lambda s: s["kind"] != personal.CONTEXT)
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of four fifths of the documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = toxicity.toxicity_scores(docs, labels, _remainder(5) != 0)
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokens.tokenizer_definition())


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels of two thirds of the documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = quality.quality_scores(docs, labels, _remainder(3) != 1)
    return scores.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    found = language.predict_language(_table(spark, data_dir, "documents"), _remainder(4) != 2)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files and report what reading them back gives."""
    folder = new_run_dir(spark, "token-ids")
    files = tokenfile.write_token_files(_table(spark, data_dir, "documents"), tokens.tokenizer_definition(), 1, folder)
    return tokenfile.token_digests(files, folder)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract.main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return divergence.divergence(_table(spark, data_dir, "documents"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for the 5 nearest positives of every fiftieth vector.

    Components become whole numbers of 256ths, so that products are exact.  Every
    seventh label is moved on by one, which gives close vectors different labels.
    """
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
    )
    return negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to an archive and report what reading it back gives."""
    folder = new_run_dir(spark, "archive")
    archive.write_archive(_table(spark, data_dir, "pages"), folder)
    return archive.read_archive(spark, folder).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
