"""Find and remove benchmark passages in training texts, with built-in Spark functions only.

A window is ten consecutive words of a benchmark item, or a whole item of
fewer.  A window of m words holds a run of (m + 1) // 2 words that starts at a
multiple of that length wherever the window lies, so a first pass looks up only
such runs, a fifth of all positions.  Texts with a run in common are then
searched for whole windows, word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.texts import TEXT_KEY, ascii_lower, small_side, text_key
from pricelab.storage import new_run_dir, write_table

WINDOW_WORDS = 10
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """ASCII letters in lower case, digits and all characters beyond ASCII make words."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), _BREAK), "")


def _runs(length: int, step: int, make) -> Column:
    """``make(first word's place from 0, the words)`` for every ``step``-th run of ``length`` words."""
    places = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length, F.lit(step)))
    return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: make(i, F.slice("words", i + 1, length)))


def contamination(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row for each row of ``documents``, with the benchmark windows that it holds.

    Columns: the id, ``n_words``, ``n_hit`` (words inside windows), ``items``
    (sorted distinct ids as text of items with a window here), ``spans`` (first
    word and end of every stretch of hit words), and the text's key.  Null texts
    have no words.  Items without words have no window; windows of items without
    an id count as hits but name no item.
    """
    spark: SparkSession = documents.sparkSession
    folder = new_run_dir(spark, "contamination")
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("n", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    places = F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)
    windows = items.select("item", "n", F.explode(F.transform(places, lambda i: F.slice("words", i, F.col("n")))).alias("words"))
    windows = write_table(windows.select("n", "item", "words", F.concat_ws(" ", "words").alias("window")).distinct(), f"{folder}/windows")
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())
    probes = sorted({(n + 1) // 2 for n in lengths})

    scanned = docs.select("doc_id", *text_key(F.col("text")), _words(F.col("text")).alias("words"))
    if probes:
        of_length = [
            windows.where(((F.col("n") + 1) / 2).cast("int") == k).select(F.explode(_runs(k, 1, lambda i, w: F.xxhash64(w))).alias("run"))
            for k in probes
        ]
        known = of_length[0]
        for more in of_length[1:]:
            known = known.union(more)
        known = small_side(write_table(known.distinct().withColumn("known", F.lit(True)), f"{folder}/runs"))
        runs = F.concat(*[_runs(k, k, lambda i, w: F.xxhash64(w)) for k in probes])
        # Rows are numbered before their runs are spread out, so that each stays one row.
        numbered = scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", *TEXT_KEY, F.size("words").alias("n_words"), runs.alias("runs"))
        seen = numbered.select("row", "doc_id", *TEXT_KEY, "n_words", F.explode_outer("runs").alias("run"))
        scanned = (
            seen.join(known, "run", "left")
            .groupBy("row", "doc_id", *TEXT_KEY, "n_words")
            .agg(F.coalesce(F.bool_or("known"), F.lit(False)).alias("possible"))
        )
    else:
        scanned = scanned.select("doc_id", *TEXT_KEY, F.size("words").alias("n_words"), F.lit(False).alias("possible"))
    scanned = write_table(scanned, f"{folder}/scanned")

    possible = small_side(write_table(scanned.where("possible").select(*TEXT_KEY).distinct(), f"{folder}/possible"))
    chosen = docs.select(*text_key(F.col("text")), "text").join(possible, TEXT_KEY, "left_semi")
    chosen = chosen.select(*TEXT_KEY, _words(F.col("text")).alias("words"))
    hits = [
        _runs(n, 1, lambda i, w, n=n: F.struct(i.alias("start"), (i + n).alias("end"), F.concat_ws(" ", w).alias("window"))) for n in lengths
    ] or [F.array().cast("array<struct<start:int,end:int,window:string>>")]
    names = small_side(write_table(windows.groupBy("window").agg(F.collect_set("item").alias("named")), f"{folder}/names"))
    found = (
        chosen.select(*TEXT_KEY, F.inline(F.concat(*hits)))
        .join(names, "window")
        .groupBy(*TEXT_KEY)
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("hits"), F.collect_set("named").alias("named"))
    )
    joined = F.aggregate(
        "hits",
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, h: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= h["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], h["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(h))),
    )
    found = found.select(*TEXT_KEY, joined.alias("spans"), F.array_sort(F.array_distinct(F.flatten("named"))).alias("items"))
    out = scanned.select("doc_id", *TEXT_KEY, "n_words").join(found, TEXT_KEY, "left")
    return out.select(
        F.col("doc_id").alias(id_col),
        *TEXT_KEY,
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, spans_only: bool = False, text_col: str = "text", id_col: str = "doc_id", item_col: str = "item_id"
) -> DataFrame:
    """``documents`` without rows that hold a benchmark window, or without the hit words alone.

    With ``spans_only`` every row stays and loses its hit words, each with what
    separates it from the next word.  Columns are left as they are.
    """
    report = contamination(documents, benchmark, id_col, text_col, item_col).where("n_hit > 0").select(*TEXT_KEY, F.col("spans").alias("__spans"))
    hit = small_side(write_table(report.dropDuplicates(TEXT_KEY), new_run_dir(documents.sparkSession, "contaminated")))
    keyed = [k.alias(f"__{name}") for k, name in zip(text_key(F.col(text_col).cast("string")), TEXT_KEY, strict=True)]
    rows = documents.select("*", *keyed)
    same = [rows[f"__{name}"] == hit[name] for name in TEXT_KEY]
    if not spans_only:
        return rows.join(hit, same, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    text = F.col(text_col).cast("string")
    pieces = F.zip_with(
        F.regexp_extract_all(text, F.lit(word), F.lit(0)),
        F.slice(F.split(text, word, -1), 2, F.greatest(F.size(F.split(text, word, -1)) - 1, F.lit(0))),
        lambda w, gap: F.concat(w, gap),
    )
    left = F.filter(pieces, lambda _, i: ~F.exists("__spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    cleaned = F.when(F.col("__spans").isNull(), text).otherwise(F.concat(F.split(text, word, 2)[0], F.array_join(left, "")))
    joined = rows.join(hit, same, "left")
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in documents.columns])
