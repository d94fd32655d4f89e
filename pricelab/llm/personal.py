"""Personal data in texts, found with built-in Spark functions only.

Fixed patterns find e-mail addresses, IPv4 addresses, card and phone numbers.
These seed a search for identifiers of unknown form: the two words before a
seed are a lexical pattern, and other identifier-like tokens after the same
words are instances of it.  Patterns and instances score each other in a few
steps over the corpus-wide graph, and instances that reliable patterns lead to
are reported as ``context`` spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelab.llm.texts import TEXT_KEY, small_side, text_key
from pricelab.storage import new_run_dir, write_table

#: Regular expressions by kind.  Look-behinds and possessive repeats only save retries inside a run.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CONTEXT = "context"
_IDENTIFIER = r"(?<![A-Za-z0-9._@+-])(?=[A-Za-z._@+-]*+[0-9])[A-Za-z0-9._@+-]{5,}(?<=[A-Za-z0-9])"

#: A pattern counts from this many distinct seeds on.
LEAST_SEEDS = 5
#: Patterns and instances are trusted from this score on.
TRUSTED = 0.75
STEPS = 3
#: Characters before a match in which its two words of context are looked for.
CONTEXT_CHARS = 80
#: So many matches of one kind, with what separates them, fill these characters: the shortest take three.
_MATCHES_BEFORE = 27


def _matches(kind: str, pattern: str) -> Column:
    """All matches in ``text`` with the length of the text since the match before."""
    needs = F.col("text").contains("@") if kind == "email" else F.col("text").contains("+") if kind == "phone" else F.lit(True)
    parts = F.zip_with(
        F.split("text", pattern, -1),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")),
    )
    numbered = F.transform(
        F.filter(parts, lambda p: p["hit"].isNotNull()),
        lambda p, i: F.struct(F.lit(kind).alias("kind"), i.alias("place"), p["gap"].alias("gap"), p["hit"].alias("hit"), p["before"].alias("before")),
    )
    return F.when(needs, numbered).otherwise(F.array().cast("array<struct<kind:string,place:int,gap:int,hit:string,before:string>>"))


def _valid() -> Column:
    digits = F.regexp_replace("hit", "[^0-9]", "")
    small = F.forall(F.split("hit", r"\."), lambda p: F.ltrim(p, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(F.lit(True))
    )


def _discovered(mentions: DataFrame, folder: str) -> DataFrame:
    """Identifiers that trusted patterns lead to, from mentions (kind, hit, before)."""
    words = F.regexp_extract("before", r"(\S+\s+\S+\s*)$", 1)
    # Identifiers in the context differ from record to record, so each counts as the same word.
    pattern = F.regexp_replace(F.regexp_replace(F.lower(words), r"[^\s0-9@]*+[0-9@]\S*+", "0"), r"\s+", " ")
    edges = mentions.select(pattern.alias("pattern"), F.col("hit").alias("instance"), (F.col("kind") != CONTEXT).cast("int").alias("seed"))
    edges = edges.where("pattern <> ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    useful = edges.groupBy("pattern").agg(F.sum("seed").alias("seeds"), F.count("*").alias("size")).where(f"seeds >= {LEAST_SEEDS} AND size > seeds")
    edges = write_table(edges.join(useful.select("pattern", "size"), "pattern"), f"{folder}/edges")
    scores = edges.groupBy("instance").agg(F.max("seed").cast("double").alias("score"))
    for step in range(STEPS):
        patterns = edges.join(scores, "instance").groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"))
        doubt = F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9))))
        found = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("seed").alias("seed"), (1 - F.exp(doubt)).alias("score"))
        scores = found.select("instance", F.when(F.col("seed") == 1, 1.0).otherwise(F.col("score")).alias("score"), "seed")
        scores = write_table(scores, f"{folder}/scores-{step}")
    return scores.where(f"seed = 0 AND score >= {TRUSTED}").select(F.col("instance").alias("hit"))


def personal_spans(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Spans of personal data by text: the text's key and ``spans``, an array of (start, rank, kind, end).

    Only texts with a span are listed, each once.  Places count code points from
    0, ends are exclusive; ``rank`` orders kinds at one start.  Fixed kinds may
    overlap one another; ``context`` spans overlap none of them.
    """
    spark: SparkSession = documents.sparkSession
    folder = new_run_dir(spark, "personal")
    texts = documents.select(F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    kinds = KINDS | {CONTEXT: _IDENTIFIER}
    marked = texts.select(*text_key(F.col("text")), F.concat(*[_matches(k, p) for k, p in kinds.items()]).alias("found"))
    marked = marked.where(F.size("found") > 0).groupBy(*TEXT_KEY).agg(F.first("found").alias("found"))
    marked = write_table(marked, f"{folder}/marked").select(*TEXT_KEY, F.inline("found"))
    in_text = Window.partitionBy(*TEXT_KEY, "kind").orderBy("place")
    ends = F.sum(F.col("gap") + F.length("hit")).over(in_text)
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int")
    # The text before a match goes on past earlier matches of its kind.
    earlier = F.collect_list(F.right(F.concat("before", "hit"), F.lit(CONTEXT_CHARS))).over(in_text.rowsBetween(-_MATCHES_BEFORE, -1))
    before = F.right(F.concat(F.array_join(earlier, ""), F.col("before")), F.lit(CONTEXT_CHARS))
    placed = marked.select("*", ends.alias("end"), before.alias("__before")).drop("before").withColumnRenamed("__before", "before").where(_valid())
    placed = write_table(
        placed.select(*TEXT_KEY, (F.col("end") - F.length("hit")).alias("start"), rank.alias("rank"), "kind", "end", "hit", "before"), f"{folder}/placed"
    )

    fixed = placed.where(F.col("kind") != CONTEXT)
    latest = F.max(F.when(F.col("kind") != CONTEXT, F.col("end")))
    earliest = F.min(F.when(F.col("kind") != CONTEXT, F.col("start")))
    by_start = Window.partitionBy(*TEXT_KEY).orderBy("start")
    free = placed.withColumn("past", latest.over(by_start.rangeBetween(Window.unboundedPreceding, 0)))
    free = free.withColumn("next", earliest.over(by_start.rangeBetween(0, Window.unboundedFollowing)))
    free = free.where((F.col("kind") == CONTEXT) & (F.coalesce("past", F.lit(0)) <= F.col("start")) & (F.coalesce("next", F.col("end")) >= F.col("end")))
    free = write_table(free.drop("past", "next"), f"{folder}/free")
    new = free.join(_discovered(fixed.unionByName(free), folder), "hit", "left_semi")
    spans = F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end")))
    return write_table(fixed.unionByName(new).groupBy(*TEXT_KEY).agg(spans.alias("spans")), f"{folder}/spans")


def with_personal_spans(documents: DataFrame, text_col: str = "text", into: str = "spans") -> DataFrame:
    """``documents`` with the spans of each row's text in the column ``into``, an empty array if there are none."""
    keys = [k.alias(f"__{name}") for k, name in zip(text_key(F.col(text_col).cast("string")), TEXT_KEY, strict=True)]
    rows = documents.select("*", *keys)
    spans = small_side(personal_spans(documents, text_col)).withColumnRenamed("spans", "__spans")
    joined = rows.join(spans, [rows[f"__{name}"] == spans[name] for name in TEXT_KEY], "left")
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return joined.select(*[F.col(f"`{c}`") for c in documents.columns if c != into], F.coalesce("__spans", none).alias(into))


def mask_personal(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind in square brackets.

    Overlapping spans become one, named after the first.  All rows and columns stay.
    """
    text = F.col(text_col).cast("string")
    pieces = F.aggregate(
        "__found",
        F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.when(
                s["start"] >= done["at"],
                F.concat(done["out"], F.array(text.substr(done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int")), F.concat(F.lit("["), s["kind"], F.lit("]")))),
            )
            .otherwise(done["out"])
            .alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        ),
        lambda done: F.concat(F.array_join(done["out"], ""), text.substr(done["at"].cast("int") + 1, F.length(text))),
    )
    marked = with_personal_spans(documents, text_col, "__found")
    masked = F.when(F.size("__found") > 0, pieces).otherwise(text)
    return marked.select(*[masked.alias(c) if c == text_col else F.col(f"`{c}`") for c in documents.columns])
