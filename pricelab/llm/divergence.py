"""Which terms set the sources of a language apart, and how far sources differ.

A term's share in a group of texts is its smoothed relative frequency in parts
of a thousand million.  For a group's share p and another share q the
divergence is ``floor((p - q) ** 2 / q)``, all in whole numbers.

The most telling terms of a source are those with the largest divergence from
the whole language.  It grows with the count in the source and falls with the
count in the language, so a term that k others beat in both, and in the order of
terms that settles ties, is none of the first k.  Partitions keep the others
alone (the k-skyband), and only these are ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.storage import new_run_dir, write_table

SCALE = 1_000_000_000
#: A language keeps terms that occur in this many of its documents.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
TOP = 200
#: Counted terms after which a task passes its counts on, and rows it holds to find skybands.
HELD_TERMS, HELD_ROWS = 250_000, 400_000
#: Rows of term counts compared between sources in one group, about.
BLOCK_ROWS = 200_000

_COUNTS = "lang string, source string, term string, n long, docs long"
#: A-Z in lower case, other ASCII characters as white space, all else as it is.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
            same = [pa.array([name] * len(n), pa.string()) for name in (lang, source)]
            counts = [pa.array(values, pa.int64()) for values in (n.values(), [docs[t] for t in n])]
            yield pa.RecordBatch.from_arrays([*same, terms, *counts], names=["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            terms = text.as_py().translate(_LETTERS).split()
            n, docs = held.setdefault((lang, source), (Counter(), Counter()))
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def skyband(n: np.ndarray, total: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of rows that fewer than ``k`` others dominate.

    A row dominates another with no smaller ``n``, no larger ``total`` and a
    smaller ``order``.  Rows that dominate one come before it in the sort below,
    and the first k of them are kept themselves, so comparing with kept rows is enough.
    """
    by = np.lexsort((order, total, -n))
    kept, kept_total, kept_order = [], np.zeros(0, total.dtype), np.zeros(0, order.dtype)
    for a in range(0, len(by), 256):
        some = by[a : a + 256]
        t, o = total[some], order[some]
        beaten = ((kept_total <= t[:, None]) & (kept_order < o[:, None])).sum(axis=1)
        beaten += np.tril((t <= t[:, None]) & (o < o[:, None]), -1).sum(axis=1)
        stay = beaten < k
        kept.append(some[stay])
        kept_total, kept_order = np.concatenate([kept_total, t[stay]]), np.concatenate([kept_order, o[stay]])
    return np.concatenate(kept) if kept else by


def _skybands(k: int):
    """Rows of each language and source that can be among its first ``k``, as far as a task's rows tell."""

    def some(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in pd.concat(held).groupby(["lang", "source"], sort=False):
            order = np.empty(len(rows), dtype=np.int64)
            order[np.argsort(rows["term"].to_numpy(dtype=object), kind="stable")] = np.arange(len(rows))
            yield rows.iloc[skyband(rows["n"].to_numpy(), rows["n_lang"].to_numpy(), order, k)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > HELD_ROWS:
                yield from some(held)
                held = []
        if held:
            yield from some(held)

    return run


def _between(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources of a language, summed over the given terms."""
    names = sources["source"].to_numpy(dtype=object)
    absent = sources["absent"].to_numpy(dtype=np.int64)
    term, terms = pd.factorize(counts["term"])
    source = pd.Index(names).get_indexer(counts["source"])
    share = counts["p"].to_numpy(dtype=np.int64)
    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    step = max(1, 1_000_000 // max(1, len(names)))
    for a in range(0, len(terms), step):
        here = (term >= a) & (term < a + step)
        p = np.repeat(absent[:, None], min(step, len(terms) - a), axis=1)
        p[source[here], term[here] - a] = share[here]
        for g in range(len(names)):
            sums[g] += ((p[g] - p) ** 2 // p).sum(axis=1)
    one, two = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iloc[0] if len(sources) else None, "source": names[one], "item": names[two], "value": sums[one, two]})


def _share(n: str, total: str) -> Column:
    """The smoothed share of ``n`` among ``total`` occurrences of ``n_terms`` terms, exact for any count."""
    return F.expr(f"1 + (CAST({n} + 1 AS DECIMAL(20, 0)) * {SCALE}) div CAST({total} + n_terms AS DECIMAL(20, 0))")


def divergence(documents: DataFrame, top: int = TOP, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part 'pair' has the divergence of a source from each other source of its
    language, summed over all kept terms; part 'term' the ``top`` terms that are
    more frequent in the source than in the language.  Equal values are ranked by
    item.  Terms are runs of letters A-Z, in lower case, and characters beyond
    ASCII.  Null texts, languages and sources count as empty, every row counts as
    a document, and a source without terms is compared all the same.
    """
    folder = new_run_dir(documents.sparkSession, "divergence")
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])

    # Dealt by term once: sums by source and then over sources need no other exchange.
    terms = docs.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    of_term = Window.partitionBy("lang", "term")
    counts = terms.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select(
        "lang", "source", "term", "n",
        F.sum("n").over(of_term).alias("n_lang"),
        F.sum("docs").over(of_term).alias("docs"),
        (F.min("source").over(of_term) == F.col("source")).cast("long").alias("once"),
    )
    counts = write_table(counts.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), f"{folder}/counts")

    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("once").alias("n_terms"), F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = write_table(groups.na.fill({"total": 0, "lang_total": 0, "n_terms": 0, "blocks": 1}), f"{folder}/groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total")).withColumn("q", _share("n_lang", "lang_total"))

    telling = shares.where("p > q").select("lang", "source", "term", "n", "n_lang", "p", "q")
    telling = telling.mapInPandas(_skybands(top), telling.schema)
    terms_part = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    left = shares.select("lang", block.alias("block"), "source", "term", "p")
    absent = F.when(F.col("n_terms") > 0, F.expr(f"1 + {SCALE} div (total + n_terms)")).otherwise(1)
    right = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", absent.alias("absent"))
    pairs = left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block")).applyInPandas(_between, "lang string, source string, item string, value long")
    pairs_part = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    first_terms = terms_part.withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs_part.withColumn("rank", rank).unionByName(first_terms)


#: What ``divergence`` returns for a table ``documents`` of ``doc_id, text, lang, source``, in DuckDB's dialect.
DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*)::HUGEINT AS n_lang FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), langs AS (SELECT lang, count(*) AS v, sum(n_lang) AS total FROM kept GROUP BY ALL
), sources AS (SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT s.lang, s.source, k.term, k.n_lang, count(w.doc)::HUGEINT AS n
  FROM sources s JOIN kept k ON k.lang = s.lang
  LEFT JOIN words w ON w.lang = s.lang AND w.source = s.source AND w.term = k.term GROUP BY ALL
), shares AS (
  SELECT c.*, 1 + (1000000000 * (n + 1)) // (sum(n) OVER (PARTITION BY c.lang, source) + v) AS p,
    1 + (1000000000 * (n_lang + 1)) // (total + v) AS q
  FROM counts c JOIN langs l ON l.lang = c.lang
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // y.p), 0)::BIGINT AS value
  FROM sources a JOIN sources b ON b.lang = a.lang AND b.source <> a.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL
), terms AS (
  SELECT lang, source, term AS item, (((p - q) * (p - q)) // q)::BIGINT AS value FROM shares WHERE n > 0 AND p > q
), ranked AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL SELECT lang, source, 'term', item, value FROM terms
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 200
"""
