"""Audit of how far the sources of a corpus differ in their words, language by language.

Each document's words are counted with one translation of its bytes (letters lower-cased, everything
else blanked), one split and one Counter. The counts add up to one row per word and source that
really occurs. A word that a source lacks still has a smoothed share there, the same for all such
words, so comparisons need only the rows that exist: the words that two sources share are compared
directly, and everything else follows from how often each count occurs in a source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import slices

LEAST_DOCUMENTS = 3
REPORTED_TERMS = 200
SCALE = 1_000_000_000
SLICE_BYTES = 8 << 20
_PAIRS_AT_ONCE = 1 << 20
#: Lower-cases A to Z and blanks all other ASCII characters but a to z.
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def _word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents); the empty term marks every source, with or without words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                terms, times, sizes = [], [], []
                for text in part.column("text"):
                    counts = Counter(text.as_py().encode().translate(_LETTERS).split())
                    terms += [b"", *counts]
                    times += [0, *counts.values()]
                    sizes.append(len(counts) + 1)
                row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                table = pa.table({"lang": part.column("lang").take(row), "source": part.column("source").take(row),
                                  "term": pa.array(terms, pa.binary()), "n": pa.array(times, pa.int64())})
                table = table.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")])
                table = table.rename_columns(["lang", "source", "term", "n", "documents"])
                yield from table.set_column(2, "term", table.column("term").cast(pa.string())).to_batches()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, words: Column, terms: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``words``, in billionths."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(SCALE), (words + terms).cast("decimal(20,0)"))


def departure(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q), the term's part in the chi-square distance from q."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_terms(rows: DataFrame) -> DataFrame:
    """(lang, source, item, value): what shared terms add to the distance of each two sources.

    A term's value is measured against what it would be if one source, or both, lacked the term.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch.column("sources")
            sizes = np.asarray(pc.list_value_length(sources), np.int64)
            cuts = np.r_[0, np.flatnonzero(np.diff(np.cumsum(sizes ** 2) // _PAIRS_AT_ONCE)) + 1, len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield _compared(batch.slice(a, b - a), sizes[a:b])

    found = rows.mapInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _compared(batch: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
    flat = batch.column("sources").flatten()
    p, without = np.asarray(flat.field("p")), np.asarray(flat.field("without"))
    # Every source of a term against every other one of the same term.
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(np.arange(len(p)), np.repeat(sizes, sizes))
    many = np.repeat(sizes, sizes)
    right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many) + begin[left]
    left, right = left[left != right], right[left != right]

    def value(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    values = (value(p[left], p[right]) - value(p[left], without[right])
              - value(without[left], p[right]) + value(without[left], without[right]))
    table = pa.table({"lang": batch.column("lang").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[left])),
                      "source": flat.field("source").take(pa.array(left)), "item": flat.field("source").take(pa.array(right)),
                      "value": pa.array(values)})
    table = table.group_by(["lang", "source", "item"]).aggregate([("value", "sum")])
    return table.rename_columns(["lang", "source", "item", "value"]).combine_chunks().to_batches()[0] if table.num_rows else (
        pa.RecordBatch.from_pylist([], pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()),
                                                  ("value", pa.int64())])))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = REPORTED_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's words depart from the others'.

    Terms are runs of letters (A to Z lower-cased) and non-ASCII characters that occur in
    ``least_documents`` documents of the language or more. Part ``pair`` compares a source with each
    other one of its language over all those terms (0 where there are none); part ``term`` lists the
    ``top`` terms that it uses more than its language does. Rank 1 departs most; ties go to the first
    item in byte order. Null languages, sources and texts count as empty ones; repeated rows count
    each; a language of a single source has no pairs.
    """
    counts = _word_counts(docs).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
    kept = checkpointed(counts.where((F.col("documents") >= least_documents) | (F.col("term") == "")).drop("documents"))
    is_term = F.col("term") != ""
    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count_if(is_term).alias("terms"))
    by_source = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    groups = by_source.groupBy("lang", "source").agg(F.sum("n").alias("words")).join(languages, "lang")
    # The share of a term that the source lacks; null in a language without terms.
    groups = checkpointed(groups.withColumn("without", F.when(F.col("terms") > 0, share(F.lit(0).cast("long"), F.col("words"), F.col("terms")))))
    terms = by_source.where(is_term).join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("words"), F.col("terms")))

    q = share(F.col("lang_n"), F.col("lang_words"), F.col("terms"))
    typical = (terms.withColumn("q", q).where((F.col("n") > 0) & (F.col("p") > F.col("q")))
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), departure(F.col("p"), F.col("q")).alias("value")))

    other = groups.select("lang", F.col("source").alias("item"), F.col("without").alias("item_without"))
    pairs = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    neither = departure(F.col("without"), F.col("item_without"))
    base = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * neither, F.lit(0)).alias("value"))
    # Terms of equal count have equal shares, so one row stands for all of them.
    shares = terms.groupBy("lang", "source", "p", "without").agg(F.count("*").alias("times")).join(other, "lang").where(F.col("source") != F.col("item"))
    own = shares.select("lang", "source", "item", (F.col("times") * (departure(F.col("p"), F.col("item_without")) - neither)).alias("value"))
    theirs = shares.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (
        F.col("times") * (departure(F.col("item_without"), F.col("p")) - departure(F.col("item_without"), F.col("without")))).alias("value"))
    shared = _shared_terms(terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "without")).alias("sources"))
                           .where(F.size("sources") > 1).select("lang", "sources"))
    distances = base.unionByName(own).unionByName(theirs).unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    # Ranked apart, so that only the best terms of a source meet in one task.
    ranked = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    compared = distances.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))
    return ranked.unionByName(compared).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ: each pair of sources, and each source's typical terms."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"), least_documents=3, top=200)
