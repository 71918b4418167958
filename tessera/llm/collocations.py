"""Collocation mining: phrases whose words meet far more often than chance would have it.

Phrases are counted by length. A phrase can only be frequent if the two phrases that it holds with
one word less are, so each pass over the texts counts only those; what the shorter ones allow is
kept in a bit table of fixed size, which may let too much through but never too little. Pairs of
words, most of which are rare, are first counted by their hashes alone; all exact counts of two words
and more read only the runs of text in which every pair may be frequent.

The frequent phrases are then laid out twice, in prefix order and in suffix order, and merge-joined
in step: the phrase that begins another one gives its left count, the one that ends it its right
count, and a phrase that always grows by the same word on either side gives way to the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed, new_output_dir
from .words import Words, slices, text_bytes

LONGEST = 5
LEAST = 100
REPORTED = 2000
SLICE_BYTES = 1 << 20
#: Bits of the table of known phrases (16 MB); it fills with the data, which costs work but no phrase.
KNOWN_BITS = 1 << 27
#: Pairs are first counted by this many low bits of their hash, which shuffle smaller than whole hashes.
_COUNTED_BITS = 40
#: Bits in one row of Spark's bitmap functions.
_ROW_BITS = 1 << 15
_SEED = 42


def _is_word() -> np.ndarray:
    table = np.ones(256, bool)
    table[list(b" \t.,;:!?\n\x0b\x0c\r")] = False
    return table


def _ends_piece() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(b".,;:!?\n\x0b\x0c\r")] = 1
    return table


class _Grams:
    """Phrases of growing length in some texts: where each stands and which are equal."""

    def __init__(self, texts: pa.Array, known: np.ndarray | None):
        self.words = words = Words(texts, _is_word(), lower=True)
        self._known, self._text = known, words.text.tobytes()
        # Words of one piece share a number; a new document starts a new piece.
        ends = np.cumsum(_ends_piece()[text_bytes(texts)[0]]) if len(words) else np.zeros(0, np.int64)
        self.piece = ends[words.begin] + words.document() if len(words) else ends
        self._numbers, distinct = words.numbered()
        self._kinds = len(distinct) + 1
        self.size, self.at, self.same = 1, np.arange(len(words)), self._numbers

    def phrases(self, first: np.ndarray) -> list[bytes]:
        start, end = self.words.start[first].tolist(), self.words.end[first + self.size - 1].tolist()
        return [self._text[a:b] for a, b in zip(start, end)]

    def hashes(self, first: np.ndarray) -> np.ndarray:
        """XXH64 of phrases, as Spark's ``xxhash64`` gives it."""
        digest = xxhash.xxh64_intdigest
        return np.fromiter((digest(p, _SEED) for p in self.phrases(first)), np.uint64, len(first))

    def known(self) -> np.ndarray:
        """For each word, whether the phrase starting there is among the known ones."""
        ok = np.zeros(len(self.words) + 1, bool)
        if len(self.at):
            _, first, which = np.unique(self.same, return_index=True, return_inverse=True)
            bit = (self.hashes(self.at[first]) % np.uint64(KNOWN_BITS)).astype(np.int64)
            ok[self.at] = (self._known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)[which]
        return ok

    def grow(self) -> None:
        """On to phrases of one word more, of which both shorter phrases are known."""
        ok, n, size = self.known(), len(self.words), self.size
        same = np.zeros(n, np.int64)
        same[self.at] = self.same
        at = np.flatnonzero(ok[:-1] & ok[1:])
        at = at[at + size < n]
        self.at = at[self.piece[at] == self.piece[at + size]]
        pairs = same[self.at] * self._kinds + self._numbers[self.at + size]
        self.same = np.unique(pairs, return_inverse=True)[1].ravel()
        self.size = size + 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, "text", SLICE_BYTES)


def count_phrases(texts: DataFrame, size: int, known: np.ndarray | None, least: int) -> DataFrame:
    """(lang, phrase, size, n): phrases of ``size`` words that occur ``least`` times or more in a language.

    For one word, an empty phrase gives the number of all words of the language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            grams = _Grams(part.column("text"), known)
            while grams.size < size:
                grams.grow()
            coded = part.column("lang").dictionary_encode()
            langs = np.asarray(coded.indices, np.int64)[grams.words.document()]
            _, first, n = np.unique(grams.same * max(1, len(coded.dictionary)) + langs[grams.at], return_index=True, return_counts=True)
            phrases, lang = grams.phrases(grams.at[first]), langs[grams.at[first]]
            if size == 1:
                total = np.bincount(langs, minlength=len(coded.dictionary))
                phrases, lang, n = phrases + [b""] * len(total), np.r_[lang, np.arange(len(total))], np.r_[n, total]
            yield pa.record_batch([coded.dictionary.take(pa.array(lang)), pa.array(phrases, pa.binary()).cast(pa.string()),
                                   pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

    found = texts.mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", F.lit(size).alias("size"), "n")


def _pair_hashes(texts: DataFrame, known: np.ndarray, least: int) -> DataFrame:
    """(hash,) of pairs of known words that occur ``least`` times or more; others may share a hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            grams = _Grams(part.column("text"), known)
            grams.grow()
            _, first, n = np.unique(grams.same, return_index=True, return_counts=True)
            hashes = (grams.hashes(grams.at[first]) & np.uint64((1 << _COUNTED_BITS) - 1)).view(np.int64)
            yield pa.record_batch([pa.array(hashes), pa.array(n, pa.int64())], names=["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def _add_known(known: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """The bit table with phrases of these hashes added; at most KNOWN_BITS bits come to the driver."""
    place = F.col("hash").bitwiseAND(KNOWN_BITS - 1) + 1
    rows = hashes.select(place.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    known, width = known.copy(), _ROW_BITS // 8
    for r in rows:
        at = (r["row"] - 1) * width
        known[at:at + width] |= np.frombuffer(r["bits"], np.uint8)
    return known


def _runs(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """(lang, text): the runs of two or more words in which each pair is known, one per line."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            grams = _Grams(part.column("text"), known)
            grams.grow()
            pair = grams.known()[:-1]
            edge = np.diff(np.r_[0, pair.astype(np.int8), 0])
            # A pair that starts the next piece is never known to the last word of this one.
            first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            words, text = grams.words, grams.words.text.tobytes()
            runs = [text[a:b] for a, b in zip(words.start[first].tolist(), words.end[last].tolist())]
            cuts = np.searchsorted(first, words.first)
            texts = [b"\n".join(runs[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.record_batch([part.column("lang"), pa.array(texts, pa.binary()).cast(pa.string())],
                                  names=["lang", "text"]).filter(pa.array(np.diff(cuts) > 0))

    return texts.mapInArrow(cut, "lang string, text string")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of up to ``longest`` words with ``least`` occurrences or more.

    The empty phrase counts all words of a language. See ``collocations`` for what a phrase is.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known, counts = np.zeros(KNOWN_BITS // 8, np.uint8), []
    for size in range(1, longest + 1):
        counts.append(checkpointed(count_phrases(texts, size, known, least)))
        if size < longest:
            known = _add_known(known, counts[-1].select(F.xxhash64("phrase").alias("hash")))
        if size == 1 < longest:
            known = _add_known(known, _pair_hashes(texts, known, least))
            folder = new_output_dir(spark, "frequent-runs")
            _runs(texts, known).write.option("compression", "zstd").parquet(folder)
            texts = spark.read.parquet(folder)
    return reduce(DataFrame.unionByName, counts)


def association(both: Column, words: Column, left: Column, right: Column) -> Column:
    """floor(1000 * both * words / (left * right)), exact beyond 64 bits."""
    wide = [c.cast("decimal(19,0)") for c in (both, words, left, right)]
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (wide[0] * wide[1]).cast("decimal(34,0)"), wide[2] * wide[3])


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = REPORTED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by association.

    Texts are lower-cased (A to Z), cut into pieces at ASCII punctuation and line ends, and these
    into words at blanks. ``a`` counts a phrase of 2 to ``longest`` words, overlaps included, and
    ``n`` all words of the language (null: ``und``). Each cut of a phrase in two, found ``l`` and
    ``r`` times, scores floor(1000 * a * n / (l * r)); the lowest counts, then the earliest cut. A
    phrase that only ever occurs inside one longer phrase of at most ``longest`` words is left out. Ties in
    score go to the more frequent phrase, then to the first in byte order. Null and empty texts have
    no words; repeated rows count each; a language without such a phrase has no row.
    """
    counts = frequent_phrases(docs, longest, least)
    words = F.split("phrase", " ")

    def part(start: int | Column, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    known = counts.where("phrase != ''").select("lang", F.col("phrase").alias("part"), F.col("n").alias("found")).hint("merge")
    candidates = counts.where("size > 1")
    # A longer phrase of the same count holds every occurrence; one more word is enough to see it.
    by_prefix = candidates.select("lang", part(1, F.col("size") - 1).alias("phrase"), "n").hint("merge")
    by_suffix = candidates.select("lang", part(2, F.col("size") - 1).alias("phrase"), "n").hint("merge")
    kept = candidates.join(by_prefix, ["lang", "phrase", "n"], "left_anti").join(by_suffix, ["lang", "phrase", "n"], "left_anti")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.col("size"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    cuts = (cuts.join(known.withColumnsRenamed({"part": "left", "found": "l"}), ["lang", "left"])
            .join(known.withColumnsRenamed({"part": "right", "found": "r"}), ["lang", "right"]))
    # One row for each language.
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    scored = cuts.join(totals, "lang").withColumn("score", association(F.col("a"), F.col("words"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("words").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in many parts first: no task sorts all phrases of a language.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for keys in (["lang", "part"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return rows.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"), longest=5, least=100, top=2000)
