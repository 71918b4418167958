"""Benchmark passages inside training documents, by a distributed positional inverted index.

The index is partitioned by document: each slice of training text stores the postings
(ascending word positions) of every term that the benchmark uses. A phrase is looked up from
its rarest term there: the positions of that term, shifted by its offset in the phrase, are
the candidates, and each further term, rarest first, keeps those candidates that its own
shifted postings confirm. With ``slop`` above zero a term may stand up to that many words
from its place, which finds reordered or slightly edited passages (proximity matches).

The benchmark is read in blocks of at most ``BLOCK_CHARS`` characters, each sent to the tasks
once; a larger benchmark takes more blocks over the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Words, letters_and_digits, slices

BLOCK_CHARS = 16 << 20
_CANDIDATES = 1 << 20


class Phrases:
    """The distinct phrases of a block of benchmark items, as rows of term numbers."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None], size: int):
        words = Words(pa.array(texts, pa.large_string()), letters_and_digits(), lower=True)
        numbers, distinct = words.numbered()
        self.vocabulary = {word: i for i, word in enumerate(distinct)}
        counts = words.counts
        per_item = np.where(counts == 0, 0, np.maximum(1, counts - size + 1))
        item = np.repeat(np.arange(len(counts)), per_item)
        first = words.first[:-1][item] + np.arange(len(item)) - (np.cumsum(per_item) - per_item)[item]
        length = np.minimum(size, counts[item])
        at = first[:, None] + np.arange(size)
        padded = np.r_[numbers, np.zeros(size, np.int64)]
        rows = np.where(np.arange(size) < length[:, None], padded[np.minimum(at, len(numbers))], -1)
        self.terms, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, item)
        self.length = (self.terms >= 0).sum(1)
        # Items of each phrase, as positions in item_ids.
        order = np.argsort(which.ravel(), kind="stable")
        self.items, self.item_first = item[order], np.searchsorted(which.ravel()[order], np.arange(len(self.terms) + 1))
        self.item_ids = item_ids


class Postings:
    """Ascending positions of each vocabulary term in the words of one slice of documents."""

    def __init__(self, words: Words, vocabulary: dict[bytes, int]):
        numbers, distinct = words.numbered()
        terms = np.fromiter((vocabulary.get(w, -1) for w in distinct), np.int64, len(distinct))[numbers]
        position = np.flatnonzero(terms >= 0)
        term = terms[position]
        order = np.argsort(term, kind="stable")
        self.position = position[order]
        self.first = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))
        self.size = np.diff(self.first)
        self._stride = len(words) + 1
        self._sorted = term[order] * self._stride + self.position

    def near(self, term: np.ndarray, position: np.ndarray, slop: int) -> np.ndarray:
        """Whether each term has a posting at most ``slop`` words from the position beside it."""
        low = np.clip(position - slop, 0, self._stride - 1)
        at = np.searchsorted(self._sorted, term * self._stride + low)
        found = self._sorted[np.minimum(at, len(self._sorted) - 1)]
        return ((at < len(self._sorted)) & (position + slop >= 0)
                & (found <= term * self._stride + np.minimum(position + slop, self._stride - 1)))


def occurrences(words: Words, phrases: Phrases, slop: int = 0, index: Postings | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every match that lies within one document."""
    index = index or Postings(words, phrases.vocabulary)
    if not len(phrases.terms) or not len(index.position):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    frequency = np.where(phrases.terms >= 0, index.size[phrases.terms], np.iinfo(np.int64).max)
    rarest = np.argsort(frequency, axis=1, kind="stable")
    anchor = phrases.terms[np.arange(len(rarest)), rarest[:, 0]]
    # Without slop, a phrase with an absent term cannot occur; its rarest term shows that.
    wanted = np.flatnonzero(index.size[anchor])
    block = np.cumsum(index.size[anchor[wanted]]) // _CANDIDATES
    document = words.document()
    found_phrase, found_start = [], []
    for group in np.split(wanted, np.flatnonzero(np.diff(block)) + 1):
        many = index.size[anchor[group]]
        phrase = np.repeat(group, many)
        posting = np.arange(len(phrase)) - np.repeat(np.cumsum(many) - many, many)
        start = index.position[index.first[anchor[phrase]] + posting] - rarest[phrase, 0]
        end = start + phrases.length[phrase] - 1
        inside = (start >= 0) & (end < len(words))
        inside[inside] = document[start[inside]] == document[end[inside]]
        phrase, start = phrase[inside], start[inside]
        for k in range(1, rarest.shape[1]):
            offset = rarest[phrase, k]
            term = phrases.terms[phrase, offset]
            match = (term < 0) | index.near(np.maximum(term, 0), start + offset, slop)
            phrase, start = phrase[match], start[match]
        found_phrase.append(phrase)
        found_start.append(start)
    return np.concatenate(found_phrase), np.concatenate(found_start)


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Phrases]:
    items = benchmark.select(F.col("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    # Half-full blocks on average leave room for uneven ones.
    blocks = 1 + 2 * total // BLOCK_CHARS
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()
        yield Phrases([r["item_id"] for r in rows], [r["text"] for r in rows], size)


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 0, near: int = 0) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, near_ids): benchmark phrases found in each whole document.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. A phrase is
    ``size`` words in a row of a benchmark item; an item with fewer words is one phrase. ``n_hit``
    counts the document's words inside any match and ``item_ids`` lists the items with a match
    (a null item_id is left out). ``near_ids`` lists those with a match in which each word may stand
    up to ``near`` places away, exact ones included. Null and empty texts have no words; repeated
    documents keep a row each; other columns are ignored.
    """
    is_word = letters_and_digits()
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                        F.lit(None).cast("array<struct<first:int,last:int>>").alias("spans"),
                        F.lit(None).cast("array<long>").alias("items"), F.lit(None).cast("array<long>").alias("nearby"))
    for phrases in _blocks(benchmark, size):

        def look(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    words = Words(part.column("text"), is_word, lower=True)
                    index = Postings(words, phrases.vocabulary)
                    exact = occurrences(words, phrases, slop, index)
                    close = occurrences(words, phrases, near, index) if near > slop else exact
                    yield _with_matches(part, words, phrases, exact, close)

        found = found.mapInArrow(
            look, f"doc_id {kind}, text string, spans array<struct<first:int,last:int>>, items array<long>, nearby array<long>")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), is_word, lower=True)
                edge = np.zeros(len(words) + 1, np.int64)
                for first, spans in zip(words.first, part.column("spans").to_pylist()):
                    for span in spans or ():
                        edge[first + span["first"]] += 1
                        edge[first + span["last"] + 1] -= 1
                hit = np.cumsum(edge)[:len(words)] > 0
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(words.counts, pa.int64()),
                     pa.array(np.diff(np.r_[0, np.cumsum(hit)][words.first]), pa.int64()), *part.columns[3:]],
                    names=["doc_id", "n_words", "n_hit", "item_ids", "near_ids"])

    counted = found.mapInArrow(count, f"doc_id {kind}, n_words long, n_hit long, item_ids array<long>, near_ids array<long>")
    none = F.array().cast("array<long>")
    return counted.withColumns({c: F.array_distinct(F.coalesce(c, none)) for c in ("item_ids", "near_ids")})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark phrase (as in ``find_contamination``)."""
    for phrases in _blocks(benchmark, size):

        def clean(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    words = Words(part.column("text"), letters_and_digits(), lower=True)
                    keep = np.ones(part.num_rows, bool)
                    keep[np.searchsorted(words.first, occurrences(words, phrases, slop)[1], side="right") - 1] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _matches_by_document(words: Words, start: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(document, its matches in order of their first word), as indexes into ``start``."""
    document = np.searchsorted(words.first, start, side="right") - 1
    order = np.lexsort((start, document))
    if len(order):
        for group in np.split(order, np.flatnonzero(np.diff(document[order])) + 1):
            yield int(document[group[0]]), group


def _with_matches(part: pa.RecordBatch, words: Words, phrases: Phrases, exact: tuple[np.ndarray, np.ndarray],
                  close: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """The rows with this block's matches added to those of earlier blocks."""
    spans, items, nearby = [part.column(c).to_pylist() for c in ("spans", "items", "nearby")]

    def item_ids(phrase: np.ndarray) -> list[int]:
        at = np.unique(np.concatenate([phrases.items[phrases.item_first[p]:phrases.item_first[p + 1]] for p in np.unique(phrase)]))
        return [phrases.item_ids[i] for i in at if phrases.item_ids[i] is not None]

    phrase, start = exact
    for d, group in _matches_by_document(words, start):
        first = start[group] - words.first[d]
        last = np.maximum.accumulate(first + phrases.length[phrase[group]] - 1)
        apart = np.flatnonzero(np.r_[True, first[1:] > last[:-1] + 1])
        ends = last[np.r_[apart[1:] - 1, len(last) - 1]]
        spans[d] = (spans[d] or []) + [{"first": int(a), "last": int(b)} for a, b in zip(first[apart], ends)]
        items[d] = (items[d] or []) + item_ids(phrase[group])
    for d, group in _matches_by_document(words, close[1]):
        nearby[d] = (nearby[d] or []) + item_ids(close[0][group])
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    return pa.record_batch([part.column("doc_id"), part.column("text"), pa.array(spans, kind), pa.array(items, pa.list_(pa.int64())),
                            pa.array(nearby, pa.list_(pa.int64()))], names=["doc_id", "text", "spans", "items", "nearby"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in ten-word benchmark phrases, of how many items, and items found with moved words."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"), size=10, near=2)
    names = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_ids").cast("long").alias("n_near_items"), F.sort_array("near_ids").alias("near_ids"))
