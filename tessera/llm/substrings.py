"""Removal of word passages that repeat an earlier document (exact substring deduplication).

The words of all documents form a de Bruijn graph: every window of ``size`` words is an
edge from its first ``size - 1`` words to its last. An edge that also occurs in a document
with a smaller id is repeated there, and takes one such place as its source. Where the edges that
follow one another in a document also follow one another at their source, the path does not
branch, and they compact into one passage.

Edges are found by 64-bit hashes, which different windows can share. So each passage is then joined
to the words at its own and at its source's coordinates, and only equal words are removed. Windows
that fail the comparison are compared as text with all windows of their hash, so none is lost.

Only edge hashes travel, packed by hash range: each slice of text sends an edge only for its
lowest document there, so a passage that a third of all documents share costs one document's
entries per slice and not one per document. That document sends every place of the edge, as
they all go if another slice has an earlier document with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import SpanHashes, Words, blank_separated, mixed, slices

#: Text per slice: repeated edges within a slice are settled before anything is shuffled.
SLICE_BYTES = 8 << 20
#: Passages are cut where their source passes a multiple of this many words. So the passages that
#: name one source document are limited by its length, however many documents repeat it.
BLOCK_WORDS = 512
#: Size in bits of the filters that say which documents or windows can matter (8 MiB each).
_FILTER_BITS = 1 << 26
_NO_ID = (1 << 63) - 1
#: Rows that share a doc_id are told apart by a hash of their text below this; many can lack an id.
_KEYS, _KEYS_WITHOUT_ID = 1 << 32, (1 << 63) - 1
_EDGES = "part int, ids binary, keys binary, counts binary, edges binary, starts binary, sources binary"
_PASSAGES = "id long, key long, start long, n long, source long, source_key long, source_start long"


def _planes(values: np.ndarray) -> bytes:
    """Numbers as byte planes, which compress well when most are small."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unplanes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class _Edges:
    """Edges of some documents in one hash range, in document order, as they travel.

    Those still to be compared carry their hashes, those known to repeat the place of their source:
    columns of document id, document key and first word.
    """

    @staticmethod
    def packed(part: int, ids: np.ndarray, keys: np.ndarray, doc: np.ndarray, start: np.ndarray,
               hashes: np.ndarray | None = None, source: np.ndarray | None = None) -> tuple:
        present, first, counts = np.unique(doc, return_index=True, return_counts=True)
        steps = np.diff(start, prepend=0)
        steps[first] = start[first]
        if source is not None:
            # Along a path the source's document and its distance stay the same: nearly all zeros.
            source = np.diff(source - np.outer([0, 0, 1], start), prepend=0).ravel()
        return (part, _planes(np.diff(ids[present], prepend=0)), _planes(keys[present]),
                _planes(counts.astype(np.uint32)), None if hashes is None else hashes.tobytes(),
                _planes(steps.astype(np.uint32)), None if source is None else _planes(source))

    def __init__(self, ids: bytes, keys: bytes, counts: bytes, edges: bytes | None, starts: bytes, sources: bytes | None):
        self.ids = np.cumsum(_unplanes(ids, np.int64))
        self.keys = _unplanes(keys, np.int64)
        counts = _unplanes(counts, np.uint32).astype(np.int64)
        self.doc = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        upto = np.cumsum(_unplanes(starts, np.uint32).astype(np.int64))
        before = np.r_[0, upto][np.cumsum(counts) - counts]
        self.start = (upto - np.repeat(before, counts)).astype(np.uint32)
        self.hashes = None if edges is None else np.frombuffer(edges, np.uint64)
        self._sources = sources

    def repeated(self) -> np.ndarray:
        """Six rows: id, key and first word of each edge, then of its source."""
        source = np.cumsum(_unplanes(self._sources, np.int64).reshape(3, -1), axis=1)
        source[2] += self.start
        return np.vstack([self.ids[self.doc], self.keys[self.doc], self.start, source])


def repeated_passages(docs: DataFrame, size: int, hash_bits: int = 64) -> DataFrame:
    """Runs of ``n`` windows whose hashes also follow one another in a document with a smaller id."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            batch = batch.take(pa.array(np.argsort(np.asarray(batch.column("id")), kind="stable")))
            ids, keys = np.asarray(batch.column("id")), np.asarray(batch.column("key"))
            doc, start, hashes = _windows(batch, size, hash_bits)
            part = (hashes % np.uint64(parts)).astype(np.int32)
            by_part = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[by_part], np.arange(parts + 1))
            rows = []
            for p in range(parts):
                at = by_part[bounds[p]:bounds[p + 1]]
                if not len(at):
                    continue
                # Documents ascend by id, so the first of equal edges is in the lowest document here.
                order = at[np.argsort(hashes[at], kind="stable")]
                h, own = hashes[order], ids[doc[order]]
                new = np.r_[True, h[1:] != h[:-1]]
                lowest = order[new][np.cumsum(new) - 1]
                again = own > ids[doc[lowest]]
                sent = np.sort(order[~again])
                rows.append(_Edges.packed(p, ids, keys, doc[sent], start[sent], hashes[sent]))
                if again.any():
                    settled, source = order[again], lowest[again]
                    in_text = np.argsort(settled)
                    settled, source = settled[in_text], source[in_text]
                    place = np.vstack([ids[doc[source]], keys[doc[source]], start[source]])
                    rows.append(_Edges.packed(p, ids, keys, doc[settled], start[settled], source=place))
            yield _batch(rows)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled, held = _read(batches)
        found = [e.repeated() for e in settled]
        del settled
        if held:
            upto = np.cumsum([0, *(len(e.ids) for e in held)])
            all_ids, all_keys = [np.concatenate([getattr(e, name) for e in held]) for name in ("ids", "keys")]
            doc = np.concatenate([e.doc + np.int32(n) for e, n in zip(held, upto)])
            start, hashes = [np.concatenate([getattr(e, name) for e in held]) for name in ("start", "hashes")]
            del held
            order = np.argsort(hashes, kind="stable")
            same = np.diff(hashes[order]) == 0
            del hashes
            # Most edges stand alone; only the others go on.
            new, shared = ~np.r_[False, same], np.r_[False, same] | np.r_[same, False]
            order, new = order[shared], new[shared]
            if len(order):
                owner, group = all_ids[doc[order]], np.cumsum(new) - 1
                lowest = np.minimum.reduceat(owner, np.flatnonzero(new))[group]
                later = np.flatnonzero(owner > lowest)
                # One place of the lowest document stands for each group of equal edges.
                holds = np.flatnonzero(owner == lowest)
                source = order[holds[np.searchsorted(group[holds], group[later])]]
                later = order[later]
                found.append(np.vstack([all_ids[doc[later]], all_keys[doc[later]], start[later],
                                        all_ids[doc[source]], all_keys[doc[source]], start[source]]))
            del order, start
        ids, keys, doc, places = _by_document(found)
        # Back to the documents: what belongs to one meets in one partition.
        home = (mixed(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)[doc]
        by_home = np.argsort(home, kind="stable")
        rows = [_Edges.packed(int(home[at[0]]), ids, keys, doc[at], places[0, at], source=places[1:, at])
                for at in np.split(by_home, np.flatnonzero(np.diff(home[by_home])) + 1) if len(at)]
        yield _batch(rows)

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, doc, places = _by_document([e.repeated() for e in _read(batches)[0]])
        start, source, source_key, source_start = places
        follows = (np.diff(doc) == 0) & (np.diff(start) == 1) & (np.diff(source_start) == 1)
        follows &= (np.diff(source) == 0) & (np.diff(source_key) == 0) & (source_start[1:] % BLOCK_WORDS != 0)
        first = np.flatnonzero(np.r_[True, ~follows][:len(start)])
        columns = [ids[doc[first]], keys[doc[first]], start[first], np.diff(np.r_[first, len(start)]),
                   source[first], source_key[first], source_start[first]]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=_names(_PASSAGES))

    packed = docs.mapInArrow(edges, _EDGES).repartitionById(parts, F.col("part"))
    return packed.mapInArrow(repeats, _EDGES).repartitionById(parts, F.col("part")).mapInArrow(compact, _PASSAGES)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 7
    return pa.record_batch([pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
                           names=_names(_EDGES))


def _read(batches: Iterator[pa.RecordBatch]) -> tuple[list[_Edges], list[_Edges]]:
    """The edges known to repeat, and those still to be compared."""
    settled, open_ = [], []
    for batch in batches:
        for row in zip(*[batch.column(i).to_pylist() for i in range(1, 7)]):
            edges = _Edges(*row)
            (settled if edges.hashes is None else open_).append(edges)
    return settled, open_


def _by_document(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents (ids, keys) and, in their order, each repeated edge's document, and its first word and source."""
    places = np.hstack([np.zeros((6, 0), np.int64), *found])
    places = places[:, np.lexsort(places[2::-1])]
    ids, keys, start = places[:3]
    new = np.r_[True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])][:len(ids)]
    # Exact copies of a row report the same edges twice.
    doc = np.cumsum(new) - 1
    once = new | np.r_[True, start[1:] != start[:-1]][:len(ids)]
    return ids[new], keys[new], doc[once], places[2:, once]


def _windows(batch: pa.RecordBatch, size: int, hash_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, hash) of every window of ``size`` words in the batch's texts."""
    found, row = [], 0
    for part in slices(batch, "text"):
        words = Words(part.column("text"), blank_separated())
        hashes, doc = _hashes(words, size, hash_bits), words.document()
        at = np.flatnonzero(doc[:len(hashes)] == doc[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
        found.append(((doc[at] + row).astype(np.int32), (at - words.first[doc[at]]).astype(np.int64), hashes[at]))
        row += part.num_rows
    return tuple(np.concatenate(x) for x in zip(*found))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about ``SLICE_BYTES`` of text, joined across small batches."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            held.append(part)
            size += part.column("text").nbytes
            if size >= SLICE_BYTES:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if size or any(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _filter(places: DataFrame) -> np.ndarray:
    """Bits set at the numbers in column ``place``; its size is fixed, however many there are."""
    bits = np.zeros((_FILTER_BITS >> 15, 4096), np.uint8)
    for row in places.groupBy((F.col("place") / (1 << 15)).cast("int").alias("at")).agg(
            F.bitmap_construct_agg(F.col("place") % (1 << 15)).alias("bits")).toLocalIterator():
        bits[row.at] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0


def _place(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_FILTER_BITS))


def _pressed(docs: DataFrame, schema: str, only: np.ndarray | None = None) -> DataFrame:
    """Documents with compressed texts, which take half the shuffle; ``only`` those in a filter."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
        for batch in batches:
            if only is not None:
                batch = batch.filter(pa.array(_holds(only, np.asarray(batch.column("place")))))
            texts = [press(t.as_py().encode()) if t.is_valid else None for t in batch.column("text")]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))

    return docs.mapInArrow(pack, schema)


def _expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, dict]]:
    """Slices of documents, their words, and the columns of all their passages: row in the slice, then the fields."""
    expand = zstandard.ZstdDecompressor().decompress
    is_word = blank_separated()
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [expand(t.as_py()) if t.is_valid else None for t in part.column("text")]
            part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.large_binary()))
            for piece in slices(part, "text"):
                lists = piece.column("spans")
                row = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists).fill_null(0)))
                spans = lists.flatten()
                yield piece, Words(piece.column("text"), is_word), row, {
                    f.name: np.asarray(spans.field(f.name)) for f in spans.type}


def _spans_in_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(id, key, text, spans) of the documents that have any of the spans (id, key, start, n, ...)."""
    only = _filter(spans.select(_place("id", "key").alias("place")))
    texts = _pressed(docs.select("id", "key", _place("id", "key").alias("place"), "text"),
                     "id long, key long, place long, text binary", only)
    fields = [c for c in spans.columns if c not in ("id", "key")]
    lists = spans.groupBy("id", "key").agg(F.collect_set(F.struct(*fields)).alias("spans"))
    return texts.join(lists, ["id", "key"]).select("id", "key", "text", "spans")


def verified_passages(docs: DataFrame, passages: DataFrame, size: int, hash_bits: int = 64) -> DataFrame:
    """(id, key, start, n): the passages whose words equal those at their source."""
    passages = checkpointed(passages)
    source = ["source", "source_key", "source_start", "n"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, row, spans in _expanded(batches):
            text, first = words.text.tobytes(), words.first[row] + spans["start"]
            begin, end = words.start[first], words.end[first + spans["n"] + size - 2]
            found = [hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.record_batch([pa.array(spans[c], pa.int64()) for c in source] + [pa.array(found, pa.binary())],
                                  names=[*source, "digest"])

    # Every passage and its source report their words under the source's coordinates.
    at_source = passages.select(F.col("source").alias("id"), F.col("source_key").alias("key"),
                                F.col("source_start").alias("start"), *source)
    both = passages.select("id", "key", "start", *source).union(at_source)
    found = _spans_in_texts(docs, both).mapInArrow(
        digests, "source long, source_key long, source_start long, n long, digest binary")
    wrong = checkpointed(found.groupBy(*source).agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
                         .where("least <> most").select(*source))
    own = ["id", "key", "start", "n"]
    if wrong.isEmpty():
        return passages.select(*own)
    doubtful = passages.join(wrong, source, "left_semi").select(*own)
    return passages.join(wrong, source, "left_anti").select(*own).union(_compared_as_text(docs, doubtful, size, hash_bits))


def _compared_as_text(docs: DataFrame, doubtful: DataFrame, size: int, hash_bits: int) -> DataFrame:
    """Repeated windows among all those that may share a hash with a doubtful one, found by their words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, row, spans in _expanded(batches):
            hashes = _hashes(words, size, hash_bits)
            first = words.first[row] + spans["start"]
            at = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, a + n) for a, n in zip(first, spans["n"]))])
            yield pa.record_batch([pa.array(np.unique(_hash_place(hashes[at])))], names=["place"])

    suspects = _filter(_spans_in_texts(docs, doubtful).mapInArrow(hashed, "place long"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), blank_separated())
                hashes, doc = _hashes(words, size, hash_bits), words.document()
                at = np.flatnonzero(_holds(suspects, _hash_place(hashes)))
                at = at[doc[at] == doc[at + size - 1]]
                text = words.text.tobytes()
                yield pa.record_batch(
                    [part.column("id").take(pa.array(doc[at])), part.column("key").take(pa.array(doc[at])),
                     pa.array(at - words.first[doc[at]], pa.int64()),
                     pa.array([text[words.start[a]:words.end[a + size - 1]] for a in at], pa.binary())],
                    names=["id", "key", "start", "words"])

    found = docs.select("id", "key", "text").mapInArrow(windows, "id long, key long, start long, words binary")
    lowest = found.groupBy("words").agg(F.min("id").alias("lowest"))
    return found.join(lowest, "words").where("id > lowest").select("id", "key", "start", F.lit(1).cast("long").alias("n"))


def _hashes(words: Words, size: int, bits: int) -> np.ndarray:
    return SpanHashes(words).of(size) >> np.uint64(64 - bits)


def _hash_place(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(_FILTER_BITS)).astype(np.int64)


def remove_repeats(docs: DataFrame, size: int = 13, hash_bits: int = 64) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words of repeated windows.

    Words are cut at ASCII blanks and kept unchanged. A window is ``size`` words in a row of one
    document; all words of a window that also starts in a document with a smaller id go. Windows
    are judged on the input, so the lowest document keeps its passage whole. ``kept`` joins the
    remaining words by one space. Null and empty texts have no words; a null doc_id counts as the
    largest; rows sharing a doc_id are judged each on its own text and never remove each other's.
    Windows meet by ``hash_bits`` bits of their hash before their words are compared; fewer only take longer.
    """
    keys = F.when(F.col("doc_id").isNull(), _KEYS_WITHOUT_ID).otherwise(_KEYS)
    keyed = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
        F.pmod(F.xxhash64("text"), keys).alias("key"), F.col("text").cast("string").alias("text"))
    plain = keyed.select("id", "key", "text")
    passages = verified_passages(plain, repeated_passages(plain, size, hash_bits), size, hash_bits)
    lists = passages.groupBy("id", "key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, row, spans in _expanded(batches):
            edge = np.zeros(len(words) + size + 1, np.int64)
            first = words.first[row] + spans["start"]
            np.add.at(edge, first, 1)
            np.add.at(edge, first + spans["n"] + size - 1, -1)
            gone = np.cumsum(edge)[:len(words)] > 0
            removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
            # Bytes of kept words with the space after each; the last space of a text is cut off.
            keep = np.repeat(~gone, words.end - words.start + 1)
            data = words.text[keep].tobytes()
            upto = np.r_[0, np.cumsum(np.where(gone, 0, words.end - words.start + 1))][words.first]
            kept = [data[a:max(a, b - 1)] for a, b in zip(upto, upto[1:])]
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    joined = _pressed(keyed, f"doc_id {kind}, id long, key long, text binary").join(lists, ["id", "key"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(strip, f"doc_id {kind}, n_words long, n_removed long, kept string")


def kept_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the others."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
