"""Near-duplicate documents by SimHash: fingerprints a few bits apart, linked into groups.

Every document gets a 64-bit SimHash of its word shingles. Fingerprints within
``max_bits`` differing bits are linked, and linked fingerprints form a group.
Links are found with BK-trees, whose children are keyed by their Hamming distance
to the parent, so a search follows only the edges within the radius.

A tree over all fingerprints would grow with the data. Fingerprints are therefore
dealt into shards: cut the bits into ``max_bits + 1`` bands, and two fingerprints
within the radius agree on at least one whole band. A shard holds the distinct
fingerprints that agree on a band. One that is still too large is cut again by the
same argument on its remaining bits, until every tree is small; no link is lost and
no fingerprint is compared outside its shards. A shard reports a spanning forest of
its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..session import checkpointed
from .words import Words, blank_separated, slices

SEED = 42
SHARD_LIMIT = 2048
_ALL_BITS = (1 << 64) - 1


def signed(value: int) -> int:
    """The 64 bits of ``value`` as a signed long."""
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint): 64-bit SimHash of each document's word shingles, as a signed long.

    Texts are lower-cased (A to Z only) and cut at ASCII blanks. A bit is set when more than
    half of the shingle hashes (XXH64, repeats included) set it. A document with fewer words
    than a shingle has one shingle of all its words; one without words (null or empty text)
    has fingerprint zero.
    """
    is_word = blank_separated()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), is_word, lower=True)
                prints = _simhash(words, shingle_words)
                yield pa.record_batch([part.column("doc_id"), pa.array(prints.view(np.int64))],
                                      names=["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(scan, "doc_id long, fingerprint long")


def _simhash(words: Words, size: int) -> np.ndarray:
    counts = words.counts
    prints = np.zeros(len(counts), np.uint64)
    shingles = np.where(counts == 0, 0, np.maximum(1, counts - size + 1))
    filled = np.flatnonzero(shingles)
    if not len(filled):
        return prints
    begins = np.cumsum(shingles[filled]) - shingles[filled]
    total = int(shingles.sum())
    first = np.repeat(words.first[:-1][filled] - begins, shingles[filled]) + np.arange(total)
    last = np.minimum(first + size, np.repeat(words.first[1:][filled], shingles[filled])) - 1
    text, digest = words.text.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in
                          zip(words.start[first].tolist(), words.end[last].tolist())), np.uint64, total)
    # 4,096 documents' worth of bits at a time would not bound a long text: sum blocks of hashes instead.
    votes = np.zeros((len(filled), 64), np.int64)
    owner = np.repeat(np.arange(len(filled)), shingles[filled])
    for a in range(0, total, 1 << 16):
        own = owner[a:a + (1 << 16)]
        cuts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        bits = np.unpackbits(hashes[a:a + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes[own[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    majority = np.packbits(2 * votes > shingles[filled][:, None], axis=1)
    prints[filled] = majority.view(">u8").ravel()
    return prints


class BKTree:
    """Integers under Hamming distance; each child is keyed by its distance to its parent."""

    def __init__(self) -> None:
        self._root: int | None = None
        self._children: dict[int, dict[int, int]] = {}

    def add(self, value: int) -> None:
        """Insert a value; one that the tree already holds changes nothing."""
        if value in self._children:
            return
        self._children[value] = {}
        if self._root is None:
            self._root = value
            return
        node = self._root
        while (child := self._children[node].get(distance := (node ^ value).bit_count())) is not None:
            node = child
        self._children[node][distance] = value

    def within(self, value: int, radius: int) -> list[int]:
        """Stored values at most ``radius`` bits from ``value``."""
        found, waiting = [], [] if self._root is None else [self._root]
        while waiting:
            node = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            children = self._children[node]
            if children:
                waiting += [c for d, c in children.items() if distance - radius <= d <= distance + radius]
        return found


def _forest(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect every pair of values within the radius, one fewer than each group has."""
    tree, links, group = BKTree(), [], {}

    def root(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    for value in dict.fromkeys(values):
        group[value] = value
        for near in tree.within(value, radius):
            a, b = root(value), root(near)
            if a != b:
                group[a] = b
                links.append((value, near))
        tree.add(value)
    return links


def _next_masks(mask: int, bands: int) -> list[int]:
    """``mask`` extended by each band of the bits that it leaves free."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in band) for band in np.array_split(np.array(free, object), bands)]


def _shards(prints: DataFrame, max_bits: int) -> DataFrame:
    """(mask, shard, fingerprint): every pair within the radius shares a shard of bounded size."""
    masks, waiting, ready = [0], prints.select(F.lit(0).cast("long").alias("mask"), "fingerprint"), None
    while masks:
        finer = {m: _next_masks(m, max_bits + 1) for m in masks}
        cases = F.create_map(*[c for m, more in finer.items() for c in (
            F.lit(signed(m)), F.array(*[F.lit(signed(x)) for x in more]))])
        dealt = (
            waiting.select(F.explode(cases[F.col("mask")]).alias("mask"), "fingerprint")
            .select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("shard"), "fingerprint"))
        if len({x for more in finer.values() for x in more}) < sum(map(len, finer.values())):
            # Different masks led to the same finer one, so a fingerprint can reach a shard twice.
            dealt = dealt.distinct()
        dealt = checkpointed(dealt)
        large = checkpointed(dealt.groupBy("mask", "shard").count().where(F.col("count") > SHARD_LIMIT)
                             .select("mask", "shard"))
        cut = {r["mask"] & _ALL_BITS for r in large.select("mask").distinct().collect()}
        small = dealt.join(large, ["mask", "shard"], "left_anti") if cut else dealt
        ready = small if ready is None else ready.unionByName(small)
        # Bits that leave at most SHARD_LIMIT values apart cannot fill a shard, so this ends.
        masks = sorted(cut)
        waiting = dealt.join(large, ["mask", "shard"], "left_semi") if cut else None
    return ready


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(hi, lo): links between distinct fingerprints that connect all those within ``max_bits`` bits."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(values: np.ndarray) -> list[tuple[int, int]]:
            return _forest([int(v) & _ALL_BITS for v in values], max_bits) if len(values) > 1 else []

        held, key = np.zeros(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([np.asarray(batch.column("mask")), np.asarray(batch.column("shard"))], 1)
            values = np.asarray(batch.column("fingerprint"))
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(values)]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                if key != (this := tuple(keys[a])):
                    found += linked(held)
                    held, key = values[a:b], this
                else:
                    held = np.concatenate([held, values[a:b]])
            yield _pairs(found)
        yield _pairs(linked(held))

    shards = _shards(prints, max_bits).repartition("mask", "shard").sortWithinPartitions("mask", "shard")
    return shards.mapInArrow(search, "hi long, lo long").distinct()


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array([(signed(a), signed(b)) for a, b in found], np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(pairs.max(1)), pa.array(pairs.min(1))], names=["hi", "lo"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's SimHash and group.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits. Documents without words all have fingerprint zero and are linked like any
    others. Rows that share a doc_id keep a row each; a null doc_id never names a group unless
    nothing else is in it. Other columns of ``docs`` are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    first = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    edges = links(first, max_bits).select(F.lit(0).alias("experiment_id"), "hi", "lo")
    roots = component_roots(edges).select(F.col("node").alias("fingerprint"), "root")
    members = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    members = checkpointed(members)
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash (three-word shingles) and its group (at most three bits apart)."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
