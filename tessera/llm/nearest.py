"""Exact top-k by inner product over a pivot-distance index.

An extra coordinate lifts every vector to the same length, so the largest inner product is the
smallest distance and the triangle inequality applies. Vectors are keyed by their nearest pivot and
their distance to it and stored in that order, in cells of bounded size: the vectors of a pivot at
similar distance form an annulus. A search takes a cell's annuli from the nearest outwards and stops
where the bounds show that no vector further out can enter the best k.

Queries go to the cells in blocks. Each cell answers with its best k per query and these few
rows are ranked once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed

CELL_ROWS = 8192
ANNULUS_ROWS = 512
QUERY_ROWS = 1024
PIVOTS = 32
_PIVOT_SAMPLE = 1024
#: Inner products of float64 numbers are exact up to here.
_EXACT = float(1 << 52)
_LONG = (1 << 63) - 1
_PACKED = "ids binary, vectors binary"


def whole_numbers(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null when the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(F.coalesce(finite, F.lit(False)),
                  F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of ``width`` numbers; shorter ones end in zeros."""
    lengths = np.asarray(pc.list_value_length(column), np.int64)
    values = np.asarray(column.flatten(), np.int64)
    rows = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    rows[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return rows


def _pivots(points: DataFrame, width: int) -> np.ndarray:
    """Vectors far from each other, chosen from a sample of fixed size that does not depend on row order."""
    rows = points.orderBy(F.xxhash64("id"), "id").limit(_PIVOT_SAMPLE).collect()
    sample = _matrix(pa.array([r["vector"] for r in rows], pa.list_(pa.int64())), width).astype(float)
    chosen = [0]
    distance = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(PIVOTS, len(sample)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray, longest: float, lifted: bool) -> np.ndarray:
    """Distance of each vector to each pivot after lifting; queries have zero as extra coordinate."""
    norm, pivot_norm = (vectors ** 2).sum(1), (pivots ** 2).sum(1)
    product = vectors @ pivots.T
    if lifted:
        extra = np.sqrt(np.maximum(0, longest - norm))
        product += extra[:, None] * np.sqrt(np.maximum(0, longest - pivot_norm))
        norm = np.full(len(vectors), longest)
    return np.sqrt(np.maximum(0, norm[:, None] + longest - 2 * product))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            pivots: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best k in one cell; missing ones score minus infinity."""
    top = np.full((len(queries), k), -np.inf)
    names = np.full((len(queries), k), _LONG)
    distance = _to_pivots(vectors, pivots, longest, lifted=True)
    nearest, own = distance.argmin(1), distance.min(1)
    order = np.lexsort((own, nearest))
    nearest, own = nearest[order], own[order]
    cuts = np.flatnonzero(np.r_[True, nearest[1:] != nearest[:-1]])
    cuts = np.concatenate([np.arange(a, b, ANNULUS_ROWS) for a, b in zip(cuts, np.r_[cuts[1:], len(own)])])
    ends = np.r_[cuts[1:], len(own)]
    to_query = _to_pivots(queries, pivots, longest, lifted=False)[:, nearest[cuts]]
    apart = np.maximum(0, np.maximum(to_query - own[ends - 1], own[cuts] - to_query))
    # distance² = |query|² + longest - 2 * score, so a least distance is a greatest score.
    most = ((queries ** 2).sum(1)[:, None] + longest - apart ** 2) / 2 + 1e-6 * (longest + 1)
    for annulus in np.argsort(-most.max(0), kind="stable"):
        open_ = np.flatnonzero(most[:, annulus] >= top[:, -1])
        if not len(open_):
            continue
        rows = order[cuts[annulus]:ends[annulus]]
        scores = queries[open_] @ vectors[rows].T
        scores[ids[rows] == query_ids[open_][:, None]] = -np.inf
        worth = np.flatnonzero((scores >= top[open_, -1:]).any(0))
        top[open_], names[open_] = _best(
            np.concatenate([top[open_], scores[:, worth]], 1),
            np.concatenate([names[open_], np.broadcast_to(ids[rows][worth], (len(open_), len(worth)))], 1), k)
    return top, names


def _search_large(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, vector id, score) with Python's integers, for components too large for float64."""
    exact = vectors.astype(object)
    for query, own in zip(queries.astype(object), query_ids.tolist()):
        scored = sorted((-s, i) for s, i in zip(exact @ query, ids.tolist()) if i != own)[:k]
        yield from ((own, i, max(-_LONG - 1, min(_LONG, -s))) for s, i in scored)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product for each query.

    Both inputs have an id (long) and a vector (array of long); rows where either is null take no part.
    Shorter vectors count as ending in zeros. Ties go to the smaller id; a query never finds rows
    with its own id. Repeated queries are answered once, repeated rows of a vector once. A score
    beyond the range of a long is held at its end.
    """
    spark = vectors.sparkSession
    points = checkpointed(vectors.where("id is not null and vector is not null").distinct())
    asked = queries.where("id is not null and vector is not null").distinct()
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    facts = points.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(norm).alias("norm")).first()
    asked_facts = asked.agg(F.max(F.size("vector")).alias("width"), F.max(norm).alias("norm")).first()
    width = max(facts["width"] or 0, asked_facts["width"] or 0, 1)
    longest = max(facts["norm"] or 0.0, 1.0)
    exact = max(longest, asked_facts["norm"] or 0.0) < _EXACT
    pivots = _pivots(points, width) if facts["n"] else np.zeros((1, width))
    cells = max(1, -(-facts["n"] // CELL_ROWS))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = _to_pivots(_matrix(batch.column("vector"), width).astype(float), pivots, longest, lifted=True)
            yield pa.record_batch([pa.array(distance.argmin(1)), pa.array(distance.min(1)), *batch.columns],
                                  names=["pivot", "distance", *batch.schema.names])

    def packed(rows: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = []

            def full(table: pa.Table) -> pa.RecordBatch:
                table = table.combine_chunks()
                return pa.record_batch(
                    [pa.array([np.asarray(table["id"], np.int64).tobytes()], pa.binary()),
                     pa.array([_matrix(table["vector"].combine_chunks(), width).tobytes()], pa.binary())],
                    names=["ids", "vectors"])

            for batch in batches:
                held.append(batch)
                while sum(b.num_rows for b in held) >= rows:
                    table = pa.Table.from_batches(held)
                    yield full(table.slice(0, rows))
                    held = table.slice(rows).to_batches()
            if any(b.num_rows for b in held):
                yield full(pa.Table.from_batches(held))
        return pack

    index = (points.mapInArrow(key, "pivot long, distance double, id long, vector array<long>")
             .repartitionByRange(cells, "pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
             .select("id", "vector").mapInArrow(packed(CELL_ROWS), _PACKED))
    # The stored index numbers its cells once, so a repeated task sees the same ones.
    index = checkpointed(index.withColumn("cell", F.monotonically_increasing_id()))
    blocks = asked.repartition("id").mapInArrow(packed(QUERY_ROWS), _PACKED).toDF("query_ids", "queries")
    numbers = F.array(*[F.lit(r["cell"]) for r in index.select("cell").collect()]).cast("array<long>")
    work = blocks.withColumn("cell", F.explode(numbers)).join(index, "cell")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                query = np.frombuffer(row["queries"], np.int64).reshape(-1, width)
                stored = np.frombuffer(row["vectors"], np.int64).reshape(-1, width)
                if exact:
                    scores, names = _search(query.astype(float), query_ids, stored.astype(float), ids, pivots, longest, k)
                    found = np.isfinite(scores)
                    columns = [np.repeat(query_ids, found.sum(1)), names[found], scores[found].astype(np.int64)]
                else:
                    columns = np.array(list(_search_large(query, query_ids, stored, ids, k)), np.int64).reshape(-1, 3).T
                yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (work.mapInArrow(answer, "query_id long, vec_id long, score long").distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(stored, stored.where(F.col("id") % 20 == 0), k=20)
