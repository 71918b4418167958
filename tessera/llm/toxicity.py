"""Toxicity of documents by a classifier chain.

The categories are predicted in a fixed order. Each one has a linear model (logistic regression
with an L1 penalty over the hashed words of a text and their beginnings, which inflected and
compound words share) that also sees the probabilities of the
categories before it. To train it, those probabilities come from models that did not see the
document (out-of-fold predictions), so a later model learns how far the earlier ones can be
trusted on new text.

Training reads at most ``TRAINING_DOCS`` labelled documents, chosen by a hash of their id; scoring
reads every document whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import checkpointed
from .words import Words, letters_and_digits, slices, word_hashes

TRAINING_DOCS = 20_000
WORD_BITS = 17
BEGINNING_BYTES = 5
FOLDS = 2
PENALTY = 0.0002
#: More find no more toxic documents that training has not seen.
ITERATIONS = 12
_TASKS = 6
THRESHOLD = 0.35
#: Order of the categories: whether a text is of low quality tells something about the next one.
CATEGORIES = ["low_quality", "toxic"]


@dataclass(frozen=True)
class Link:
    """One linear model of the chain: a weight for each hashed word and for each earlier category."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float


def _word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(document, hashed word or beginning of a word), each pair once, by document."""
    words = Words(texts, letters_and_digits(), lower=True)
    numbers, distinct = words.numbered()
    half = np.int64(1 << WORD_BITS - 1)
    whole, begun = [(word_hashes(w) >> np.uint64(65 - WORD_BITS)).astype(np.int64)[numbers]
                    for w in (distinct, [w[:BEGINNING_BYTES] for w in distinct])]
    document = words.document() << WORD_BITS
    pairs = np.unique(np.concatenate([document | whole, document | half | begun]))
    return pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)


def chain_probabilities(texts: pa.Array, chain: list[Link]) -> np.ndarray:
    """Probability of each category (columns) for each text."""
    document, slot = _word_sets(texts)
    result = np.zeros((len(texts), len(chain)))
    for i, link in enumerate(chain):
        score = np.bincount(document, link.words[slot], len(texts)) + result[:, :i] @ link.earlier + link.intercept
        result[:, i] = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
    return result


def _word_vectors(labelled: DataFrame, categories: list[str]) -> DataFrame:
    """(fold, categories, slots): the hashed words of each labelled text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                document, slot = _word_sets(part.column("text"))
                slots = np.split(slot, np.searchsorted(document, np.arange(1, part.num_rows)))
                yield pa.record_batch([*part.columns[1:], pa.array(slots, pa.list_(pa.int32()))],
                                      names=[*part.schema.names[1:], "slots"])

    labels = ", ".join(f"{c} double" for c in categories)
    return labelled.select("text", "fold", *categories).mapInArrow(hashed, f"fold int, {labels}, slots array<int>")


def _used_slots(rows: DataFrame) -> np.ndarray:
    """The slots of the word table that any row uses, ascending; at most the whole table."""
    used = rows.select(F.explode("slots").alias("slot")).distinct().toArrow().column("slot")
    return np.sort(np.asarray(used, np.int64))


def _fit(rows: DataFrame, used: np.ndarray, category: str, earlier: list[str]) -> Link:
    # A slot without words has no weight, so the model is fitted over the used ones alone.
    size = len(used) + len(earlier)

    @F.udf(VectorUDT())
    def vector(slots, before):
        places = np.searchsorted(used, slots).tolist()
        return SparseVector(size, [*places, *range(len(used), size)], [1.0] * len(places) + list(before))

    before = F.array(*[F.col(c) for c in earlier]).cast("array<double>")
    features = rows.select(F.col(category).alias("label"), vector("slots", before).alias("features")).persist()
    labels = [r["label"] for r in features.select("label").distinct().collect()]
    if len(labels) < 2:
        # Nothing to tell apart: always the label that there is, or no when there is none.
        features.unpersist()
        certain = 20.0 if labels == [1.0] else -20.0
        return Link(np.zeros(1 << WORD_BITS), np.zeros(len(earlier)), certain)
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=ITERATIONS, standardization=False).fit(features)
    features.unpersist()
    weights, words = model.coefficients.toArray(), np.zeros(1 << WORD_BITS)
    words[used] = weights[:len(used)]
    return Link(words, weights[len(used):], float(model.intercept))


def _with_columns(rows: DataFrame, names: list[str]) -> StructType:
    return StructType([*rows.schema.fields, *[StructField(n, DoubleType()) for n in names]])


def _with_probability(rows: DataFrame, links: list[Link], category: str, earlier: list[str]) -> DataFrame:
    """Adds ``p_<category>``, each row judged by the model of its own fold."""
    words = np.stack([link.words for link in links])
    after = np.stack([link.earlier for link in links])
    intercepts = np.array([link.intercept for link in links])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = np.asarray(batch.column("fold"))
            slots = [np.asarray(s.values, np.int64) if s.is_valid else [] for s in batch.column("slots")]
            score = np.array([words[f, s].sum() for f, s in zip(fold, slots)]) + intercepts[fold]
            for i, name in enumerate(earlier):
                score += after[fold, i] * np.asarray(batch.column(name))
            yield batch.append_column(f"p_{category}", pa.array(1 / (1 + np.exp(-np.clip(score, -500, 500)))))

    return rows.mapInArrow(judge, _with_columns(rows, [f"p_{category}"]))


def train_chain(labelled: DataFrame, categories: list[str] = CATEGORIES, most: int = TRAINING_DOCS) -> list[Link]:
    """Models for ``categories`` in their order, from rows with doc_id, text and a 0/1 column for each.

    Rows with a null label are left out; null texts have no words. At most ``most`` rows are used.
    """
    known = labelled.dropna(subset=categories)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select(
        F.col("text").cast("string").alias("text"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).cast("int").alias("fold"),
        *[F.col(c).cast("double").alias(c) for c in categories])
    rows = checkpointed(_word_vectors(chosen.repartition(_TASKS), categories))
    used, chain, earlier = _used_slots(rows), [], []
    for i, category in enumerate(categories):
        chain.append(_fit(rows, used, category, earlier))
        if i + 1 < len(categories):
            folds = [_fit(rows.where(F.col("fold") != f), used, category, earlier) for f in range(FOLDS)]
            rows = checkpointed(_with_probability(rows, folds, category, earlier))
            earlier.append(f"p_{category}")
    return chain


def score_documents(docs: DataFrame, chain: list[Link], categories: list[str] = CATEGORIES) -> DataFrame:
    """``docs`` plus ``p_<category>`` for each category.

    Null and empty texts are judged by the intercepts alone. Rows and other columns stay as they
    are; columns of the new names are replaced.
    """
    names = [f"p_{c}" for c in categories]
    kept = docs.drop(*names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for name, column in zip(names, chain_probabilities(part.column("text"), chain).T):
                    part = part.append_column(name, pa.array(column))
                yield part

    return kept.mapInArrow(score, _with_columns(kept, names))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, low_quality, toxic) of the documents with judgements (doc_id, quality, toxic)."""
    # Labels are cut to the training size first, so only their documents' texts are used.
    chosen = (labels.dropna(subset=["doc_id", "quality", "toxic"]).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(TRAINING_DOCS))
    # At most TRAINING_DOCS rows of three numbers: small enough to broadcast at any size of corpus.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxic"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the probability of each category and whether it is toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    chain = train_chain(labelled_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = score_documents(docs, chain)
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= THRESHOLD).alias("toxic"))
