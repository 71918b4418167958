"""Prepares a corpus of documents for training, stage by stage.

``STAGES`` names the stages in order. Each takes the documents that the stage before it kept and
returns those that it keeps; the last returns the training mix. ``run`` applies them to the
``documents`` table of a folder and stores what each stage keeps, so a stopped run loses one stage
at most.

Every stage takes null and empty texts as texts without words, which it keeps unless they are copies of
each other, and leaves columns that it does not know as they are. Rows that repeat count once from the
second stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, credentials, fingerprints, mixing, toxicity
from tessera.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the judged ones, does not find toxic.

    A document without words is judged like any other, by the models' intercepts; repeated rows are all kept
    or all dropped.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_documents(docs, toxicity.train_chain(toxicity.labelled_documents(docs, labels)))
    return scored.where(F.col("p_toxic") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without words form one group. Rows equal in id and text are kept once.
    """
    groups = fingerprints.near_duplicates(docs, shingle_words=3, max_bits=3)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    first = docs.join(kept.distinct(), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return first.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark; those without words are clean."""
    return contamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), size=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each secret in their texts replaced by a mark; null texts stay null."""
    clean = credentials.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, with the number of words that it takes of each.

    Documents without words are never taken. A null source is a source of its own.
    """
    mixed = mixing.mix(docs, weights=[3.0, 1.0, 2.0], share=1.5).where(F.col("taken") > 0)
    taken = mixed.select("key", "size", "source_size", "target", "taken").dropDuplicates(["key"])
    clash = [c for c in taken.columns if c in docs.columns]
    return docs.drop(*clash).withColumn("key", mixing.document_key()).join(taken, "key").drop("key")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
