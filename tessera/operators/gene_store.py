"""Distinct genes per experiment, kept as bitmaps that new molecules update without the old ones.

Every gene name gets a number when it is first seen. An experiment's genes are then a set of bits, and
the sets of several deliveries join by a bitwise or. A store is a folder with a step per delivery:
``genes`` (the names it numbered) and ``bitmaps`` (the genes of its own molecules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordered import row_positions
from ..session import child_folders, completed_attempt, durable_write
from ..sources.settings import Settings
from .metrics import keep_condition

_GENES = "feature_name string, number long"
_BITMAPS = "experiment_id string, row long, bits binary"


def _stored(spark: SparkSession, folder: str, table: str, schema: str, before: str | None = None) -> DataFrame:
    steps = [s for s in child_folders(spark, folder) if before is None or s != before]
    paths = [p for s in steps if (p := completed_attempt(spark, f"{folder}/{s}/{table}"))]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_molecules(transcripts: DataFrame, settings: Settings, folder: str, delivery: str) -> None:
    """Add the kept genes of a delivery of molecules, read once; a delivery added before changes nothing.

    Deliveries are added one after another. Copies of a molecule, in one delivery or several, count once.
    """
    spark = transcripts.sparkSession
    found = transcripts.groupBy("experiment_id", "feature_name").agg(
        F.max(F.coalesce(keep_condition(settings), F.lit(False))).alias("kept"))
    found = spark.read.parquet(durable_write(found, f"{folder}/{delivery}/found"))
    known = _stored(spark, folder, "genes", _GENES, before=delivery)
    new = found.where("kept").select("feature_name").distinct().join(known, "feature_name", "left_anti")
    last = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    numbered = row_positions(new, [F.col("feature_name")], out="number").withColumn("number", F.col("number") + last)
    durable_write(numbered.select("feature_name", "number"), f"{folder}/{delivery}/genes")
    numbers = _stored(spark, folder, "genes", _GENES)
    # An experiment without a kept gene has a row without bits.
    bits = (found.select("experiment_id", F.when(F.col("kept"), F.col("feature_name")).alias("feature_name"))
            .join(numbers, "feature_name", "left").groupBy("experiment_id", F.bitmap_bucket_number("number").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    durable_write(bits, f"{folder}/{delivery}/bitmaps")


def stored_gene_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(experiment_id, n_genes) over all deliveries, as ``count_genes`` gives it over all molecules."""
    merged = _stored(spark, folder, "bitmaps", _BITMAPS).groupBy("experiment_id", "row").agg(F.bitmap_or_agg("bits").alias("bits"))
    genes = F.when(F.col("row").isNotNull(), F.bitmap_count("bits"))
    return merged.groupBy("experiment_id").agg(F.coalesce(F.sum(genes), F.lit(0)).alias("n_genes"))
