"""Molecules counted by cell, and genes that cannot be told from an experiment's background."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.settings import Settings
from .metrics import KEY, is_control, keep_condition, measured_condition

NO_CELL = "UNASSIGNED"
#: Standard deviations above the mean control count up to which a gene counts as background.
NOISE_SPREAD = 3


def background_genes(transcripts: DataFrame, settings: Settings) -> DataFrame:
    """(experiment_id, feature_name, transcript_count, noise_limit): genes seen no more often than noise.

    The limit is the mean count of all control probes in the experiment, those it lacks included, plus
    three sample standard deviations. With fewer than two controls there is no limit and no row.
    """
    control = is_control(F.col("feature_name"), settings.control_prefixes)
    controls = transcripts.where(control).select("feature_name").distinct().count()
    counts = checkpointed(transcripts.where(measured_condition(settings)).select(*KEY, "feature_name").dropDuplicates(KEY)
                          .groupBy("experiment_id", "feature_name").agg(F.count("*").alias("transcript_count")))
    n = F.col("transcript_count").cast("double")
    sums = counts.where(control).groupBy("experiment_id").agg(F.sum(n).alias("sum"), F.sum(n * n).alias("squares"))
    mean = F.col("sum") / controls if controls else F.lit(None)
    variance = F.greatest(F.lit(0.0), F.col("squares") - F.col("sum") * mean) / (controls - 1) if controls > 1 else F.lit(None)
    limits = sums.select("experiment_id", (mean + NOISE_SPREAD * F.sqrt(variance)).alias("noise_limit"))
    return (counts.where(~control).join(limits, "experiment_id").where(F.col("transcript_count") <= F.col("noise_limit"))
            .select("experiment_id", "feature_name", "transcript_count", "noise_limit"))


def cell_table(transcripts: DataFrame, settings: Settings) -> DataFrame:
    """(experiment_id, cell_id, n_transcripts, x_um, y_um, genes, counts): kept molecules of every cell.

    ``genes`` are in code point order, with their ``counts`` beside them; the position is the mean of the
    cell's molecules.
    """
    kept = (transcripts.where(keep_condition(settings) & (F.col("cell_id") != NO_CELL))
            .select(*KEY, "cell_id", "feature_name", "x_location", "y_location").dropDuplicates(KEY))
    genes = kept.groupBy("experiment_id", "cell_id", "feature_name").agg(
        F.count("*").alias("n"), F.sum(F.col("x_location").cast("double")).alias("x"), F.sum(F.col("y_location").cast("double")).alias("y"))
    cells = genes.groupBy("experiment_id", "cell_id").agg(
        F.sum("n").alias("n_transcripts"), (F.sum("x") / F.sum("n")).alias("x_um"), (F.sum("y") / F.sum("n")).alias("y_um"),
        F.array_sort(F.collect_list(F.struct("feature_name", "n"))).alias("found"))
    return cells.select("experiment_id", "cell_id", "n_transcripts", "x_um", "y_um",
                        F.col("found.feature_name").alias("genes"), F.col("found.n").alias("counts"))


def publish_cells(cells: DataFrame, folder: str) -> DataFrame:
    """Add ``cells`` to the table in ``folder``; they replace earlier ones of their experiments alone.

    Every experiment has a folder with one part for each time it was published; returns the table read back.
    """
    run = f"{time.time_ns():020d}"
    # An experiment's cells meet in one task, a very large one's in a few: else every task adds a file to every folder.
    (cells.withColumns({"experiment": F.col("experiment_id"), "run": F.lit(run)}).hint("rebalance", "experiment")
     .write.mode("append").partitionBy("experiment", "run").parquet(folder))
    return read_cells(cells.sparkSession, folder)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The newest cells of every published experiment."""
    schema = ("experiment_id string, cell_id string, n_transcripts long, x_um double, y_um double, genes array<string>, "
              "counts array<long>, experiment string, run string")
    cells = spark.read.schema(schema).parquet(folder)
    newest = cells.groupBy("experiment").agg(F.max("run").alias("run"))
    return cells.join(newest, ["experiment", "run"], "left_semi").drop("experiment", "run")
