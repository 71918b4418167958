"""Molecules stored in buckets, so that removing copies and counting tiles never shuffles them again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.metrics import KEY
from .tables import BatchInputs


def store_molecules(transcripts: DataFrame, table: str, buckets: int) -> None:
    """Write molecules to the new table ``table``, bucketed and sorted by experiment and molecule.

    Both columns place a molecule, so a large experiment spreads over all buckets and all copies of a
    molecule share one. Use about as many ``buckets`` as a join of the molecules would have partitions.
    """
    (transcripts.repartition(buckets, *KEY).write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(table))


@dataclass
class BucketedInputs(BatchInputs):
    """A batch folder whose molecules come from a table that ``store_molecules`` wrote."""

    molecule_table: str = ""

    @property
    def transcripts(self) -> DataFrame:
        return self.spark.table(self.molecule_table)


def open_inputs(spark: SparkSession, folder: str, molecule_table: str) -> BucketedInputs:
    return BucketedInputs(spark, folder, molecule_table=molecule_table)
