"""Streaming jobs give the batch answer, also across a restart with the same state folder."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from tessera.plans.jobs import _tracker
from tessera.plans.restart import resumable_batch
from tessera.plans import jobs


def split_table(source, name, parts, target):
    table = pq.read_table(f"{source}/{name}.parquet")
    # Reverse the order so that copies and late rows arrive in a different order than stored.
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{target}/{name}-{i:03d}.parquet")


def test_resumed_batch_equals_one_run(spark):
    folder = str(data_dir() / "odd")
    work = tempfile.mkdtemp(prefix="restart-")
    assert resumable_batch(spark, folder, f"{work}/a", chunks=3, stop_after=1) is None
    resumed = resumable_batch(spark, folder, f"{work}/a", chunks=3)
    again = resumable_batch(spark, folder, f"{work}/a", chunks=3)
    single = jobs.QCRun.open(spark, folder).merged_tracker()
    rows = lambda df: sorted(map(tuple, df.orderBy("position").collect()))
    assert rows(resumed) == rows(single) == rows(again)
    assert resumed.where(F.col("barcode").isNull()).count() == 0


def _stage(source, staged, files):
    import shutil

    for f in files:
        shutil.copy(f"{source}/{f}", f"{staged}/{f}")
