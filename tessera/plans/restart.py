"""A QC batch that can stop at any point and resume with the same inputs.

The run is a sequence of durable steps under the work folder: the status of
every request, the per-experiment metrics (the only step that reads the
molecules, done once for the whole batch), then the records of the requests in
chunks by a hash of their id. Spark's commit protocol writes ``_SUCCESS`` only
when a step's output is complete, and that marker is the progress record; a
restart skips every finished step and chunk, and writes an unfinished one
again into a new folder. The merged tracker is published
once, after every chunk is done, and a run that finds it published returns it
unchanged, so no record is ever merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tracker as trk
from ..session import completed_attempt, durable_write
from .batch import RECORD_OUTPUT, QCRun


def chunk_of(request_id, chunks: int):
    return F.pmod(F.xxhash64(request_id), F.lit(chunks))


def resumable_batch(spark: SparkSession, folder: str, work: str, chunks: int = 4,
                    stop_after: int | None = None) -> DataFrame | None:
    """Run (or resume) a chunked QC batch; returns the published tracker, or None if stopped early.

    ``stop_after`` ends the run after that many newly finished chunks, as a
    stop part way would. Every step is written with ``durable_write``: a step
    already finished is reused, one cut short is written again in a new folder,
    and nothing under ``work`` is ever overwritten.
    """
    run = QCRun.open(spark, folder)
    run.require_tracker()
    published = completed_attempt(spark, f"{work}/tracker")
    if published is not None:
        return spark.read.parquet(published)
    # A finished step is looked for first: building its table already costs molecule scans.
    status_table = spark.read.parquet(
        completed_attempt(spark, f"{work}/status") or durable_write(run.status(), f"{work}/status"))
    qc_table = spark.read.parquet(
        completed_attempt(spark, f"{work}/experiment_qc") or durable_write(run.experiment_qc(), f"{work}/experiment_qc"))
    finished = 0
    done = []
    for chunk in range(chunks):
        step = f"{work}/records/chunk-{chunk}"
        existing = completed_attempt(spark, step)
        if existing is not None:
            done.append(existing)
            continue
        if stop_after is not None and finished >= stop_after:
            return None
        part = run.requests.where(chunk_of(F.col("request_id"), chunks) == chunk)
        records = QCRun(spark, run.inputs, run.settings, part, qc_table, status_table).records()
        done.append(durable_write(records.select(*RECORD_OUTPUT), step))
        finished += 1
    merged = trk.tracker_upsert(run.tracker(), spark.read.parquet(*done))
    return spark.read.parquet(durable_write(merged, f"{work}/tracker"))


def batch_status(spark: SparkSession, work: str) -> DataFrame:
    """Status of every request of a resumable batch, as written by its first step."""
    return spark.read.parquet(completed_attempt(spark, f"{work}/status"))
