"""The tracker over time: outdated lines computed anew, and runs that continue month after month."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import metrics as met
from ..operators import regions as reg
from ..operators import tracker as trk
from ..session import checkpointed
from . import masks
from .batch import RECORD_OUTPUT, QCRun, experiment_metrics, wanted_tiles


def recompute_history(run: QCRun, location: str) -> DataFrame:
    """Recompute the metrics of lines from other engine versions, where their molecules still exist.

    Writes the whole tracker to the new folder ``location``, from which a next run can continue, and
    returns its lines with their ``status``: current, recomputed or no_molecules. A recomputed line
    takes all metric cells anew, nulls included, and the current version; other cells and lines stay.
    """
    version = F.lit(run.settings.engine_version).cast("string")
    lines = run.tracker().withColumn("outdated", ~F.col("engine_version").eqNullSafe(version))
    outdated = lines.where("outdated").select("experiment_id").distinct()
    fresh = experiment_metrics(run.molecules(), run.inputs.stain_rows, outdated, outdated, run.settings)
    fresh = fresh.select("experiment_id", F.struct(*trk.GAP_COLUMNS).alias("fresh"))
    redone = F.col("outdated") & F.col("fresh").isNotNull()
    status = F.when(~F.col("outdated"), "current").when(redone, "recomputed").otherwise("no_molecules")
    updated = checkpointed(lines.join(fresh, "experiment_id", "left").select(*_renewed(redone, version), status.alias("status")))
    trk.write_tracker(updated.select(F.col("line_no").alias("position"), *trk.TRACKER_COLUMNS), location)
    return updated


def _renewed(redone: Column, version: Column) -> list[Column]:
    """The columns of tracker lines, whose metric cells come from ``fresh`` where ``redone`` holds."""
    cells = {c: F.when(redone, F.col("fresh")[c]).otherwise(F.col(c)) for c in trk.GAP_COLUMNS}
    cells["engine_version"] = F.when(redone, version).otherwise(F.col("engine_version"))
    return [F.col("line_no"), *[cells.get(c, F.col(c)).alias(c) for c in trk.TRACKER_COLUMNS]]


def changed_bundles(run: QCRun, location: str, mask_store: str) -> DataFrame:
    """Redo QC for experiments whose molecules or image changed after their last request.

    Their metrics overwrite those in all their tracker lines, nulls included, and their region masks are
    replaced in ``mask_store``. The whole tracker is written to the new folder ``location``. Returns a row
    per requested experiment: recomputed, unchanged or no_molecules, and the new values.
    """
    spark, settings = run.spark, run.settings
    times = checkpointed(masks.file_times(run.requests, run.inputs.bundle_files, settings))
    last = run.requests.groupBy("experiment_id").agg(F.max("submitted_at").alias("last_qc_at"), F.max("request_id").alias("request_id"))
    present = run.genes().select("experiment_id", F.lit(True).alias("present"))
    status = (F.when(F.col("present").isNull(), "no_molecules")
              .when(F.col("files_at") > F.col("last_qc_at"), "recomputed").otherwise("unchanged"))
    decided = checkpointed(last.join(times, "experiment_id", "left").join(present, "experiment_id", "left").withColumn("status", status))
    changed = decided.where("status = 'recomputed'").select("experiment_id", "request_id")
    tiles = wanted_tiles(run.molecules(), changed.select("experiment_id"), settings)
    masks.store_masks(run, mask_store, f"{time.time_ns():020d}", changed, times, tiles)
    metrics = met.experiment_metrics(run.genes().join(changed, "experiment_id", "left_semi"), tiles, settings)
    fresh = checkpointed(reg.with_regions(metrics, masks.stored_areas(spark, mask_store, settings)).select(
        "experiment_id", F.struct(*trk.GAP_COLUMNS).alias("fresh")))
    redone, version = F.col("fresh").isNotNull(), F.lit(settings.engine_version).cast("string")
    lines = run.tracker().join(fresh, "experiment_id", "left")
    trk.write_tracker(lines.select(*_renewed(redone, version)).withColumnRenamed("line_no", "position"), location)
    count = lines.where(redone).groupBy("experiment_id").agg(F.count("*").alias("tracker_lines"))
    shown = ["filtered_transcript_count", "transcript_density_um2_per_gene", "damage_percent", "detachment_percent"]
    return decided.join(count, "experiment_id", "left").join(fresh, "experiment_id", "left").select(
        "experiment_id", "last_qc_at", F.col("files_at").alias("changed_at"), "status",
        F.coalesce("tracker_lines", F.lit(0)).cast("long").alias("tracker_lines"), *[F.col("fresh")[c].alias(c) for c in shown])


def successive_runs(run: QCRun, folder: str) -> DataFrame:
    """Merge each month's requests into the tracker file that the month before saved.

    The tracker is saved as CSV under the new folder ``folder`` before the first run and after every
    one. Returns a row per month (UTC, of ``submitted_at``) with what its run changed. Records without
    a barcode, and requests without a time, are left out.
    """
    run.require_tracker()
    month = F.trunc("submitted_at", "month").alias("run_month")
    # A request's record does not depend on the month, so the molecules are read once for all runs.
    text = [c for c in trk.RECORD_COLUMNS if trk.TYPES[c] == "string"]
    records = run.records().select(*RECORD_OUTPUT).withColumns({c: trk.parse_cell(F.col(c), "string")[0] for c in text})
    records = checkpointed(records.where(F.col("barcode").isNotNull()).join(
        run.requests.select("request_id", month), "request_id"))
    # One row for each month of the service's life.
    months = (run.requests.select("request_id", month).join(records.select("request_id", F.lit(1).alias("record")),
                                                            "request_id", "left")
              .where(F.col("run_month").isNotNull()).groupBy("run_month").agg(F.count("record").alias("records"))
              .orderBy("run_month").collect())
    parts = int(run.spark.conf.get("spark.sql.shuffle.partitions"))
    saved = f"{folder}/start.csv"
    trk.export_csv(run.tracker(), saved, parts)
    before = trk.open_tracker(run.spark, saved)
    lines, changes = before.count(), []
    for start, n_records in months:
        new = records.where(F.col("run_month") == start).drop("run_month")
        appended, filled = trk.merge_changes(before, new)
        saved = f"{folder}/{start:%Y-%m}.csv"
        trk.export_csv(trk.tracker_upsert(before, new).withColumnRenamed("position", "line_no"), saved, parts)
        before = trk.open_tracker(run.spark, saved)
        kept = before.count()
        changes.append((start, n_records, appended, filled, lines + appended - kept, kept))
        lines = kept
    return run.spark.createDataFrame(
        changes, "run_month date, records long, appended long, filled long, dropped long, tracker_lines long")
