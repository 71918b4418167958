"""Stored region masks, recomputed tracker lines and runs that continue from the last one's tracker."""

import tempfile

from pyspark.sql import functions as F

from tessera.operators import tracker as trk
from tessera.plans import history, jobs
from tessera.plans.batch import QCRun
from tessera.plans.masks import mask_actions, mask_regions


def test_mask_actions_follow_request_order(spark):
    requests = spark.createDataFrame(
        [(1, "a", True, False), (2, "a", True, False), (3, "a", True, True), (4, "a", True, False), (5, "b", False, True),
         (6, "b", True, False), (7, "c", True, False), (8, "c", True, True), (9, "c", None, None)],
        "request_id long, experiment_id string, pixel_classification boolean, force_mask boolean")
    stored = spark.createDataFrame([("c", "old", 100, True)],
                                   "experiment_id string, run string, request_id long, imaged boolean")
    rows = sorted((r.request_id, r.action, r.mask_request_id, r.mask_run)
                  for r in mask_actions(requests, stored, "new").collect())
    assert rows == [
        (1, "compute", 1, "new"), (2, "reuse", 1, "new"), (3, "compute", 3, "new"), (4, "reuse", 3, "new"),
        (5, "skip", None, None), (6, "compute", 6, "new"), (7, "reuse", 100, "old"), (8, "compute", 8, "new"),
        (9, "skip", None, None)]


def test_filled_store_computes_only_forced_masks(spark, odd_tables):
    run = QCRun.open(spark, odd_tables)
    store = tempfile.mkdtemp(prefix="masks-")
    first = {r.request_id: r for r in mask_regions(run, store).collect()}
    areas = {r.experiment_id: r for r in jobs.region_areas(spark, odd_tables).collect()}
    for r in first.values():
        if r.action != "skip":
            assert (r.total_area, r.damage_area) == (areas[r.experiment_id].total_area, areas[r.experiment_id].damage_area)
    again = {r.request_id: r for r in mask_regions(run, store).collect()}
    forced = {r.request_id for r in run.requests.where("force_mask AND pixel_classification").collect()}
    assert {k for k, r in again.items() if r.action == "compute"} == forced & again.keys()
    assert all(again[k][4:] == first[k][4:] for k in first)


def test_recomputed_history_is_stable(spark, odd_tables):
    written = tempfile.mkdtemp(prefix="history-") + "/tracker"
    before = {r.line_no: r for r in jobs.tracker_read(spark, odd_tables).collect()}
    first = {r.line_no: r for r in history.recompute_history(QCRun.open(spark, odd_tables), written).collect()}
    assert first.keys() == before.keys()
    metrics = {r.experiment_id: r for r in jobs.transcript_density(spark, odd_tables).collect()}
    assert {r.status for r in first.values()} == {"current", "recomputed", "no_molecules"}
    for line, r in first.items():
        if r.status == "recomputed":
            assert r.filtered_transcript_count == metrics[r.experiment_id].filtered_transcript_count
            assert r.project == before[line].project and r.imaging_date == before[line].imaging_date
        else:
            assert [r[c] for c in trk.TRACKER_COLUMNS] == [before[line][c] for c in trk.TRACKER_COLUMNS]
    again = history.recompute_history(QCRun.open(spark, odd_tables, tracker_path=written), written + "-again")
    assert again.where("status = 'recomputed'").count() == 0
    assert sorted(map(str, again.select(*trk.TRACKER_COLUMNS).collect())) == sorted(
        str(r) for r in spark.read.parquet(written).select(*trk.TRACKER_COLUMNS).collect())


def test_successive_runs_continue(spark, odd_tables):
    folder = tempfile.mkdtemp(prefix="runs-")
    run = QCRun.open(spark, odd_tables)
    rows = history.successive_runs(run, folder).orderBy("run_month").collect()
    assert sum(r.records for r in rows) == run.records().where("barcode IS NOT NULL").count()
    lines = run.tracker().count()
    for r in rows:
        assert r.tracker_lines == lines + r.appended - r.dropped
        lines = r.tracker_lines
    last = trk.open_tracker(spark, f"{folder}/{rows[-1].run_month:%Y-%m}.csv")
    month = F.trunc("submitted_at", "month") == F.lit(rows[-1].run_month)
    new = run.records().join(run.requests.where(month).select("request_id"), "request_id", "left_semi")
    # Merging the last month's records once more changes nothing.
    assert trk.merge_changes(last, new) == (0, 0)


def test_csv_tracker_keeps_odd_text(spark):
    # Made-up cells: quotes, commas, backslashes, edge spaces and leading zeros.
    cells = ['00123', ' edge ', 'say "so", twice', 'back\\', '"', "plain"]
    rows = [(i + 1, text, *[None] * (len(trk.TRACKER_COLUMNS) - 1)) for i, text in enumerate(cells)]
    schema = "line_no long, " + ", ".join(f"{c} {trk.TYPES[c]}" for c in trk.TRACKER_COLUMNS)
    saved = tempfile.mkdtemp(prefix="csv-") + "/tracker.csv"
    trk.export_csv(spark.createDataFrame(rows, schema), saved)
    assert [r.barcode for r in trk.open_tracker(spark, saved).orderBy("line_no").collect()] == cells


def test_lines_without_barcode_survive_a_merge(spark, odd_tables):
    schema = "line_no long, " + ", ".join(f"{c} {trk.TYPES[c]}" for c in trk.TRACKER_COLUMNS)
    lines = [(1, None, "x", *[None] * 20), (2, "b", "y", *[None] * 20)]
    records = QCRun.open(spark, odd_tables).records().where("false")
    merged = trk.tracker_upsert(spark.createDataFrame(lines, schema), records).orderBy("position").collect()
    assert [(r.barcode, r.experiment_id) for r in merged] == [(None, "x"), ("b", "y")]
