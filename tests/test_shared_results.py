"""Shared trackers, published folders and stored masks: what several runs leave behind."""

import json
import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tessera.operators import tracker as trk
from tessera.plans import batch, jobs, masks, publish, shared_tracker
from tessera.plans.batch import QCRun
from tessera.plans.shared_tracker import SharedTracker, parallel_runs
from tessera.session import create_if_absent, new_output_dir, read_text


def test_one_writer_creates_a_file(spark):
    path = tempfile.mkdtemp(prefix="commit-") + "/1"
    with ThreadPoolExecutor(8) as writers:
        made = list(writers.map(lambda i: create_if_absent(spark, path, f"writer {i}"), range(16)))
    assert sum(made) == 1 and read_text(spark, path) == f"writer {made.index(True)}"


def test_parallel_runs_lose_no_line(spark, odd_tables, monkeypatch):
    folder, runs = new_output_dir(spark, "shared"), []
    monkeypatch.setattr(shared_tracker, "QCRun", lambda *args, **options: runs.append(QCRun(*args, **options)) or runs[-1])
    run = QCRun.open(spark, odd_tables)
    rows = sorted(parallel_runs(run, folder).collect(), key=lambda r: r.merge_no)
    assert [r.merge_no for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 1
    # No run works on the molecules of experiments that only others requested.
    for own in runs:
        assert {r.experiment_id for r in own.genes().collect()} <= {r.experiment_id for r in own.catalog().collect()}
    assert len(runs) == len(rows)
    # Merging the same runs one by one, in the order in which they merged, gives the same tracker.
    catalog, records, tracker = run.catalog().select("request_id", "instrument"), run.records().select(*batch.RECORD_OUTPUT), run.tracker()
    lines = tracker.count()
    for r in rows:
        mine = records.join(catalog.where(F.col("instrument").eqNullSafe(F.lit(r.instrument))), "request_id", "left_semi")
        merged = trk.write_tracker(trk.tracker_upsert(tracker, mine), new_output_dir(spark, "one-by-one"))
        assert r.records == mine.count() and r.tracker_lines == merged.count() == lines + r.appended - r.dropped
        tracker, lines = merged.withColumnRenamed("position", "line_no"), r.tracker_lines
    final = SharedTracker(spark, folder).read()
    assert Counter(map(str, final.collect())) == Counter(map(str, tracker.select("line_no", *trk.TRACKER_COLUMNS).collect()))


def test_runs_with_a_store_classify_only_what_changed(spark, odd_tables):
    store = new_output_dir(spark, "masks")
    plain = sorted(map(str, QCRun.open(spark, odd_tables).records().collect()))
    even = F.col("request_id") % 2 == 0
    for n, forced in enumerate([F.lit(False), F.lit(False), even]):
        run = QCRun.open(spark, odd_tables, mask_store=store)
        run.requests = run.requests.withColumn("force_mask", forced)
        assert sorted(map(str, run.records().collect())) == plain
        actions = run.mask_actions.where("action != 'skip'").collect()
        computed = {r.request_id for r in actions if r.action == "compute"}
        if n == 0:
            assert {r.experiment_id for r in actions if r.action == "compute"} == {r.experiment_id for r in actions}
        else:
            assert computed == {r.request_id for r in actions if n == 2 and r.request_id % 2 == 0}
    # Newer molecules make a mask outdated.
    changed = run.catalog().join(run.mask_actions.where("action = 'reuse'"), "request_id", "left_semi").first()
    path = f"{changed.experiment_path}/transcripts.parquet"
    run = QCRun.open(spark, odd_tables, mask_store=store)
    run.requests = run.requests.withColumn("force_mask", F.lit(False))
    files = run.inputs.bundle_files.where(F.col("path") != path)
    run.inputs._cache["bundle_files"] = files.unionByName(
        spark.createDataFrame([(path, 1)], "path string, size_bytes long").withColumn("modified_at", F.current_timestamp()))
    assert {r.experiment_id for r in masks.refresh(run, store).where("action = 'compute'").collect()} == {changed.experiment_id}


def test_published_folders(spark, odd_tables):
    root = new_output_dir(spark, "published")
    run = QCRun.open(spark, odd_tables, mask_store=new_output_dir(spark, "masks"))
    got = {(r.barcode, r.document): r for r in publish.publish(run, root).collect()}
    ok = {r.request_id for r in run.status().where("status = 'ok'").collect()}
    last = {r.barcode: r for r in sorted(run.catalog().collect(), key=lambda r: r.request_id) if r.request_id in ok}
    curves = run.density_report().where("kind = 'curve'").count()
    markers = {r.request_id for r in run.density_report().where("kind = 'marker'").collect()}
    regions = Counter(r.request_id for r in run.region_report().collect())
    tiles = Counter(r.experiment_id for r in jobs.tile_classification(spark, odd_tables).collect())
    expected = {}
    for barcode, r in last.items():
        expected |= {(barcode, "paths"): 1, (barcode, "info"): 1}
        if r.make_figures:
            expected[barcode, "distribution"] = curves + (r.request_id in markers)
        if r.pixel_classification:
            expected[barcode, "masks"] = tiles[r.experiment_id]
        if r.make_figures and r.pixel_classification:
            expected[barcode, "region_distribution"] = regions[r.request_id]
    assert {k: r.n_rows for k, r in got.items()} == expected
    assert all(r.request_id == last[b].request_id for (b, _), r in got.items())
    # A document is one file, however many tasks made its rows.
    files = spark.read.text(f"{root}/qc_data").select("barcode", "document", F.input_file_name()).distinct()
    assert files.count() == len(expected)

    # Publishing one request again replaces its folder's documents alone.
    def stored():
        return {b: sorted((r.document, r.value) for r in rows) for b, rows in _by_barcode(publish.read_documents(spark, root).collect()).items()}

    before, one = stored(), min(last.values(), key=lambda r: r.request_id)
    again = QCRun.open(spark, odd_tables, requests=run.requests.where(F.col("request_id") == one.request_id)
                       .withColumns({"species": F.lit("changed"), "make_figures": F.lit(False)}), mask_store=run.mask_store)
    publish.publish(again, root)
    after = stored()
    assert {b for b in before if before[b] != after[b]} == {one.barcode} and before.keys() == after.keys()
    info = [json.loads(v) for d, v in after[one.barcode] if d == "info"]
    assert [i["species"] for i in info] == ["changed"] and "distribution" not in {d for d, _ in after[one.barcode]}


def _by_barcode(rows):
    found = {}
    for r in rows:
        found.setdefault(r.barcode, []).append(r)
    return found


def test_csv_trackers_keep_any_text(spark):
    texts = ['two\nlines', 'a "quoted", cell', " edge ", "back\\slash\\", "carriage\r\nreturn", "ü,\n\"", '"', "x"]
    rows = [(i + 1, f"0{i}", t) for i, t in enumerate(texts * 5)]
    lines = spark.createDataFrame(rows, "line_no long, barcode string, project string").select(
        "line_no", *[F.col(c) if c in ("barcode", "project") else F.lit(None).cast(trk.TYPES[c]).alias(c) for c in trk.TRACKER_COLUMNS])
    for parts in (1, 4):
        saved = tempfile.mkdtemp(prefix="tracker-") + "/saved.csv"
        trk.export_csv(lines, saved, parts)
        back = trk.open_tracker(spark, saved).orderBy("line_no").collect()
        assert [(r.line_no, r.barcode, r.project) for r in back] == rows
