"""Tracker input and output: missing tracker, seeding, CSV export and import."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.operators import tracker as trk
from tessera.plans import jobs
from tessera.sources.tables import TRACKER_COLUMNS


def folder_without_tracker(source):
    folder = tempfile.mkdtemp(prefix="no-tracker-")
    for name in os.listdir(source):
        if name != "qc_tracker.parquet":
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("job", [jobs.tracker_upsert, jobs.qc_run_batch, jobs.qc_run_experiment, jobs.tracker_read])
def test_missing_tracker_fails(spark, small_tables, job):
    with pytest.raises(FileNotFoundError):
        job(spark, folder_without_tracker(small_tables))


def test_init_seeds_only_where_missing(spark, small_tables):
    folder = folder_without_tracker(small_tables)
    layout = [tuple(r) for r in jobs.tracker_init(spark, folder).collect()]
    seeded = spark.read.parquet(f"{folder}/qc_tracker.parquet")
    assert seeded.count() == 0
    assert seeded.columns == ["line_no"] + [c for _, c in layout]
    assert [p for p, _ in layout] == list(range(1, len(layout) + 1))
    # A batch runs on the seeded tracker: every successful request's barcode is appended.
    merged = jobs.tracker_upsert(spark, folder)
    records = jobs.assemble_records(spark, folder)
    assert merged.count() == records.select("barcode").distinct().count()

    csv_location = tempfile.mkdtemp(prefix="tracker-seed-") + "/tracker.csv"
    trk.tracker_init(spark, [c for _, c in layout], csv_location, file_format="csv")
    assert spark.read.option("header", True).csv(csv_location).columns == [c for _, c in layout]

    existing = f"{small_tables}/qc_tracker.parquet"
    before = (os.path.getmtime(existing), open(existing, "rb").read())
    jobs.tracker_init(spark, small_tables)
    assert (os.path.getmtime(existing), open(existing, "rb").read()) == before


def test_csv_round_trip_keeps_text_and_numbers(spark):
    folder = tempfile.mkdtemp(prefix="tracker-csv-")
    # Tracker lines made up for the test: a barcode with leading zeros, blank and 'nan' cells,
    # a whole number written with a zero fraction and a small density.
    rows = [{c: None for c in TRACKER_COLUMNS} for _ in range(3)]
    rows[0].update(barcode="0072047", experiment_id="a__0072047__20240101__000000", n_genes="300.0",
                   imaging_date="2024-01-01", transcript_density_um2_per_gene="0.0000412", project="p1")
    rows[1].update(barcode="B7", experiment_id="b", n_genes=" ", transcript_density_um2_per_gene="nan")
    rows[2].update(barcode="0072047", experiment_id="c, with comma", species="mouse", damage_percent="12.5")
    table = pa.table({"line_no": pa.array([10, 20, 30], pa.int64()),
                      **{c: pa.array([r[c] for r in rows], pa.string()) for c in TRACKER_COLUMNS}})
    pq.write_table(table, f"{folder}/in.parquet")
    typed = trk.tracker_read(trk.read_tracker_table(spark, f"{folder}/in.parquet"))
    out = f"{folder}/out"
    trk.export_csv(typed, out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = trk.import_csv(spark, out)
    original = sorted(tuple(r)[1:] for r in typed.collect())
    assert sorted(tuple(r)[1:] for r in back.collect()) == original
    assert [r.line_no for r in back.orderBy("line_no").collect()] == [1, 2, 3]
    assert back.where("barcode = '0072047'").count() == 2
    with pytest.raises(Exception):
        trk.export_csv(typed, out)


def test_next_run_continues_from_the_merged_tracker(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="next-run-")
    first = jobs.QCRun.open(spark, small_tables).merged_tracker(f"{folder}/merged")
    again = jobs.QCRun.open(spark, small_tables, tracker_path=f"{folder}/merged")
    lines = sorted(map(tuple, first.collect()))
    assert lines and sorted(map(tuple, again.merged_tracker().collect())) == lines

    trk.export_csv(again.tracker(), f"{folder}/tracker.csv")
    from_csv = trk.open_tracker(spark, f"{folder}/tracker.csv").select(*first.columns[1:])
    assert sorted(map(str, from_csv.collect())) == sorted(map(str, first.drop("position").collect()))


def test_suffixed_numbers_are_invalid(spark):
    from tessera.operators.tracker import parse_cell

    df = spark.createDataFrame([("12d",), ("3.5f",), ("1e3",), (" .5 ",), ("inf",)], "c string")
    value, invalid = parse_cell(df.c, "double")
    assert [tuple(r) for r in df.select(value, invalid).collect()] == [
        (None, True), (None, True), (1000.0, False), (0.5, False), (float("inf"), False)]
