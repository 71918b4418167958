"""Fill-only tracker merge, typed reading, corrections and dedupe on hand-built lines."""

import math

import pytest
from pyspark.sql import types as T

from tessera.operators import tracker as trk
from tessera.sources.tables import QC_TRACKER, TRACKER_COLUMNS

TYPED = T.StructType([T.StructField("line_no", T.LongType())] + list(trk.TRACKER_SCHEMA.fields))
RECORDS = T.StructType([T.StructField("request_id", T.LongType())]
                       + [f for f in trk.TRACKER_SCHEMA.fields if f.name != "project"])


def line(line_no, barcode, n_genes, damage, **other):
    values = {c: None for c in TRACKER_COLUMNS}
    values.update(barcode=barcode, n_genes=n_genes, damage_percent=damage, **other)
    return (line_no, *[values[c] for c in TRACKER_COLUMNS])


def record(request_id, barcode, n_genes, damage):
    values = {c: None for c in trk.RECORD_COLUMNS}
    values.update(barcode=barcode, n_genes=n_genes, damage_percent=damage)
    return (request_id, *[values[c] for c in trk.RECORD_COLUMNS])


def merge(spark, lines, records):
    tracker = spark.createDataFrame(lines, TYPED)
    recs = spark.createDataFrame(records, RECORDS)
    out = trk.tracker_upsert(tracker, recs).orderBy("position").collect()
    return [(r.barcode, r.n_genes, r.damage_percent) for r in out], out


def test_fill_only_merge(spark):
    lines = [line(1, "007", 300, None), line(2, "A", 0, None), line(3, "B", None, 1.0), line(4, "B", None, 9.0),
             line(5, "D", 1, 1.0), line(6, "D", 1, 1.0)]
    records = [record(10, "007", 999, 2.5), record(11, "A", 5, math.nan), record(12, "B", 7, 3.0),
               record(13, "C", 1, None), record(14, "C", 2, 4.0)]
    got, rows = merge(spark, lines, records)
    assert got == [("007", 300, 2.5), ("A", 0, None), ("B", 7, 1.0), ("B", None, 9.0), ("D", 1, 1.0),
                   ("C", 1, 4.0)]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5, 6]


def test_merge_is_idempotent(spark):
    lines = [line(1, "A", None, None), line(2, "B", 3, None)]
    records = [record(1, "A", 4, 1.5), record(2, "Z", 9, None), record(3, "B", 8, 2.0)]
    first, rows = merge(spark, lines, records)
    again_lines = [line(r.position, *[getattr(r, c) for c in ["barcode", "n_genes", "damage_percent"]])
                   for r in rows]
    second, _ = merge(spark, again_lines, records)
    assert first == second == [("A", 4, 1.5), ("B", 3, 2.0), ("Z", 9, None)]


def test_read_types_and_blanks(spark):
    cells = {c: None for c in TRACKER_COLUMNS}
    cells.update(barcode="0072047", n_genes="1234.0", imaging_date="2024-02-29", damage_percent="nan",
                 transcript_density_um2=" 0.5 ", species="Mouse", filtered_transcript_count="  ")
    raw = spark.createDataFrame([(1, *[cells[c] for c in TRACKER_COLUMNS])], QC_TRACKER)
    row = trk.tracker_read(raw).first()
    assert row.barcode == "0072047" and row.n_genes == 1234 and row.damage_percent is None
    assert row.transcript_density_um2 == 0.5 and str(row.imaging_date) == "2024-02-29"
    assert row.species == "Mouse" and row.filtered_transcript_count is None


@pytest.mark.parametrize("column,value", [("n_genes", "12.5"), ("imaging_date", "2024-13-01"),
                                          ("total_area", "big")])
def test_read_fails_on_malformed_cells(spark, column, value):
    cells = {c: None for c in TRACKER_COLUMNS}
    cells.update(barcode="X", **{column: value})
    raw = spark.createDataFrame([(1, *[cells[c] for c in TRACKER_COLUMNS])], QC_TRACKER)
    with pytest.raises(Exception):
        trk.tracker_read(raw).collect()


def test_update_column(spark):
    tracker = spark.createDataFrame([line(1, "A", 5, 1.0), line(2, "A", 6, 2.0), line(3, "B", 7, None)], TYPED)
    corrections = spark.createDataFrame(
        [(1, "A", "n_genes", "10", None), (2, "A", "n_genes", "11", None), (3, "A", "damage_percent", None, None),
         (4, "Q", "n_genes", "1", None), (5, "B", "note", "checked", None)],
        "correction_id long, barcode string, column_name string, value string, entered_at timestamp")
    outcome, corrected = trk.tracker_update_column(tracker, corrections)
    got = {r.correction_id: (r.target_line_no, r.unknown_barcode, r.applied) for r in outcome.collect()}
    assert got == {1: (1, False, False), 2: (1, False, True), 3: (1, False, True), 4: (None, True, False),
                   5: (3, False, True)}
    rows = {r.line_no: r for r in corrected.collect()}
    assert rows[1].n_genes == 11 and rows[1].damage_percent is None
    assert rows[2].n_genes == 6 and rows[2].damage_percent == 2.0
    assert rows[3].note == "checked" and rows[1].note is None


def test_unreadable_correction_empties_its_cell_and_keeps_the_text(spark):
    tracker = spark.createDataFrame([line(1, "A", 5, 1.0), line(2, "B", 7, None)], TYPED)
    # "11x" is a typing error made up for this test.
    corrections = spark.createDataFrame(
        [(1, "A", "n_genes", "11", None), (2, "A", "n_genes", "11x", None), (3, "B", "damage_percent", "2.5", None)],
        "correction_id long, barcode string, column_name string, value string, entered_at timestamp")
    outcome, corrected = trk.tracker_update_column(tracker, corrections)
    assert {r.correction_id: r.applied for r in outcome.collect()} == {1: False, 2: True, 3: True}
    rows = {r.line_no: r for r in corrected.collect()}
    assert (rows[1].n_genes, rows[1].n_genes_entered, rows[1].damage_percent) == (None, "11x", 1.0)
    assert (rows[2].n_genes, rows[2].n_genes_entered, rows[2].damage_percent) == (7, None, 2.5)


def test_dedupe_and_duplicates(spark):
    base = {c: None for c in TRACKER_COLUMNS}
    a = dict(base, barcode="A", species="mouse")
    b = dict(base, barcode="A", species="human")
    raw = spark.createDataFrame([(i, *[d[c] for c in TRACKER_COLUMNS]) for i, d in [(1, a), (2, a), (3, b)]],
                                QC_TRACKER)
    assert sorted(tuple(r) for r in trk.tracker_dedupe(raw).collect()) == [(1, "A", 2), (3, "A", 1)]
    dup = trk.tracker_duplicate_barcodes(raw).first()
    assert (dup.n_lines, dup.line_nos, dup.differing) == (2, [1, 3], ["species"])
