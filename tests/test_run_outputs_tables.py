"""Run outputs of the batch tables against plain-Python versions of their rules."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from tessera.operators.tracker import TYPES
from tessera.plans import jobs
from tessera.plans.batch import RECORD_OUTPUT
from tessera.sources.tables import TRACKER_COLUMNS

from test_tracker_tables import typed

FOLDERS = ["sf0.01", "odd", "sf0.1"]
DATA = [c for c in TRACKER_COLUMNS if c not in ("barcode", "project")]


def folder_of(name):
    from conftest import data_dir

    return str(data_dir() / name)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def first_lines(folder):
    lines = sorted(table(folder, "qc_tracker"), key=lambda r: r["line_no"])
    first = {}
    for r in lines:
        first.setdefault(r["barcode"], {"line_no": r["line_no"], **{c: typed(r[c], TYPES[c]) for c in TRACKER_COLUMNS}})
    return first


def records_of(spark, folder):
    return [r.asDict() for r in jobs.QCRun.open(spark, folder).records().select(*RECORD_OUTPUT).collect()]


def clean(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def as_text(value):
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_batch_status_matches_python(spark, folder_name):
    folder = folder_of(folder_name)
    listed = [r["path"] for r in table(folder, "bundle_files")]
    with_molecules = {r["experiment_id"] for r in table(folder, "transcripts")}
    catalog = {r.request_id: r for r in jobs.build_catalog(spark, folder).collect()}
    counts = {}
    for r in catalog.values():
        counts.setdefault(r.barcode, set()).add(r.experiment_id)
    expected = {}
    for rid, r in catalog.items():
        prefix = r.experiment_path + "/"
        if not any(p.startswith(prefix) for p in listed):
            status, reason = "failed", "no_bundle"
        elif r.experiment_id not in with_molecules:
            status, reason = "failed", "no_transcripts"
        else:
            status, reason = "ok", None
        expected[rid] = (r.experiment_id, r.barcode, status, reason, len(counts[r.barcode]) > 1)
    got = {r.request_id: tuple(r)[1:] for r in jobs.qc_run_batch(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_corrections_match_python(spark, folder_name):
    folder = folder_of(folder_name)
    first_line = {}
    for r in sorted(table(folder, "qc_tracker"), key=lambda r: r["line_no"]):
        first_line.setdefault(r["barcode"], r["line_no"])
    corrections = table(folder, "tracker_corrections")
    winner = {}
    for c in corrections:
        key = (c["barcode"], c["column_name"])
        winner[key] = max(winner.get(key, c["correction_id"]), c["correction_id"])
    expected = {c["correction_id"]: (c["barcode"], c["column_name"], first_line.get(c["barcode"]),
                                     c["barcode"] not in first_line,
                                     c["barcode"] in first_line
                                     and winner[(c["barcode"], c["column_name"])] == c["correction_id"])
                for c in corrections}
    got = {r.correction_id: tuple(r)[1:] for r in jobs.tracker_update_column(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_fill_log_and_conflicts_match_python(spark, folder_name):
    folder = folder_of(folder_name)
    first = first_lines(folder)
    records = sorted(records_of(spark, folder), key=lambda r: r["request_id"])
    fills, conflicts = {}, {}
    for rec in records:
        line = first.get(rec["barcode"])
        if line is None:
            continue
        for c in DATA:
            fresh, stored = clean(rec[c]), line[c]
            if fresh is None:
                continue
            if stored is None:
                fills.setdefault((rec["barcode"], c), (rec["request_id"], as_text(fresh)))
            else:
                if TYPES[c] in ("long", "double"):
                    differ = abs(stored - fresh) > 1e-9 * max(abs(stored), abs(fresh))
                else:
                    differ = stored != fresh
                if differ:
                    conflicts[(rec["request_id"], c)] = (rec["barcode"], as_text(stored), as_text(fresh))
    got_fills = {(r.barcode, r.column_name): (r.request_id, r.new_value)
                 for r in jobs.tracker_fill_log(spark, folder).collect()}
    got_conflicts = {(r.request_id, r.column_name): (r.barcode, r.stored_value, r.fresh_value)
                     for r in jobs.tracker_conflicts(spark, folder).collect()}
    assert got_fills == fills
    assert got_conflicts == conflicts


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_standing_matches_python(spark, folder_name):
    folder = folder_of(folder_name)
    cohorts = ("mouse", "human", "macaque", "marmoset")
    metric = "transcript_density_um2_per_gene"
    history = {}
    for r in table(folder, "qc_tracker"):
        species, value = typed(r["species"], "string"), typed(r[metric], "double")
        if species in cohorts and value is not None and math.isfinite(value):
            history.setdefault(species, []).append(value)
    expected = {}
    for rec in records_of(spark, folder):
        value = clean(rec[metric])
        if rec["species"] not in cohorts or value is None:
            continue
        values = history.get(rec["species"], [])
        below, equal = sum(v < value for v in values), sum(v == value for v in values)
        pct = 100.0 * (below + equal / 2) / len(values) if values else None
        expected[rec["request_id"]] = (rec["species"], value, len(values), below, equal, pct)
    got = {r.request_id: tuple(r)[1:] for r in jobs.experiment_standing(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, row in expected.items():
        assert got[k][:5] == row[:5]
        assert (got[k][5] is None and row[5] is None) or math.isclose(got[k][5], row[5], rel_tol=1e-12)




@pytest.mark.parametrize("folder_name", FOLDERS)
def test_summary_lines_match_python(spark, folder_name):
    folder = folder_of(folder_name)

    def fmt(value, spec):
        value = clean(value)
        return "NA" if value is None else format(value, spec)

    expected = {rec["request_id"]: (rec["barcode"], fmt(rec["filtered_transcript_count"], ",d"),
                                    fmt(rec["transcript_density_um2_per_gene"], ".3g"),
                                    fmt(rec["damage_percent"], ".2f"), fmt(rec["detachment_percent"], ".2f"),
                                    fmt(rec["transcripts_percent"], ".2f"))
                for rec in records_of(spark, folder)}
    got = {r.request_id: tuple(r)[1:] for r in jobs.qc_summary(spark, folder).collect()}
    assert got == expected
