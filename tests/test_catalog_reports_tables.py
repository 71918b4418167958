"""Lookups, issues, typed tracker and report tables of the batch tables against plain Python."""

import csv
import io
import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.operators.tracker import TYPES
from tessera.plans import jobs
from tessera.plans.batch import RECORD_OUTPUT
from tessera.sources.tables import TRACKER_COLUMNS

from test_catalog_tables import barcode_of, given, panel_of
from test_tracker_tables import typed

FOLDERS = ["sf0.01", "odd", "sf0.1"]
COHORTS = ("mouse", "human", "macaque", "marmoset")


def folder_of(name):
    from conftest import data_dir

    return str(data_dir() / name)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def settings_of(folder):
    return {r["file_name"]: json.loads(r["content"]) for r in table(folder, "settings_files")}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_species_and_density_match_python(spark, folder_name):
    folder = folder_of(folder_name)
    panels = settings_of(folder)["panel_mapping.json"]
    summaries = {r["experiment_id"]: panel_of(r["content"]) for r in table(folder, "run_summaries")}
    requests = table(folder, "qc_requests")
    expected = {}
    for q in requests:
        panel = given(q["gene_panel"]) or summaries.get(q["experiment_id"])
        expected[q["request_id"]] = (panel, panels.get(panel, {}).get("species") if panel is not None else None)
    got = {r.request_id: (r.gene_panel, r.species) for r in jobs.lookup_species(spark, folder).collect()}
    assert got == expected

    density = {r.experiment_id: r for r in jobs.transcript_density(spark, folder).collect()}
    catalog = {r.request_id: r for r in jobs.build_catalog(spark, folder).collect()}
    want = {q["request_id"]: (q["experiment_id"], catalog[q["request_id"]].barcode,
                              catalog[q["request_id"]].species,
                              density[q["experiment_id"]].filtered_transcript_count,
                              density[q["experiment_id"]].n_genes,
                              density[q["experiment_id"]].transcript_density_um2_per_gene)
            for q in requests if q["experiment_id"] in density}
    got = {r.request_id: tuple(r)[1:] for r in jobs.density_by_species(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_unmatched_lookups_match_python(spark, folder_name):
    folder = folder_of(folder_name)
    docs = settings_of(folder)
    panels, serials = docs["panel_mapping.json"], docs["instrument_mapping.json"]
    near = {}
    for key in panels:
        near.setdefault(key.strip().lower(), key)
    expected = {}
    for r in jobs.build_catalog(spark, folder).collect():
        if r.gene_panel is not None and r.gene_panel not in panels:
            key = ("panel", r.gene_panel)
            n, _ = expected.get(key, (0, None))
            expected[key] = (n + 1, near.get(r.gene_panel.strip().lower()))
        if not any(s in r.experiment_path for s in serials):
            key = ("path", r.experiment_path)
            n, _ = expected.get(key, (0, None))
            expected[key] = (n + 1, None)
    got = {(r.kind, r.value): (r.n_requests, r.near_match) for r in jobs.unmatched_lookups(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_run_summary_issues_match_python(spark, folder_name):
    folder = folder_of(folder_name)
    panels = settings_of(folder)["panel_mapping.json"]
    listings = {}
    for r in table(folder, "run_summaries"):
        listings.setdefault(r["experiment_id"], []).append(r["content"])
    expected = set()
    for eid, contents in listings.items():
        rows = list(csv.reader(io.StringIO(contents[0], newline="")))
        header, data = rows[0], [r for r in rows[1:] if r]
        panel = panel_of(contents[0])
        has_column = "panel_design" in header or "panel_design_id" in header
        checks = {
            "repeated_listing": len(contents) > 1,
            "no_data_row": not data,
            "extra_data_rows": len(data) > 1,
            "no_panel_column": not has_column,
            "empty_panel": bool(data) and has_column and panel is None,
            "unknown_panel": panel is not None and panel not in panels,
        }
        expected |= {(eid, issue) for issue, hit in checks.items() if hit}
    got = {(r.experiment_id, r.issue) for r in jobs.run_summary_issues(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_tracker_read_matches_python(spark, folder_name):
    folder = folder_of(folder_name)
    expected = {r["line_no"]: tuple(typed(r[c], TYPES[c]) for c in TRACKER_COLUMNS)
                for r in table(folder, "qc_tracker")}
    got = {r.line_no: tuple(r)[1:] for r in jobs.tracker_read(spark, folder).collect()}
    assert got == expected


def kde(values):
    v = np.array([x for x in values if x is not None and math.isfinite(x)], dtype=float)
    if len(v) < 2 or v.min() == v.max():
        return None
    h = v.std(ddof=1) * len(v) ** (-0.2)
    x = v.min() + (v.max() - v.min()) * np.arange(200) / 199
    d = np.exp(-(((x[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
    return list(zip(range(200), x, d))


def close(a, b):
    return all((p is None and q is None) or (isinstance(p, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-300))
               or p == q for p, q in zip(a, b))


def merged_values(run, metric):
    out = {}
    for r in run.merged_tracker().select("species", metric).collect():
        if r.species in COHORTS:
            out.setdefault(r.species, []).append(r[metric])
    return out


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_reports_match_python(spark, folder_name):
    folder = folder_of(folder_name)
    run = jobs.QCRun.open(spark, folder)
    records = [r.asDict() for r in run.records().select(*RECORD_OUTPUT, "pixel_classification", "make_figures")
               .collect()]
    metric = "transcript_density_um2_per_gene"
    curves = {s: kde(v) for s, v in merged_values(run, metric).items()}
    expected = [("curve", None, s, i, x, d, None) for s, c in curves.items() if c for i, x, d in c]
    expected += [("marker", r["request_id"], r["species"], None, r[metric], None, barcode_of(r["barcode"]))
                 for r in records if r["make_figures"] and r[metric] is not None and not math.isnan(r[metric])]
    got = [tuple(r) for r in run.density_report().collect()]
    key = lambda t: tuple((x is None, str(x) if not isinstance(x, float) else "") for x in t[:4])
    assert len(got) == len(expected)
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert close(a, b), (a, b)

    expected = []
    for m in ("detachment_percent", "damage_percent"):
        by_species = {s: kde(v) for s, v in merged_values(run, m).items()}
        for r in records:
            if not (r["pixel_classification"] and r["make_figures"]):
                continue
            if m == "damage_percent" and r[m] is None:
                continue
            shown = [r["species"]] if r["species"] in COHORTS else list(COHORTS)
            for s in shown:
                for i, x, d in by_species.get(s) or []:
                    expected.append((r["request_id"], m, "curve", s, i, x, d))
            expected.append((r["request_id"], m, "marker", r["species"], None, r[m], None))
    got = [tuple(r) for r in run.region_report().collect()]
    key = lambda t: tuple((x is None, str(x) if not isinstance(x, float) else "") for x in t[:5])
    assert len(got) == len(expected)
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert close(a, b), (a, b)
