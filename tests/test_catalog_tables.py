"""The catalog of the batch tables against a plain-Python reading of the same rules."""

import csv
import datetime as dt
import io
import json
import re

import pyarrow.parquet as pq
import pytest

from tessera.plans import jobs

BARCODE = re.compile(r"__([^_]+(?:_[^_]+)*)__[0-9]{8}__[0-9]{6}(?:$|__)")
STAMP = re.compile(r"__([0-9]{8})__[0-9]{6}(?:$|__)")


def barcode_of(experiment_id):
    last = re.sub(r"/+$", "", experiment_id).split("/")[-1]
    m = BARCODE.search(last)
    return m.group(1) if m else experiment_id


def real_date(token):
    if token is None or not re.fullmatch(r"[0-9]{8}", token):
        return None
    try:
        return dt.datetime.strptime(token, "%Y%m%d").date()
    except ValueError:
        return None


def date_of(experiment_id):
    m = STAMP.search(experiment_id)
    found = real_date(m.group(1)) if m else None
    if found:
        return found
    return next((d for d in map(real_date, experiment_id.split("__")) if d), None)


def panel_of(content):
    rows = [r for r in csv.reader(io.StringIO(content, newline=""))]
    header, data = (rows[0] if rows else []), [r for r in rows[1:] if r]
    for name in ("panel_design", "panel_design_id"):
        if name in header:
            i = header.index(name)
            cell = data[0][i] if data and i < len(data[0]) else None
            return cell or None
    return None


def given(value):
    return value if value not in (None, "") else None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_catalog_matches_python(spark, folder_name):
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    docs = {r["file_name"]: json.loads(r["content"])
            for r in pq.read_table(f"{folder}/settings_files.parquet").to_pylist()}
    cfg, panels, serials = docs["qc_config.json"], docs["panel_mapping.json"], docs["instrument_mapping.json"]
    summaries = {r["experiment_id"]: panel_of(r["content"])
                 for r in pq.read_table(f"{folder}/run_summaries.parquet").to_pylist()}
    expected = {}
    for q in pq.read_table(f"{folder}/qc_requests.parquet").to_pylist():
        eid = q["experiment_id"]
        path = eid if eid.startswith("/") else cfg["input_root"] + "/" + eid
        path = re.sub(r"/+$", "", path)
        barcode = q["barcode"] if q["barcode"] is not None else barcode_of(eid)
        panel = given(q["gene_panel"]) or summaries.get(eid)
        species = given(q["species"]) or (panels.get(panel, {}).get("species") if panel is not None else None)
        detected = next((nick for serial, nick in serials.items() if serial in path), None)
        instrument = q["instrument"] if q["instrument"] is not None else detected
        expected[q["request_id"]] = (
            eid, barcode, panel, species, instrument, q["imaging_date"] or date_of(eid), path,
            cfg["qc_root"] + "/qc_data/" + barcode, q["pixel_classification"], q["make_figures"], q["force_mask"])
    got = {r.request_id: tuple(r)[1:] for r in jobs.build_catalog(spark, folder).collect()}
    assert got == expected
