"""The fill-only merge of the batch tables against a plain-Python merge of the same records."""

import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from tessera.operators.tracker import TYPES
from tessera.plans import jobs
from tessera.plans.batch import RECORD_OUTPUT
from tessera.sources.tables import TRACKER_COLUMNS


def typed(cell, kind):
    if cell is None or re.fullmatch(r"\s*", cell) or cell.strip(" ").lower() == "nan":
        return None
    if kind == "long":
        return int(re.fullmatch(r"\s*([+-]?[0-9]+)(?:\.0*)?\s*", cell).group(1))
    if kind == "double":
        value = float(cell.strip(" "))
        return None if math.isnan(value) else value
    if kind == "date":
        return dt.datetime.strptime(cell.strip(" "), "%Y-%m-%d").date()
    return cell


def python_upsert(lines, records):
    data = [c for c in TRACKER_COLUMNS if c not in ("barcode", "project")]
    rows = [dict(r) for r in sorted(lines, key=lambda r: r["line_no"])]
    first = {}
    for r in rows:
        first.setdefault(r["barcode"], r)
    appended = {}
    for rec in sorted(records, key=lambda r: r["request_id"]):
        target = first.get(rec["barcode"])
        if target is None:
            target = appended.setdefault(rec["barcode"], {"barcode": rec["barcode"], "project": None,
                                                          **{c: None for c in data}})
        for c in data:
            value = rec[c]
            if isinstance(value, float) and math.isnan(value):
                value = None
            if target[c] is None and value is not None:
                target[c] = value
    out, seen = [], set()
    for r in rows + list(appended.values()):
        key = tuple(r[c] for c in TRACKER_COLUMNS)
        if key not in seen:
            seen.add(key)
            out.append(r)
    return [(i + 1, *[r[c] for c in TRACKER_COLUMNS]) for i, r in enumerate(out)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_upsert_matches_python(spark, folder_name):
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    lines = [{"line_no": r["line_no"], **{c: typed(r[c], TYPES[c]) for c in TRACKER_COLUMNS}}
             for r in pq.read_table(f"{folder}/qc_tracker.parquet").to_pylist()]
    run = jobs.QCRun.open(spark, folder)
    records = [r.asDict() for r in run.records().select(*RECORD_OUTPUT).collect()]
    expected = python_upsert(lines, records)
    got = [tuple(r) for r in run.merged_tracker().select("position", *TRACKER_COLUMNS).orderBy("position").collect()]
    assert got == expected
