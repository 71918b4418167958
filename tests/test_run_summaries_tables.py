"""Run summaries of the batch tables, parsed by Spark, against Python's csv reader."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from tessera.plans import jobs


def python_parse(content):
    rows = list(csv.reader(io.StringIO(content, newline="")))
    header = rows[0] if rows else [""]
    data = [r for r in rows[1:] if r]
    return header, (data[0] if data else None)


def python_panel(header, first_row):
    for name in ("panel_design", "panel_design_id"):
        if name in header:
            if first_row is None:
                return None
            i = header.index(name)
            cell = first_row[i] if i < len(first_row) else None
            return cell if cell else None
    return None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_summaries_match_csv_reader(spark, folder_name):
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    table = pq.read_table(f"{folder}/run_summaries.parquet").to_pylist()
    expected_scan, expected_panel = {}, {}
    for row in table:
        header, first = python_parse(row["content"])
        expected_scan[row["experiment_id"]] = (header, first)
        expected_panel[row["experiment_id"]] = python_panel(header, first)
    scanned = {r.experiment_id: (list(r.header), None if r.first_row is None else list(r.first_row))
               for r in jobs.scan_run_summaries(spark, folder).collect()}
    panels = {r.experiment_id: r.gene_panel for r in jobs.detect_panel(spark, folder).collect()}
    assert scanned == expected_scan
    assert panels == expected_panel
