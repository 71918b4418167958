"""Run summaries: each bundle's metrics_summary.csv, read as whole-file text.

Files differ in their columns and column order, so each file's header is paired
with its own first data row by position; one CSV read over all files would align
columns across files and pick the wrong cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import csv_fields, csv_lines

PANEL_COLUMN = "panel_design"
PANEL_ID_COLUMN = "panel_design_id"


def parse_run_summaries(run_summaries: DataFrame) -> DataFrame:
    """One row per experiment: header fields, first data row fields, data-line count, listings."""
    listings = run_summaries.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_listings"), F.first("content", ignorenulls=True).alias("content"))
    lines = csv_lines(F.col("content"))
    data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda line: line != "")
    return listings.select(
        "experiment_id",
        csv_fields(F.get(lines, 0)).alias("header"),
        F.when(F.size(data) > 0, csv_fields(F.get(data, 0))).alias("first_row"),
        F.size(data).alias("n_data_lines"),
        "n_listings",
    )


def scan_run_summaries(run_summaries: DataFrame) -> DataFrame:
    return parse_run_summaries(run_summaries).select("experiment_id", "header", "first_row")


def _panel_cell(parsed: DataFrame):
    design = F.array_position(F.col("header"), PANEL_COLUMN)
    design_id = F.array_position(F.col("header"), PANEL_ID_COLUMN)
    index = F.when(design > 0, design).when(design_id > 0, design_id)
    cell = F.get(F.col("first_row"), (index - 1).cast("int"))
    return index, F.when(cell != "", cell)


def detect_panel(parsed: DataFrame) -> DataFrame:
    """Gene panel from ``panel_design`` if that column exists, else ``panel_design_id``."""
    _, cell = _panel_cell(parsed)
    return parsed.select("experiment_id", cell.alias("gene_panel"))


def run_summary_issues(parsed: DataFrame, panel_keys) -> DataFrame:
    """One row per (experiment, issue) found in its run summary."""
    index, cell = _panel_cell(parsed)
    known = F.array(*[F.lit(k) for k in panel_keys]) if panel_keys else F.array().cast("array<string>")
    checks = [
        ("repeated_listing", F.col("n_listings") > 1),
        ("no_data_row", F.col("first_row").isNull()),
        ("extra_data_rows", F.col("n_data_lines") > 1),
        ("no_panel_column", index.isNull()),
        ("empty_panel", F.col("first_row").isNotNull() & index.isNotNull() & cell.isNull()),
        ("unknown_panel", cell.isNotNull() & ~F.array_contains(known, cell)),
    ]
    issues = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda x: x.isNotNull())
    return parsed.select("experiment_id", F.explode(issues).alias("issue"))


def quarantine_run_summaries(run_summaries: DataFrame, issues: DataFrame, location: str) -> DataFrame:
    """Write the summary files that have an issue other than a repeated listing, with their issues.

    One row per distinct listed file (repeated listings are identical and kept
    once), so the quarantined files can be inspected or fixed and read again.
    """
    flagged = (issues.where(F.col("issue") != "repeated_listing")
               .groupBy("experiment_id").agg(F.sort_array(F.collect_set("issue")).alias("issues")))
    quarantined = run_summaries.dropDuplicates(["experiment_id"]).join(flagged, "experiment_id")
    quarantined.write.parquet(location)
    return quarantined
