"""Panel detection pairs each file's header with its own first data row."""

import datetime as dt

from tessera.sources.run_summaries import detect_panel, parse_run_summaries, run_summary_issues

NOW = dt.datetime(2026, 1, 1)
FILES = [
    ("e1", "run,panel_design\nr1,P1\nr2,P2\n"),
    ("e2", 'panel_design_id,run\r\nP3,"r,2"\r\n'),
    ("e3", "panel_design_id,panel_design\nP3,P4"),
    ("e4", "panel_design_id,panel_design\nP3,\n"),
    ("e5", "run,panel_design\n"),
    ("e6", 'a,panel_design\n"x ""q""",  P5 \n'),
    ("e7", "run,other\nr1,P1\n"),
    ("e8", "organism,area,panel_design\r\n,81.5,P6\r\n"),
    ("e9", ',,panel_design\n"",,P7\n'),
]


def test_detect_panel(spark):
    rows = [(e, f"/in/{e}/metrics_summary.csv", c, NOW) for e, c in FILES] + [
        ("e1", "/in/e1/metrics_summary.csv", FILES[0][1], NOW)]
    df = spark.createDataFrame(rows, "experiment_id string, path string, content string, modified_at timestamp")
    parsed = parse_run_summaries(df)
    got = dict(detect_panel(parsed).collect())
    assert got == {"e1": "P1", "e2": "P3", "e3": "P4", "e4": None, "e5": None, "e6": "  P5 ", "e7": None,
                   "e8": "P6", "e9": "P7"}
    rows_of = {r.experiment_id: (r.header, r.first_row) for r in parsed.collect()}
    assert rows_of["e2"] == (["panel_design_id", "run"], ["P3", "r,2"])
    assert rows_of["e6"][1] == ['x "q"', "  P5 "]
    # Empty leading fields are fields too.
    assert rows_of["e8"][1] == ["", "81.5", "P6"]
    assert rows_of["e9"] == (["", "", "panel_design"], ["", "", "P7"])
    issues = {(r.experiment_id, r.issue) for r in run_summary_issues(parsed, ["P1", "P3", "P4"]).collect()}
    assert ("e1", "repeated_listing") in issues and ("e1", "extra_data_rows") in issues
    assert ("e4", "empty_panel") in issues and ("e5", "no_data_row") in issues
    assert ("e7", "no_panel_column") in issues and ("e6", "unknown_panel") in issues
    assert not any(e == "e3" for e, _ in issues)


def test_very_long_quoted_field(spark):
    from tessera.functions.text import csv_fields

    long = 'x,""' * 50_000
    df = spark.createDataFrame([(f'a,"{long}",,b',)], "line string")
    assert df.select(csv_fields(df.line)).first()[0] == ["a", long.replace('""', '"'), "", "b"]
