"""Barcode and imaging-date rules on folder names, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.names import barcode_from_id, experiment_path, imaging_date_from_id

CASES = [
    ("output-XETG00210__0072047__1449878532__20250717__201323", "1449878532", dt.date(2025, 7, 17)),
    ("output-XETG00044__0003191__Region_1__20230216__044341", "Region_1", dt.date(2023, 2, 16)),
    ("a/b/output-X__1__B7__20230216__044341__redo/", "B7", dt.date(2023, 2, 16)),
    ("output-X__1__B8__20230230__044341", "B8", None),
    ("x__20220101__B9__20231301__000000", "B9", dt.date(2022, 1, 1)),
    ("pilot__20240229__run3", "pilot__20240229__run3", dt.date(2024, 2, 29)),
    ("x__20230216__044341", "x__20230216__044341", dt.date(2023, 2, 16)),
    ("dir/plain", "dir/plain", None),
    ("output-ST1__0031337__1122334455__20240611__083015", "1122334455", dt.date(2024, 6, 11)),
    ("old__00000101__000000", "old__00000101__000000", None),
    ("run with space__Ünïcode_1__20240101__120000", "Ünïcode_1", dt.date(2024, 1, 1)),
]


def test_barcode_and_date(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "experiment_id string")
    got = {r[0]: (r[1], r[2]) for r in df.select(
        "experiment_id", barcode_from_id(F.col("experiment_id")), imaging_date_from_id(F.col("experiment_id"))
    ).collect()}
    for folder, barcode, date in CASES:
        assert got[folder] == (barcode, date), folder


def test_experiment_path(spark):
    df = spark.createDataFrame([("rel/x/",), ("/abs/y",), ("z",)], "experiment_id string")
    got = [r[0] for r in df.select(experiment_path(F.col("experiment_id"), "/root/in/")).collect()]
    assert got == ["/root/in/rel/x", "/abs/y", "/root/in/z"]
