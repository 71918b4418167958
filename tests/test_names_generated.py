"""Folder-name rules in Spark against the same rules in Python, on generated folder names."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.names import barcode_from_id, imaging_date_from_id

from test_catalog_tables import barcode_of, date_of

# Pieces that folder names are built from: separators, dates (real and impossible), times,
# words with and without underscores, path separators and non-ASCII text.
PIECES = st.sampled_from([
    "__", "_", "/", "output-ST0041", "0031337", "Region_1", "B7", "redo", "x y", "é",
    "20240611", "20230230", "20231301", "00000101", "19991231", "083015", "044341", "12345", "2024061",
])


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PIECES, min_size=1, max_size=12).map("".join), min_size=1, max_size=8))
def test_rules_match_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "experiment_id string").select(
        "experiment_id", barcode_from_id(F.col("experiment_id")).alias("barcode"),
        imaging_date_from_id(F.col("experiment_id")).alias("imaging_date"))
    for row in df.collect():
        assert row.barcode == barcode_of(row.experiment_id), row.experiment_id
        assert row.imaging_date == date_of(row.experiment_id), row.experiment_id
