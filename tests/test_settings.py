"""Settings documents: lookup tables keep document order and text; a malformed document fails."""

import pytest

from tessera.sources.settings import load_settings, scan_lookups

CONFIG = ('{"input_root": "/in/", "qc_root": "/qc", "tracker_file": "t.csv", "marker_genes": ["M1"],'
          ' "control_prefixes": ["Neg"], "metric_titles": {"n_genes": "Genes"}, "tracker_columns": ["barcode"],'
          ' "engine_version": "1.0"}')
PANELS = '{"Zeta Panel": {"species": "mouse"}, "alpha": {"species": "human"}, " spaced ": {"species": "macaque"}}'
SERIALS = '{"ST0041": "kestrel", "ST00418": "heron"}'


def frame(spark, panels=PANELS, serials=SERIALS):
    rows = [("qc_config.json", CONFIG), ("panel_mapping.json", panels), ("instrument_mapping.json", serials)]
    return spark.createDataFrame(rows, "file_name string, content string")


def test_lookups_keep_order_and_text(spark):
    got = sorted(tuple(r) for r in scan_lookups(frame(spark)).collect())
    assert got == sorted([("panel", "Zeta Panel", "mouse", 1), ("panel", "alpha", "human", 2),
                          ("panel", " spaced ", "macaque", 3), ("instrument", "ST0041", "kestrel", 1),
                          ("instrument", "ST00418", "heron", 2)])
    settings = load_settings(frame(spark))
    assert settings.panels == [("Zeta Panel", "mouse"), ("alpha", "human"), (" spaced ", "macaque")]
    assert settings.instruments == [("ST0041", "kestrel"), ("ST00418", "heron")]
    assert settings.input_root == "/in" and settings.tracker_path == "/qc/qc_metadata_trackers/t.csv"


def test_repeated_key_keeps_first_place_and_last_value(spark):
    settings = load_settings(frame(spark, serials='{"ST1": "a", "ST2": "b", "ST1": "c"}'))
    assert settings.instruments == [("ST1", "c"), ("ST2", "b")]


def test_malformed_document_fails(spark):
    with pytest.raises(Exception):
        scan_lookups(frame(spark, panels='{"P1": {"species": "mouse"}')).collect()
