"""Shared fragments of the DuckDB reference queries that test the Spark operators.

The reference queries state in plain SQL what each operator returns, over views
named like the input tables; tests run them with DuckDB and compare results.
"""

# Settings read from the QC configuration document.
CONFIG_CTE = """cfg AS (
    SELECT from_json(json_extract(content, '$.control_prefixes'), '["VARCHAR"]') AS prefixes,
           from_json(json_extract(content, '$.marker_genes'), '["VARCHAR"]') AS markers,
           rtrim(json_extract_string(content, '$.input_root'), '/') AS input_root,
           rtrim(json_extract_string(content, '$.qc_root'), '/') AS qc_root
    FROM settings_files WHERE file_name = 'qc_config.json')"""

# The molecule QC test, for a transcripts row aliased t and the cfg row. A NaN (of
# quality or position) fails it. A NaN is
# written as "neither finite nor infinite": DuckDB's isnan misses NaN floats read
# from Parquet.
KEPT = """(t.qv IS NOT NULL AND t.qv >= 20 AND NOT (NOT isfinite(t.qv) AND NOT isinf(t.qv)) AND t.x_location IS NOT NULL AND t.y_location IS NOT NULL
      AND NOT (NOT isfinite(t.x_location) AND NOT isinf(t.x_location)) AND NOT (NOT isfinite(t.y_location) AND NOT isinf(t.y_location))
      AND len(list_filter(cfg.prefixes, lambda p: starts_with(t.feature_name, p))) = 0)"""

# Barcode of a folder name held in column experiment_id.
BARCODE = """coalesce(nullif(regexp_extract(regexp_extract(regexp_replace(experiment_id, '/+$', ''), '([^/]*)$', 1),
                  '__([^_]+(?:_[^_]+)*)__[0-9]{8}__[0-9]{6}(?:$|__)', 1), ''), experiment_id)"""
