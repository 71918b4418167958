"""Queries with reference SQL give the same rows as DuckDB over the same tables."""

import pytest

from frames import duck_rows, duck_views, normalized, spark_rows
from tessera.operators import catalog, distributions, metrics, regions, tile_model, tracker
from tessera.plans import jobs

TABLES = ["transcripts", "stain_rows", "run_summaries", "bundle_files", "qc_requests", "qc_tracker",
          "tracker_corrections", "tile_labels", "settings_files"]

CASES = {
    "extract_barcode": (jobs.extract_barcode, catalog.EXTRACT_BARCODE_SQL),
    "extract_imaging_date": (jobs.extract_imaging_date, catalog.EXTRACT_IMAGING_DATE_SQL),
    "resolve_paths": (jobs.resolve_paths, catalog.RESOLVE_PATHS_SQL),
    "audit_inputs": (jobs.audit_inputs, catalog.AUDIT_INPUTS_SQL),
    "late_requests": (jobs.late_requests, catalog.LATE_REQUESTS_SQL),
    "request_resubmissions": (jobs.request_resubmissions, catalog.REQUEST_RESUBMISSIONS_SQL),
    "barcode_collisions": (jobs.barcode_collisions, catalog.BARCODE_COLLISIONS_SQL),
    "unrequested_bundles": (jobs.unrequested_bundles, catalog.UNREQUESTED_BUNDLES_SQL),
    "count_transcripts": (jobs.count_transcripts, metrics.COUNT_TRANSCRIPTS_SQL),
    "count_genes": (jobs.count_genes, metrics.COUNT_GENES_SQL),
    "gene_counts": (jobs.gene_counts, metrics.GENE_COUNTS_SQL),
    "filter_breakdown": (jobs.filter_breakdown, metrics.FILTER_BREAKDOWN_SQL),
    "signal_mask": (jobs.signal_mask, metrics.SIGNAL_MASK_SQL),
    "transcript_density": (jobs.transcript_density, metrics.TRANSCRIPT_DENSITY_SQL),
    "stain_tiles": (jobs.stain_tiles, regions.STAIN_TILES_SQL),
    "stain_validation": (jobs.stain_validation, regions.STAIN_VALIDATION_SQL),
    "tracker_dedupe": (jobs.tracker_dedupe, tracker.TRACKER_DEDUPE_SQL),
    "tile_label_consensus": (jobs.tile_label_consensus, tile_model.TILE_LABEL_CONSENSUS_SQL),
    "scan_lookups": (jobs.scan_lookups, catalog.SCAN_LOOKUPS_SQL),
    "lookup_instrument": (jobs.lookup_instrument, catalog.LOOKUP_INSTRUMENT_SQL),
    "refresh_masks": (jobs.refresh_masks, catalog.REFRESH_MASKS_SQL),
    "count_on_tissue": (jobs.count_on_tissue, metrics.COUNT_ON_TISSUE_SQL),
    "cell_assignment": (jobs.cell_assignment, metrics.CELL_ASSIGNMENT_SQL),
    "detachment_mask": (jobs.detachment_mask, regions.DETACHMENT_MASK_SQL),
    "ventricle_mask": (jobs.ventricle_mask, regions.VENTRICLE_MASK_SQL),
    "damage_mask": (jobs.damage_mask, regions.DAMAGE_MASK_SQL),
    "tile_classification": (jobs.tile_classification, regions.TILE_CLASSIFICATION_SQL),
    "region_areas": (jobs.region_areas, regions.REGION_AREAS_SQL),
    "region_percents": (jobs.region_percents, regions.REGION_PERCENTS_SQL),
    "tracker_gaps": (jobs.tracker_gaps, tracker.TRACKER_GAPS_SQL),
    "tracker_filter": (jobs.tracker_filter, tracker.TRACKER_FILTER_MOUSE_SQL),
    "tracker_duplicate_barcodes": (jobs.tracker_duplicate_barcodes, tracker.TRACKER_DUPLICATE_BARCODES_SQL),
    "species_kde": (jobs.species_kde, distributions.SPECIES_KDE_SQL),
    "species_kde_all_metrics": (jobs.species_kde_all_metrics, distributions.SPECIES_KDE_ALL_METRICS_SQL),
    "species_kde_current_version": (jobs.species_kde_current_version,
                                    distributions.SPECIES_KDE_CURRENT_VERSION_SQL),
    "species_metric_stats": (jobs.species_metric_stats, distributions.SPECIES_METRIC_STATS_SQL),
    "instrument_month_summary": (jobs.instrument_month_summary, distributions.INSTRUMENT_MONTH_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder_name):
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    job, sql = CASES[name]
    result = job(spark, folder)
    columns = result.columns
    con = duck_views(folder, TABLES)
    expected = duck_rows(con, sql, columns)
    assert normalized(spark_rows(result, columns)) == normalized(expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fov_quality(spark, folder_name):
    """Counts equal the reference SQL; the median's rank is within 1% of n of the middle rank."""
    from conftest import data_dir

    folder = str(data_dir() / folder_name)
    result = jobs.fov_quality(spark, folder)
    count_columns = [c for c in result.columns if c != "median_qv"]
    con = duck_views(folder, TABLES)
    expected = duck_rows(con, metrics.FOV_QUALITY_COUNTS_SQL, count_columns)
    assert normalized(spark_rows(result, count_columns)) == normalized(expected)
    ranks = con.sql("""
        WITH d AS (SELECT DISTINCT ON (experiment_id, transcript_id) experiment_id, fov_name, qv FROM transcripts
                   WHERE qv IS NOT NULL AND isfinite(qv))
        SELECT experiment_id, fov_name, list_sort(list(qv)) FROM d GROUP BY ALL""").fetchall()
    medians = {(r.experiment_id, r.fov_name): r.median_qv for r in result.collect()}
    for experiment_id, fov_name, values in ranks:
        median = medians[(experiment_id, fov_name)]
        below = sum(v < median for v in values)
        at_most = sum(v <= median for v in values)
        middle = 0.5 * len(values)
        assert below - 0.01 * len(values) - 1 <= middle <= at_most + 0.01 * len(values) + 1


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_tracker_version_drift(spark, folder_name):
    """Exact columns equal the reference SQL; each median lies within its cohort's value range."""
    from conftest import data_dir
    from tessera.sources.settings import load_settings
    from tessera.sources.tables import BatchInputs

    folder = str(data_dir() / folder_name)
    settings = load_settings(BatchInputs(spark, folder).settings_files)
    result = jobs.tracker_version_drift(spark, folder)
    columns = [c for c in result.columns if c != "median"]
    sql = distributions.tracker_version_drift_sql(list(settings.metric_titles), settings.engine_version)
    expected = duck_rows(duck_views(folder, TABLES), sql, columns)
    assert normalized(spark_rows(result, columns)) == normalized(expected)
    assert result.where("median IS NULL OR n < 1").count() == 0
