"""Runnable jobs: each takes a Spark session and a batch folder and returns a DataFrame.

A batch folder holds the input tables (see ``tessera.sources.tables``). These
functions wire the operators together with their default parameters; library
users who hold DataFrames already can call the operators directly.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import cells
from ..operators import components as comp
from ..operators import fields
from ..operators import instruments
from ..operators import panels
from ..operators import tile_model as tm
from ..operators import distributions as dist
from ..operators import tracker as trk
from ..operators import metrics as met
from ..operators import regions as reg
from ..sources import run_summaries as rs
from ..sources.settings import load_settings, scan_lookups as scan_lookup_tables
from ..sources.tables import BatchInputs
from ..session import checkpointed, new_output_dir, path_exists
from . import history, masks, publish, shared_tracker
from .batch import QCRun, RECORD_OUTPUT, manifests_write


def _inputs(spark: SparkSession, folder: str):
    inputs = BatchInputs(spark, folder)
    return inputs, load_settings(inputs.settings_files)


# ---- catalog -------------------------------------------------------------------------

def scan_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Panel and instrument lookup tables from the settings documents."""
    return scan_lookup_tables(BatchInputs(spark, folder).settings_files)


def extract_barcode(spark: SparkSession, folder: str) -> DataFrame:
    """Barcode of each request, from its folder name."""
    return cat.extract_barcode(BatchInputs(spark, folder).requests)


def extract_imaging_date(spark: SparkSession, folder: str) -> DataFrame:
    """Imaging date of each request, from its folder name."""
    return cat.extract_imaging_date(BatchInputs(spark, folder).requests)


def resolve_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Bundle, file, tracker and output locations of each request."""
    inputs, settings = _inputs(spark, folder)
    return cat.resolve_paths(inputs.requests, settings)


def scan_run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Header and first data row of every run summary."""
    return rs.scan_run_summaries(BatchInputs(spark, folder).run_summaries)


def detect_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Gene panel of every bundle, from its run summary."""
    return rs.detect_panel(rs.parse_run_summaries(BatchInputs(spark, folder).run_summaries))


def lookup_species(spark: SparkSession, folder: str) -> DataFrame:
    """Species of each request's panel."""
    inputs, settings = _inputs(spark, folder)
    return cat.lookup_species(inputs.requests, inputs.run_summaries, settings)


def lookup_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument nickname of each request, from the serial in its path."""
    inputs, settings = _inputs(spark, folder)
    return cat.lookup_instrument(inputs.requests, settings)


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved identity and metadata of every request."""
    inputs, settings = _inputs(spark, folder)
    return cat.build_catalog(inputs.requests, inputs.run_summaries, settings)


def audit_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Presence of each expected bundle file, from the file listing."""
    inputs, settings = _inputs(spark, folder)
    return cat.audit_inputs(inputs.requests, inputs.bundle_files, settings)


def barcode_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes shared by different experiments of the batch."""
    inputs, settings = _inputs(spark, folder)
    return cat.barcode_collisions(cat.build_catalog(inputs.requests, inputs.run_summaries, settings))


def unmatched_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Panels and paths that find no lookup entry, with near misses."""
    inputs, settings = _inputs(spark, folder)
    return cat.unmatched_lookups(inputs.requests, inputs.run_summaries, settings)


def request_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Experiments requested more than once."""
    return cat.request_resubmissions(BatchInputs(spark, folder).requests)


def late_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests submitted out of time order."""
    return cat.late_requests(BatchInputs(spark, folder).requests)


def refresh_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each request computes, reuses or skips region masks; computes and stores those that are due."""
    run = QCRun.open(spark, folder)
    actions = checkpointed(cat.refresh_masks(run.requests, run.inputs.bundle_files, run.settings))
    due = run.requests.join(actions.where("action = 'compute'"), "request_id", "left_semi")
    due = due.join(run.genes(), "experiment_id", "left_semi").select("experiment_id", "request_id")
    masks.store_masks(run, new_output_dir(spark, "region_masks"), f"{time.time_ns():020d}", due,
                      masks.file_times(run.requests, run.inputs.bundle_files, run.settings))
    return actions


def run_summary_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Problems found in run summaries; summaries whose panel cannot be read go to a quarantine table."""
    inputs, settings = _inputs(spark, folder)
    parsed = rs.parse_run_summaries(inputs.run_summaries)
    issues = checkpointed(rs.run_summary_issues(parsed, [k for k, _ in settings.panels]))
    rs.quarantine_run_summaries(inputs.run_summaries, issues, new_output_dir(spark, "run_summary_quarantine"))
    return issues


# ---- molecules -----------------------------------------------------------------------

def scan_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """All molecules with a fixed schema, copies removed."""
    return met.scan_transcripts(BatchInputs(spark, folder).transcripts)


def filter_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules that pass QC, with their tile."""
    inputs, settings = _inputs(spark, folder)
    return met.filter_transcripts(inputs.transcripts, settings)


def count_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and kept molecule counts per experiment."""
    inputs, settings = _inputs(spark, folder)
    return met.count_transcripts(inputs.transcripts, settings)


def count_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kept genes per experiment."""
    inputs, settings = _inputs(spark, folder)
    return met.count_genes(inputs.transcripts, settings)


def gene_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept molecules per gene and experiment."""
    inputs, settings = _inputs(spark, folder)
    return met.gene_counts(inputs.transcripts, settings)


def _gene_evidence(spark: SparkSession, folder: str):
    inputs, settings = _inputs(spark, folder)
    # Gene-sized tables that several joins read; the molecules behind them are shuffled once.
    counts = checkpointed(met.gene_counts(inputs.transcripts, settings))
    return inputs, settings, counts, checkpointed(rs.detect_panel(rs.parse_run_summaries(inputs.run_summaries)))


def gene_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Genes nearly missing from one experiment though others with its panel detect them: failed probes."""
    _, _, counts, detected = _gene_evidence(spark, folder)
    return panels.gene_dropouts(counts, detected)


def panel_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, whether its molecules fit another gene panel better than the recorded one."""
    inputs, settings, counts, detected = _gene_evidence(spark, folder)
    catalog = cat.build_catalog(inputs.requests, inputs.run_summaries, settings)
    return panels.panel_check(catalog, counts, detected, settings)


def filter_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules removed by each QC rule, per experiment."""
    inputs, settings = _inputs(spark, folder)
    return met.filter_breakdown(inputs.transcripts, settings)


def signal_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles with enough kept molecules to count as tissue."""
    inputs, settings = _inputs(spark, folder)
    return met.signal_mask(inputs.transcripts, settings)


def count_on_tissue(spark: SparkSession, folder: str) -> DataFrame:
    """Kept molecules lying in signal tiles, per experiment."""
    inputs, settings = _inputs(spark, folder)
    return met.count_on_tissue(inputs.transcripts, settings)


def transcript_density(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules per square micrometre of signal area, overall and per gene."""
    inputs, settings = _inputs(spark, folder)
    return met.transcript_density(inputs.transcripts, settings)


def density_by_species(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested experiment's barcode, species, counts and density per gene."""
    inputs, settings = _inputs(spark, folder)
    catalog = cat.build_catalog(inputs.requests, inputs.run_summaries, settings)
    # Requests are joined after the metrics: joining first would leave a large experiment in one task.
    density = met.transcript_density(inputs.transcripts, settings)
    return catalog.join(density, "experiment_id").select(
        "request_id", "experiment_id", "barcode", "species", "filtered_transcript_count", "n_genes",
        "transcript_density_um2_per_gene")


def fov_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules, rule removals and median quality per field of view."""
    inputs, settings = _inputs(spark, folder)
    return met.fov_quality(inputs.transcripts, settings)


def cell_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Kept molecules assigned to cells and over nuclei, per experiment."""
    inputs, settings = _inputs(spark, folder)
    return met.cell_assignment(inputs.transcripts, settings)


def approx_gene_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct kept genes per experiment."""
    inputs, settings = _inputs(spark, folder)
    return met.approx_gene_counts(inputs.transcripts, settings)


def approx_quality_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quality percentiles per experiment."""
    return met.approx_quality_quantiles(BatchInputs(spark, folder).transcripts)


# ---- regions -------------------------------------------------------------------------

def stain_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stain intensity of every tile."""
    inputs, settings = _inputs(spark, folder)
    return reg.stain_tiles(inputs.stain_rows, settings)


def _regions(spark: SparkSession, folder: str):
    inputs, settings = _inputs(spark, folder)
    return inputs, settings, reg.RegionPlan.from_inputs(inputs.transcripts, inputs.stain_rows, settings)


def stain_tile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Tissue tiles with saturated or missing stain, by a robust z-score within their experiment."""
    inputs, settings = _inputs(spark, folder)
    return reg.stain_tile_outliers(reg.stain_tiles(inputs.stain_rows, settings),
                                   met.signal_mask(inputs.transcripts, settings))


def fov_stain_focus(spark: SparkSession, folder: str) -> DataFrame:
    """Stain contrast of tissue and background in every field of view."""
    inputs, settings, plan = _regions(spark, folder)
    return fields.stain_focus(inputs.fov_locations, plan.stain, plan.classification(), plan.imaged, settings)


def detachment_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Stained tiles without molecule signal."""
    return _regions(spark, folder)[2].detachment


def ventricle_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Interior holes bordered by marker genes."""
    return _regions(spark, folder)[2].ventricle.select("experiment_id", "tile_x", "tile_y", "marker_count")


def damage_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Other interior holes."""
    return _regions(spark, folder)[2].damage


def tile_classification(spark: SparkSession, folder: str) -> DataFrame:
    """One region per tissue tile."""
    return _regions(spark, folder)[2].classification()


def region_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Area of each region per experiment."""
    inputs, settings = _inputs(spark, folder)
    return reg.region_areas(inputs.transcripts, inputs.stain_rows, settings)


def region_percents(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each region per experiment."""
    inputs, settings = _inputs(spark, folder)
    return reg.region_percents(inputs.transcripts, inputs.stain_rows, settings)



# ---- tracker -------------------------------------------------------------------------

def _tracker(spark: SparkSession, folder: str) -> DataFrame:
    return trk.open_tracker(spark, BatchInputs(spark, folder).path("qc_tracker"))


def tracker_read(spark: SparkSession, folder: str) -> DataFrame:
    """The history tracker with fixed column types, fully validated."""
    return _tracker(spark, folder)


def tracker_init(spark: SparkSession, folder: str) -> DataFrame:
    """Seed an empty tracker unless one exists; returns the configured layout."""
    inputs, settings = _inputs(spark, folder)
    return trk.tracker_init(spark, settings.tracker_columns, inputs.path("qc_tracker"))


def tracker_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker lines identical in every column, collapsed to the first."""
    return trk.tracker_dedupe(BatchInputs(spark, folder).tracker)


def tracker_filter(spark: SparkSession, folder: str, species: str = "Mouse", project: str = "") -> DataFrame:
    """Tracker lines of one species (lower-cased argument), else of one project, else all."""
    return trk.tracker_filter(_tracker(spark, folder), species, project).select("line_no", "barcode", "species")


def tracker_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """First tracker lines with empty metric cells."""
    return trk.tracker_gaps(_tracker(spark, folder))


def tracker_duplicate_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes with several differing tracker lines."""
    return trk.tracker_duplicate_barcodes(BatchInputs(spark, folder).tracker)


def tracker_update_column(spark: SparkSession, folder: str) -> DataFrame:
    """Apply manual corrections; writes the corrected tracker to a new location."""
    inputs = BatchInputs(spark, folder)
    outcome, corrected = trk.tracker_update_column(_tracker(spark, folder), inputs.corrections)
    corrected.write.parquet(new_output_dir(spark, "corrected_tracker"))
    return outcome


def tracker_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tracker as one CSV file and read it back through the typed reader."""
    location = new_output_dir(spark, "tracker_csv")
    trk.export_csv(_tracker(spark, folder), location)
    back = trk.import_csv(spark, location)
    return back.select("line_no", "barcode", "n_genes", "imaging_date", "transcript_density_um2_per_gene", "project")


def _upsert_view(merged: DataFrame) -> DataFrame:
    return merged.select("position", "barcode", "experiment_id", "species", "n_genes", "filtered_transcript_count",
                         "transcript_density_um2_per_gene", "damage_percent", "detachment_percent", "project")


def tracker_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batch's records into the tracker; the full tracker goes to a new location."""
    run = QCRun.open(spark, folder)
    run.require_tracker()
    return _upsert_view(run.merged_tracker())


def assemble_records(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker-shaped record of each successful request."""
    return QCRun.open(spark, folder).records().select(*RECORD_OUTPUT)


def tracker_fill_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracker cell the merge filled, with its source request."""
    run = QCRun.open(spark, folder)
    return trk.tracker_fill_log(run.tracker(), run.records().select(*RECORD_OUTPUT))


def tracker_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh values that differ from stored ones."""
    run = QCRun.open(spark, folder)
    return trk.tracker_conflicts(run.tracker(), run.records().select(*RECORD_OUTPUT))


# ---- distributions and reports ---------------------------------------------------------

def species_kde(spark: SparkSession, folder: str, metric: str = "transcript_density_um2_per_gene",
                species: str | None = None) -> DataFrame:
    """Density curve of one tracker metric per species cohort."""
    inputs, settings = _inputs(spark, folder)
    return dist.species_kde(_tracker(spark, folder), metric, settings.metric_titles, species)


def species_kde_all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Density curves of every titled metric for every cohort."""
    inputs, settings = _inputs(spark, folder)
    return dist.species_kde_all_metrics(_tracker(spark, folder), settings.metric_titles)


def species_kde_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Density-per-gene curves over history computed by the current engine version."""
    inputs, settings = _inputs(spark, folder)
    tracker = _tracker(spark, folder).where(F.col("engine_version") == settings.engine_version)
    return dist.species_kde(tracker, "transcript_density_um2_per_gene", settings.metric_titles)


def species_metric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and spread of every cohort's history per titled metric."""
    inputs, settings = _inputs(spark, folder)
    return dist.species_metric_stats(_tracker(spark, folder), list(settings.metric_titles))


def tracker_version_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Shift of each engine version's cohort history from the current version, per titled metric."""
    inputs, settings = _inputs(spark, folder)
    return dist.tracker_version_drift(inputs.tracker, list(settings.metric_titles), settings.engine_version)


def instrument_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """History lines and median density per gene by instrument and imaging month."""
    return dist.instrument_month_summary(BatchInputs(spark, folder).tracker)


def instrument_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose density departs from what their instrument gave in the year before."""
    return instruments.instrument_alerts(_tracker(spark, folder), _inputs(spark, folder)[1])


def experiment_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile of each fresh experiment within its species history."""
    run = QCRun.open(spark, folder)
    return dist.experiment_standing(run.tracker(), run.records())


def density_report(spark: SparkSession, folder: str) -> DataFrame:
    """Density-per-gene curves after the merge, with fresh markers."""
    return QCRun.open(spark, folder).density_report()


def region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Damage and detachment curves of each experiment's cohort, with fresh markers."""
    return QCRun.open(spark, folder).region_report()


def qc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One formatted result line per successful request."""
    return QCRun.open(spark, folder).qc_summary()


# ---- whole runs ------------------------------------------------------------------------

def qc_run_batch(spark: SparkSession, folder: str, tracker_path: str | None = None, mask_store: str | None = None) -> DataFrame:
    """Run QC for every request; writes tracker, manifests and reports, returns a status per request.

    ``tracker_path`` names a tracker to continue from (a CSV file or an earlier run's merged tracker),
    ``mask_store`` a folder of region masks kept between runs.
    """
    run = QCRun.open(spark, folder, tracker_path=tracker_path, mask_store=mask_store)
    run.require_tracker()
    return run.run(new_output_dir(spark, "qc_run"))


def qc_run_experiment(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Run QC for one request (default: the first one); returns its record, or nothing if it failed."""
    inputs = BatchInputs(spark, folder)
    if not path_exists(spark, inputs.path("qc_tracker")):
        raise FileNotFoundError(f"tracker not found: {inputs.path('qc_tracker')}")
    if request_id is None:
        request_id = inputs.requests.agg(F.min("request_id")).first()[0]
    one = inputs.requests.where(F.col("request_id") == F.lit(request_id))
    run = QCRun.open(spark, folder, requests=one)
    row = one.select("experiment_id").first()
    run.experiment_id = row and row["experiment_id"]
    run.run(new_output_dir(spark, "qc_experiment"))
    return run.records().select(
        "request_id", "barcode", "filtered_transcript_count", "n_genes", "transcript_density_um2_per_gene",
        "damage_percent", "detachment_percent", "transcripts_percent")


def qc_successive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """QC month after month, each run continuing from the tracker file that the one before saved."""
    return history.successive_runs(QCRun.open(spark, folder), new_output_dir(spark, "successive_runs"))


def qc_changed_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """QC redone for experiments whose files changed after their last request."""
    return history.changed_bundles(QCRun.open(spark, folder), new_output_dir(spark, "renewed_tracker"),
                                   new_output_dir(spark, "region_masks"))


def background_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Genes that an experiment detects no better than its control probes."""
    inputs, settings = _inputs(spark, folder)
    return cells.background_genes(inputs.transcripts, settings)


def publish_cell_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every experiment's kept molecules as counts of each gene in each cell."""
    inputs, settings = _inputs(spark, folder)
    return cells.publish_cells(cells.cell_table(inputs.transcripts, settings), new_output_dir(spark, "cells"))


def qc_parallel_runs(spark: SparkSession, folder: str) -> DataFrame:
    """A QC run for each instrument, all at the same time, merging into one shared tracker."""
    return shared_tracker.parallel_runs(QCRun.open(spark, folder), new_output_dir(spark, "shared_tracker"))


def publish_experiment_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each experiment's paths, metadata, distributions and region masks in its own folder."""
    run = QCRun.open(spark, folder, mask_store=new_output_dir(spark, "region_masks"))
    return publish.publish(run, new_output_dir(spark, "published"))


def recompute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker lines of other engine versions, computed anew where their molecules still exist."""
    updated = history.recompute_history(QCRun.open(spark, folder), new_output_dir(spark, "recomputed_tracker"))
    return updated.select(
        "line_no", "barcode", "status", "n_genes", "filtered_transcript_count", "on_tissue_transcript_count",
        "transcript_density_um2_per_gene", "total_area", "damage_percent", "detachment_percent", "engine_version")


def reuse_region_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Region masks of the requests, each experiment classified once and its stored mask reused."""
    return masks.mask_regions(QCRun.open(spark, folder), new_output_dir(spark, "region_masks"))


def write_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Write each barcode's paths and info documents; returns what was written."""
    inputs, settings = _inputs(spark, folder)
    catalog = cat.build_catalog(inputs.requests, inputs.run_summaries, settings)
    return manifests_write(catalog, settings, new_output_dir(spark, "manifests"))


# ---- connected groups, validation and the learned tile model ---------------------------

def tissue_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of signal tiles: the tissue sections of each slide."""
    inputs, settings = _inputs(spark, folder)
    signal = checkpointed(met.signal_mask(inputs.transcripts, settings))
    return comp.tissue_sections(signal, settings.params.tile_area)


def damage_lesions(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of damage tiles, with their size."""
    inputs, settings = _inputs(spark, folder)
    plan = reg.RegionPlan.from_inputs(inputs.transcripts, inputs.stain_rows, settings)
    return comp.damage_lesions(checkpointed(plan.damage), settings.params.tile_area)


def enclosed_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps fully enclosed by signal tiles."""
    inputs, settings = _inputs(spark, folder)
    return comp.enclosed_holes(checkpointed(met.signal_mask(inputs.transcripts, settings)))


def stain_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, ragged widths, mixed pixel sizes and unreadable pixels of stain images."""
    return reg.stain_validation(BatchInputs(spark, folder).stain_rows)


def unrequested_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Bundles with molecules that no request names."""
    inputs = BatchInputs(spark, folder)
    return cat.unrequested_bundles(inputs.transcripts, inputs.requests, inputs.tracker)


def tile_label_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """One agreed label per annotated tile."""
    return tm.tile_label_consensus(BatchInputs(spark, folder).tile_labels)


def _trained_tiles(spark: SparkSession, folder: str):
    inputs, settings = _inputs(spark, folder)
    features = checkpointed(tm.tile_features(inputs.transcripts, inputs.stain_rows, settings))
    train = checkpointed(tm.training_set(features, tm.tile_label_consensus(inputs.tile_labels)))
    model = tm.fit_tile_model(train)
    location = new_output_dir(spark, f"tile_model-{tm.MODEL_VERSION}")
    model.write().save(f"{location}/model")
    tm.accuracy(model, train).withColumn("model_version", F.lit(tm.MODEL_VERSION)).write.parquet(
        f"{location}/accuracy")
    return settings, tm.predict_tiles(model, features)


def tile_region_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the tile classifier on agreed labels and label every tile of every imaged experiment."""
    return _trained_tiles(spark, folder)[1]


def region_areas_from_model(spark: SparkSession, folder: str) -> DataFrame:
    """Region areas and percentages from the learned tile classifier."""
    settings, predictions = _trained_tiles(spark, folder)
    imaged = reg.stained_experiments(BatchInputs(spark, folder).stain_rows)
    return tm.model_region_areas(predictions, settings.params.tile_area, imaged)


def qc_batch_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch in durable chunks, stopping once part way and resuming; returns the final tracker."""
    from .restart import resumable_batch
    work = new_output_dir(spark, "qc_batch_restart")
    resumable_batch(spark, folder, work, stop_after=1)
    return _upsert_view(resumable_batch(spark, folder, work))


def pixel_region_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel-resolution region masks of every stain image, as runs along pixel rows."""
    inputs, settings = _inputs(spark, folder)
    imaged = reg.stained_experiments(inputs.stain_rows)
    tiles = met.kept_tiles(inputs.transcripts, settings).join(imaged, "experiment_id", "left_semi")
    plan = reg.RegionPlan(checkpointed(tiles), reg.stain_tiles(inputs.stain_rows, settings), imaged, settings)
    return reg.pixel_masks(inputs.stain_rows, checkpointed(plan.classification()), settings)
