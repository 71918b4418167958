"""The QC run of a batch of requests, as one Spark job graph.

Order of work:

1. Check that the tracker exists, before any metric is computed.
2. Build the catalog, count genes and give each request a status (bundle listed, molecules present).
3. Compute molecule metrics and, for requests that ask for them, tissue regions. A run with a mask
   store classifies only experiments whose stored mask is missing, outdated or forced anew.
4. Assemble one record per successful request and merge the records into the
   tracker (fill-only), writing the merged tracker to a new location.
5. Write manifests per barcode folder and the report tables.

The tile table and the records are checkpointed in the shared folder: they are
small compared with the molecules and are read by several outputs.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import metrics as met
from ..operators import regions as reg
from ..operators import reports as rep
from ..operators import tracker as trk
from ..session import checkpointed, new_output_dir, path_exists
from ..sources.settings import Settings, load_settings
from ..sources.tables import BatchInputs
from . import masks

REGION_COLUMNS = ["damage_area", "detachment_area", "ventricle_area", "total_area", "damage_percent",
                  "transcripts_percent", "detachment_percent", "ventricle_percent"]


def request_status(catalog: DataFrame, bundle_files: DataFrame, molecules: DataFrame) -> DataFrame:
    """'ok', or 'failed' with 'no_bundle' / 'no_transcripts', per request; flags barcode collisions.

    ``molecules`` is any table that names each experiment with molecules, such as its gene counts.
    """
    folders = cat.listed_folders(bundle_files).select(F.col("folder").alias("experiment_path"),
                                                      F.lit(True).alias("__listed"))
    present = met.experiments(molecules).select("experiment_id", F.lit(True).alias("__molecules"))
    collisions = cat.barcode_collisions(catalog).select("barcode", F.lit(True).alias("__collision"))
    joined = (catalog.join(folders, "experiment_path", "left")
              .join(present, "experiment_id", "left")
              .join(collisions, "barcode", "left"))
    reason = (F.when(F.col("__listed").isNull(), F.lit("no_bundle"))
              .when(F.col("__molecules").isNull(), F.lit("no_transcripts")))
    return joined.select(
        "request_id", "experiment_id", "barcode",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("reason"),
        F.coalesce(F.col("__collision"), F.lit(False)).alias("barcode_collision"),
    )


def assemble_records(catalog: DataFrame, status: DataFrame, qc: DataFrame, settings: Settings) -> DataFrame:
    """Tracker-shaped record of each successful request; regions only when they were asked for."""
    ok = status.where(F.col("status") == "ok").select("request_id")
    joined = catalog.join(ok, "request_id", "left_semi").join(qc, "experiment_id", "left")
    regions_on = F.col("pixel_classification")
    cols = {c: (F.when(regions_on, F.col(c)) if c in REGION_COLUMNS else F.col(c)) for c in qc.columns
            if c != "experiment_id"}
    return joined.select(
        "request_id", "barcode", "experiment_id", "species", "instrument", "gene_panel",
        cols["n_genes"].alias("n_genes"), "imaging_date",
        *[cols[c].alias(c) for c in trk.RECORD_COLUMNS[trk.RECORD_COLUMNS.index("filtered_transcript_count"):-1]],
        F.lit(settings.engine_version).cast("string").alias("engine_version"),
        "pixel_classification", "make_figures",
    )


def wanted_tiles(transcripts: DataFrame, wanted: DataFrame, settings: Settings) -> DataFrame:
    """Tiles of the experiments in ``wanted``, checkpointed."""
    # Copies are removed over all molecules, spread by molecule, before experiments are picked: picking
    # first would leave a large experiment in one task.
    return checkpointed(met.kept_tiles(transcripts, settings).join(wanted, "experiment_id", "left_semi"))


def experiment_metrics(transcripts: DataFrame, stain_rows: DataFrame, wanted: DataFrame, regions_wanted: DataFrame,
                       settings: Settings, genes: DataFrame | None = None) -> DataFrame:
    """Metrics of the experiments in ``wanted`` that have molecules; regions for those in ``regions_wanted``."""
    tiles = wanted_tiles(transcripts, wanted, settings)
    genes = genes if genes is not None else checkpointed(met.count_genes(transcripts, settings))
    stain_rows = stain_rows.join(regions_wanted, "experiment_id", "left_semi")
    plan = reg.RegionPlan(tiles, reg.stain_tiles(stain_rows, settings), reg.stained_experiments(stain_rows), settings)
    return reg.with_regions(met.experiment_metrics(genes, tiles, settings), plan.areas(genes.select("experiment_id"))).join(
        wanted, "experiment_id", "left_semi")


RECORD_OUTPUT = ["request_id"] + trk.RECORD_COLUMNS


@dataclass
class QCRun:
    """One QC run over the requests of a batch folder."""

    spark: SparkSession
    inputs: BatchInputs
    settings: Settings
    requests: DataFrame
    # Per-experiment metrics and request status computed earlier (e.g. by a resumed
    # run); computed here when None.
    qc_table: DataFrame | None = None
    status_table: DataFrame | None = None
    # The only experiment of the run, when there is just one.
    experiment_id: str | None = None
    # The experiments whose molecules the run reads; all of them when None.
    experiments: DataFrame | None = None
    # A tracker other than the inputs' own, such as the one that the last run merged.
    tracker_path: str | None = None
    # Folder of region masks kept between runs; without one, regions are computed anew.
    mask_store: str | None = None
    # What a run with a store decided about each request's mask; set once metrics are computed.
    mask_actions: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str, requests: DataFrame | None = None,
             tracker_path: str | None = None, mask_store: str | None = None) -> "QCRun":
        inputs = BatchInputs(spark, folder)
        settings = load_settings(inputs.settings_files)
        return cls(spark, inputs, settings, requests if requests is not None else inputs.requests,
                   tracker_path=tracker_path, mask_store=mask_store)

    @classmethod
    def from_inputs(cls, spark: SparkSession, inputs, settings: Settings | None = None) -> "QCRun":
        """A run over any inputs with the batch tables' interface, such as bundle folders."""
        settings = settings or load_settings(inputs.settings_files)
        return cls(spark, inputs, settings, inputs.requests)

    def require_tracker(self) -> None:
        path = self.tracker_path or self.inputs.path("qc_tracker")
        if not path_exists(self.spark, path):
            raise FileNotFoundError(f"tracker not found: {path}")

    def catalog(self) -> DataFrame:
        """The batch's catalog (request-sized and cheap to rebuild, so not checkpointed)."""
        if not hasattr(self, "_catalog"):
            self._catalog = cat.build_catalog(self.requests, self.inputs.run_summaries, self.settings)
        return self._catalog

    def molecules(self) -> DataFrame:
        """The molecule table; a run of one experiment reads only that experiment's row groups."""
        if self.experiments is not None:
            # Broadcast, the ids leave the molecules where they are: a large experiment stays spread over many tasks.
            return self.inputs.transcripts.join(F.broadcast(self.experiments), "experiment_id", "left_semi")
        if self.experiment_id is None:
            return self.inputs.transcripts
        return self.inputs.transcripts.where(F.col("experiment_id") == self.experiment_id)

    def genes(self) -> DataFrame:
        """Gene count of every experiment with molecules, computed once per run."""
        if not hasattr(self, "_genes"):
            self._genes = checkpointed(met.count_genes(self.molecules(), self.settings))
        return self._genes

    def status(self) -> DataFrame:
        """Status of every request, computed once per run."""
        if not hasattr(self, "_status"):
            if self.status_table is not None:
                self._status = self.status_table.join(self.requests.select("request_id"), "request_id", "left_semi")
            else:
                self._status = checkpointed(
                    request_status(self.catalog(), self.inputs.bundle_files, self.genes()))
        return self._status

    def experiment_qc(self) -> DataFrame:
        """Metrics of the requested experiments; regions only where a request asks for them."""
        if self.qc_table is not None:
            return self.qc_table
        wanted = self.catalog().select("experiment_id").distinct()
        if self.mask_store is not None:
            tiles = wanted_tiles(self.molecules(), wanted, self.settings)
            self.mask_actions = masks.refresh(self, self.mask_store, tiles)
            return reg.with_regions(met.experiment_metrics(self.genes(), tiles, self.settings).join(wanted, "experiment_id", "left_semi"),
                                    masks.stored_areas(self.spark, self.mask_store, self.settings))
        regions_wanted = self.catalog().where(F.col("pixel_classification")).select("experiment_id").distinct()
        return experiment_metrics(self.molecules(), self.inputs.stain_rows, wanted, regions_wanted, self.settings,
                                  self.genes())

    def records(self) -> DataFrame:
        """Assembled records, checkpointed: every output of the run reads them."""
        if not hasattr(self, "_records"):
            self.require_tracker()
            records = assemble_records(self.catalog(), self.status(), self.experiment_qc(), self.settings)
            self._records = checkpointed(records)
        return self._records

    def tracker(self) -> DataFrame:
        if not hasattr(self, "_tracker"):
            self._tracker = trk.open_tracker(self.spark, self.tracker_path or self.inputs.path("qc_tracker"))
        return self._tracker

    def merged_tracker(self, location: str | None = None) -> DataFrame:
        """The tracker after the fill-only merge, written to a new location and read back."""
        if not hasattr(self, "_merged"):
            self.require_tracker()
            merged = trk.tracker_upsert(self.tracker(), self.records().select(*RECORD_OUTPUT))
            location = location or new_output_dir(self.spark, "tracker")
            self._merged = trk.write_tracker(merged, location)
        return self._merged

    def density_report(self) -> DataFrame:
        return rep.density_report(self.merged_tracker(), self.records(), self.settings.metric_titles)

    def region_report(self) -> DataFrame:
        return rep.region_report(self.merged_tracker(), self.records(), self.settings.metric_titles)

    def qc_summary(self) -> DataFrame:
        return rep.qc_summary(self.records())

    def run(self, output: str) -> DataFrame:
        """Run everything, writing tracker, manifests and reports under ``output``; returns the status."""
        self.require_tracker()
        status = self.status()
        self.merged_tracker(f"{output}/tracker")
        manifests_write(self.catalog(), self.settings, f"{output}/manifests")
        self.density_report().write.parquet(f"{output}/density_report")
        self.region_report().write.parquet(f"{output}/region_report")
        self.qc_summary().write.parquet(f"{output}/qc_summary")
        return status


def manifest_documents(catalog: DataFrame) -> DataFrame:
    """Per barcode (its last request): the paths and info documents as JSON text."""
    last = catalog.groupBy("barcode").agg(F.max("request_id").alias("request_id"))
    rows = catalog.join(last, ["barcode", "request_id"], "left_semi")
    opts = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    paths = F.struct(
        "request_id", "experiment_id", "barcode", "experiment_path",
        F.concat(F.col("experiment_path"), F.lit("/transcripts.parquet")).alias("transcripts_path"),
        F.concat(F.col("experiment_path"), F.lit("/morphology.ome.tif")).alias("image_path"),
        F.concat(F.col("experiment_path"), F.lit("/metrics_summary.csv")).alias("summary_path"),
        F.col("tracker_path"), "output_path")
    info = F.struct("experiment_id", "barcode", "species", "gene_panel", "instrument",
                    F.date_format("imaging_date", "yyyy-MM-dd").alias("imaging_date"))
    return rows.select("barcode", "request_id", "output_path",
                       F.to_json(paths, opts).alias("paths_json"), F.to_json(info, opts).alias("info_json"))


def manifests_write(catalog: DataFrame, settings: Settings, root: str, run_id: str | None = None) -> DataFrame:
    """Write paths and info documents under ``root/barcode=<barcode>/run=<run_id>/document=<kind>``.

    Each write adds a new run under the barcode folders of this batch and
    touches no other barcode; ``read_manifests`` returns each barcode's newest
    run, so this batch's documents replace earlier ones for its barcodes while
    nothing already written is deleted. Run ids sort by write time.
    """
    run_id = run_id or f"{time.time_ns():020d}"
    docs = checkpointed(manifest_documents(catalog.withColumn("tracker_path", F.lit(settings.tracker_path))))
    files = docs.select(
        "barcode", F.lit(run_id).alias("run"),
        F.explode(F.array(F.struct(F.lit("paths").alias("document"), F.col("paths_json").alias("value")),
                          F.struct(F.lit("info").alias("document"), F.col("info_json").alias("value")))).alias("d"),
    ).select("barcode", "run", "d.document", "d.value")
    files.write.mode("append").partitionBy("barcode", "run", "document").text(root)
    return docs


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Each barcode's newest manifests, partition values kept as text (barcodes keep leading zeros)."""
    docs = spark.read.schema("value string, barcode string, run string, document string").text(root)
    newest = docs.groupBy("barcode").agg(F.max("run").alias("run"))
    return (docs.join(newest, ["barcode", "run"], "left_semi")
            .groupBy("barcode").pivot("document", ["paths", "info"]).agg(F.first("value"))
            .withColumnRenamed("paths", "paths_json").withColumnRenamed("info", "info_json"))
