"""Input tables of a QC batch, read with explicit schemas.

A batch is described by a folder holding one Parquet table per input:
``transcripts``, ``stain_rows``, ``run_summaries``, ``bundle_files``,
``qc_requests``, ``qc_tracker``, ``tracker_corrections``, ``tile_labels``,
``fov_locations`` and ``settings_files``. Every read applies a fixed schema, so types never depend on
inference, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSCRIPTS = T.StructType([
    T.StructField("transcript_id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("x_location", T.FloatType()),
    T.StructField("y_location", T.FloatType()),
    T.StructField("z_location", T.FloatType()),
    T.StructField("qv", T.FloatType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("overlaps_nucleus", T.BooleanType()),
    T.StructField("nucleus_distance", T.FloatType()),
    T.StructField("fov_name", T.StringType()),
])

STAIN_ROWS = T.StructType([
    T.StructField("experiment_id", T.StringType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("pixel_um", T.DoubleType()),
    T.StructField("intensities", T.ArrayType(T.IntegerType())),
])

RUN_SUMMARIES = T.StructType([
    T.StructField("experiment_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

BUNDLE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

QC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("gene_panel", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("imaging_date", T.DateType()),
    T.StructField("pixel_classification", T.BooleanType()),
    T.StructField("make_figures", T.BooleanType()),
    T.StructField("force_mask", T.BooleanType()),
    T.StructField("submitted_at", T.TimestampType()),
])

# Tracker columns in file order; the tracker as stored is all text.
TRACKER_COLUMNS = [
    "barcode", "experiment_id", "species", "instrument", "gene_panel", "n_genes",
    "imaging_date", "filtered_transcript_count", "transcript_density_um2",
    "transcript_density_um2_per_gene", "on_tissue_transcript_count", "damage_area",
    "transcripts_area", "detachment_area", "ventricle_area", "total_area",
    "damage_percent", "transcripts_percent", "detachment_percent", "ventricle_percent",
    "engine_version", "project",
]

QC_TRACKER = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TRACKER_COLUMNS]
)

TRACKER_CORRECTIONS = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
])

TILE_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("tile_x", T.LongType()),
    T.StructField("tile_y", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

FOV_LOCATIONS = T.StructType([
    T.StructField("fov_id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("fov_name", T.StringType()),
    T.StructField("x_um", T.LongType()),
    T.StructField("y_um", T.LongType()),
    T.StructField("width_um", T.LongType()),
    T.StructField("height_um", T.LongType()),
])

SETTINGS_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "transcripts": TRANSCRIPTS,
    "stain_rows": STAIN_ROWS,
    "run_summaries": RUN_SUMMARIES,
    "bundle_files": BUNDLE_FILES,
    "qc_requests": QC_REQUESTS,
    "qc_tracker": QC_TRACKER,
    "tracker_corrections": TRACKER_CORRECTIONS,
    "tile_labels": TILE_LABELS,
    "fov_locations": FOV_LOCATIONS,
    "settings_files": SETTINGS_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a batch folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class BatchInputs:
    """Lazy handles on the input tables of one batch folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def transcripts(self) -> DataFrame:
        return self.table("transcripts")

    @property
    def stain_rows(self) -> DataFrame:
        return self.table("stain_rows")

    @property
    def run_summaries(self) -> DataFrame:
        return self.table("run_summaries")

    @property
    def bundle_files(self) -> DataFrame:
        return self.table("bundle_files")

    @property
    def requests(self) -> DataFrame:
        return self.table("qc_requests")

    @property
    def tracker(self) -> DataFrame:
        return self.table("qc_tracker")

    @property
    def corrections(self) -> DataFrame:
        return self.table("tracker_corrections")

    @property
    def tile_labels(self) -> DataFrame:
        return self.table("tile_labels")

    @property
    def fov_locations(self) -> DataFrame:
        return self.table("fov_locations")

    @property
    def settings_files(self) -> DataFrame:
        return self.table("settings_files")
