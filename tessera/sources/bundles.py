"""Bundle folders on storage: molecules, run summaries and the file listing.

An instrument writes one folder per experiment under an input root:
``<input_root>/<experiment_id>/transcripts.parquet`` (a file, or a folder of part
files when Spark wrote it), ``metrics_summary.csv`` and the stain image. These
readers produce the same tables as ``tessera.sources.tables``, so every operator
runs unchanged on a batch read straight from the bundles.

All bundles are read by one multi-path scan; each row's experiment comes from
its file's path (``_metadata.file_path``), never from a per-bundle loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import TRANSCRIPTS

TRANSCRIPTS_FILE = "transcripts.parquet"
SUMMARY_FILE = "metrics_summary.csv"

# Scheme and authority of a URI ('file:', 'hdfs://host:8020', 's3a://bucket').
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def plain_path(uri: Column) -> Column:
    """The path part of a percent-encoded file URI (as in ``_metadata.file_path``), decoded; '+' stays '+'."""
    decoded = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    return F.regexp_replace(decoded, _SCHEME, "")


def _root_path(root: str) -> str:
    """A root as a plain path with no trailing '/', scheme and authority removed."""
    import re

    return re.sub(_SCHEME, "", root).rstrip("/")


def experiment_of(folder: Column, input_root: str) -> Column:
    """Experiment id of a bundle folder: its path under the input root, else the absolute path."""
    root = _root_path(input_root) + "/"
    return F.when(folder.startswith(root), F.substring(folder, len(root) + 1, 1 << 30)).otherwise(folder)


def bundle_folder(file_path: Column, file_name: str) -> Column:
    """Folder holding ``file_name``: the part before '/<file_name>', whether a file or a folder of parts."""
    escaped = file_name.replace(".", r"\.")
    return F.regexp_extract(plain_path(file_path), rf"^(.*)/{escaped}(?:/.*)?$", 1)


def damaged_files(table: DataFrame) -> list[str]:
    """Files of a Parquet scan that give fewer rows than their footers state.

    A scan that skips damage keeps the rows before it, so a damaged file can pass for a short one.
    """
    file = F.col("_metadata.file_path").alias("file")
    # Without data columns, Spark counts rows from the footers alone.
    stated = table.select(file).groupBy("file").agg(F.count("*").alias("stated"))
    # The hash makes the scan decode every column.
    read = table.select(file, F.xxhash64(*table.columns).alias("row")).groupBy("file").agg(
        F.count("*").alias("read"), F.bit_xor("row").alias("rows"))
    found = stated.join(read, "file", "left").where("rows is null or read < stated")
    return [r["file"] for r in found.select("file").collect()]


def read_bundle_transcripts(spark: SparkSession, bundle_paths: list[str], input_root: str,
                            file_name: str = TRANSCRIPTS_FILE, ignore_corrupt: bool = True) -> DataFrame:
    """Molecules of every bundle in one scan, tagged with the experiment of their folder.

    Pass the bundles the audit found. With ``ignore_corrupt`` a damaged file is
    left out whole instead of failing the scan: its experiment then has no
    molecules, and the batch status reports it as failed while every other
    bundle is processed. Files are read once more beforehand to find the damaged ones.
    """
    columns = [f for f in TRANSCRIPTS.fields if f.name != "experiment_id"]
    paths = [f"{p.rstrip('/')}/{file_name}" for p in bundle_paths]
    raw = (spark.read.schema(T.StructType(columns))
           .option("ignoreCorruptFiles", str(ignore_corrupt).lower()).parquet(*paths))
    if ignore_corrupt:
        damaged = damaged_files(raw)
        raw = raw.where(~F.col("_metadata.file_path").isin(damaged)) if damaged else raw
    folder = bundle_folder(F.col("_metadata.file_path"), file_name)
    return raw.select(
        F.col("transcript_id"), experiment_of(folder, input_root).alias("experiment_id"),
        *[F.col(f.name) for f in columns if f.name != "transcript_id"])


def read_bundle_summaries(spark: SparkSession, bundle_paths: list[str], input_root: str,
                          file_name: str = SUMMARY_FILE) -> DataFrame:
    """Each bundle's run summary as one whole-file text row, like the ``run_summaries`` table."""
    paths = [f"{p.rstrip('/')}/{file_name}" for p in bundle_paths]
    text = spark.read.text(paths, wholetext=True)
    path = plain_path(F.col("_metadata.file_path"))
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return text.select(
        experiment_of(folder, input_root).alias("experiment_id"), path.alias("path"),
        F.col("value").alias("content"), F.col("_metadata.file_modification_time").alias("modified_at"))


def read_listing(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Every file under the roots as (path, size_bytes, modified_at); file contents are never read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(roots)
             # The binary-file source gives paths unencoded: only the scheme is removed.
             .select(F.regexp_replace(F.col("path"), _SCHEME, "").alias("path"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at")))
    return files


class BundleInputs:
    """Inputs of a QC batch whose molecules, run summaries and file listing come from storage.

    Requests, tracker, corrections, tile labels, settings and stain rows come
    from ``tables`` (a ``BatchInputs``). The listing is read once; the bundles
    to scan are the requested experiments whose molecule file it lists, so a
    missing bundle never fails the scan, and only requested bundles are opened.
    The list of their paths, one per requested experiment, is the only thing
    brought to the driver.
    """

    def __init__(self, spark: SparkSession, tables, input_root: str, listing_roots: list[str]):
        self.spark = spark
        self.tables = tables
        self.input_root = _root_path(input_root)
        self.listing_roots = listing_roots
        self._cache = {}

    def __getattr__(self, name):
        # Tables not read from storage come from the table folder.
        return getattr(self.tables, name)

    def path(self, name: str) -> str:
        return self.tables.path(name)

    @property
    def bundle_files(self) -> DataFrame:
        if "bundle_files" not in self._cache:
            self._cache["bundle_files"] = read_listing(self.spark, self.listing_roots)
        return self._cache["bundle_files"]

    def _listed_bundles(self, file_name: str) -> list[str]:
        requests = self.tables.requests.select("experiment_id").distinct()
        folder = F.when(F.col("experiment_id").startswith("/"), F.col("experiment_id")).otherwise(
            F.concat(F.lit(self.input_root + "/"), F.col("experiment_id")))
        wanted = requests.select(F.regexp_replace(folder, "/+$", "").alias("bundle"))
        escaped = file_name.replace(".", r"\.")
        listed = self.bundle_files.select(
            F.regexp_extract("path", rf"^(.*)/{escaped}(?:/.*)?$", 1).alias("bundle")).distinct()
        return sorted(r[0] for r in wanted.join(listed, "bundle", "left_semi").collect())

    @property
    def transcripts(self) -> DataFrame:
        if "transcripts" not in self._cache:
            bundles = self._listed_bundles(TRANSCRIPTS_FILE)
            self._cache["transcripts"] = (
                read_bundle_transcripts(self.spark, bundles, self.input_root) if bundles
                else self.spark.createDataFrame([], TRANSCRIPTS))
        return self._cache["transcripts"]

    @property
    def run_summaries(self) -> DataFrame:
        if "run_summaries" not in self._cache:
            bundles = self._listed_bundles(SUMMARY_FILE)
            schema = "experiment_id string, path string, content string, modified_at timestamp"
            self._cache["run_summaries"] = (
                read_bundle_summaries(self.spark, bundles, self.input_root) if bundles
                else self.spark.createDataFrame([], schema))
        return self._cache["run_summaries"]
