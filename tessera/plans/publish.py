"""Each experiment's results, published in an output folder of its own.

Documents are JSON lines under ``<root>/qc_data/barcode=<barcode>/run=<run>/document=<name>``. A run adds
its documents and deletes nothing, so other barcodes' folders stay as they are; ``read_documents`` gives
each barcode's newest run, which replaces all its earlier documents. Every document begins with a blank
line, so that one without rows is written, too.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.regions import TILE
from ..sources.settings import COHORTS
from .batch import QCRun, manifest_documents
from .masks import current_tiles

_LAYOUT = "value string, barcode string, run string, document string"
_JSON = {"ignoreNullFields": "false"}


def published_requests(run: QCRun) -> DataFrame:
    """Catalog rows of the last successful request of each barcode."""
    ok = run.catalog().join(run.status().where(F.col("status") == "ok").select("request_id"), "request_id", "left_semi")
    last = ok.where(F.col("barcode").isNotNull()).groupBy("barcode").agg(F.max("request_id").alias("request_id"))
    return ok.join(last, ["barcode", "request_id"], "left_semi")


def documents(run: QCRun, chosen: DataFrame) -> DataFrame:
    """(request_id, document, value): a blank row for every document of each request, then its rows as JSON.

    ``paths`` and ``info`` are always there; ``distribution`` and ``region_distribution`` hold the rows
    behind the request's figures, ``masks`` the classified tiles of its experiment.
    """
    figures, regions = F.col("make_figures"), F.col("pixel_classification")
    kinds = F.array(F.lit("paths"), F.lit("info"), F.when(figures, F.lit("distribution")),
                    F.when(figures & regions, F.lit("region_distribution")), F.when(regions, F.lit("masks")))
    begun = chosen.select("request_id", F.explode(F.array_compact(kinds)).alias("document"), F.lit("").alias("value"))

    manifests = manifest_documents(chosen.withColumn("tracker_path", F.lit(run.settings.tracker_path)))
    manifests = manifests.select("request_id", F.inline(F.array(
        F.struct(F.lit("paths").alias("document"), F.col("paths_json").alias("value")),
        F.struct(F.lit("info").alias("document"), F.col("info_json").alias("value")))))

    report = run.density_report()
    row = F.to_json(F.struct("kind", "species", "grid_index", "x", "density", "label"), _JSON)
    drawn = chosen.where(figures).select("request_id")
    # Every figure shows the curves of all cohorts: few rows, needed beside each request.
    curves = report.where("kind = 'curve'").select("species", row.alias("value"))
    curves = drawn.withColumn("species", F.explode(F.array(*[F.lit(c) for c in COHORTS]))).join(F.broadcast(curves), "species")
    markers = report.where("kind = 'marker'").select("request_id", row.alias("value")).join(drawn, "request_id", "left_semi")
    distribution = curves.select("request_id", "value").unionByName(markers)

    region_rows = run.region_report().join(drawn, "request_id", "left_semi").select("request_id", F.to_json(
        F.struct("metric", "kind", "curve_species", "grid_index", "x", "density"), _JSON).alias("value"))
    tiles = current_tiles(run.spark, run.mask_store).join(chosen.where(regions).select("request_id", "experiment_id"), "experiment_id")
    masks = tiles.select("request_id", F.to_json(F.struct(*TILE, "region", "n_transcripts"), _JSON).alias("value"))
    parts = [("distribution", distribution), ("region_distribution", region_rows), ("masks", masks)]
    written = begun.unionByName(manifests)
    for name, rows in parts:
        written = written.unionByName(rows.withColumn("document", F.lit(name)))
    return written


def publish(run: QCRun, root: str) -> DataFrame:
    """Publish the results of the run's successful requests; returns (barcode, document, request_id, n_rows).

    The run needs a ``mask_store``. Of several successful requests of a barcode, the last is published.
    """
    run.records()
    chosen = published_requests(run)
    name = f"{time.time_ns():020d}"
    barcodes = chosen.select("request_id", "barcode", F.lit(name).alias("run"))
    # A folder's documents meet in one task, very large ones in a few: else every task adds a file to every document.
    (documents(run, chosen).join(barcodes, "request_id").select("barcode", "run", "document", "value")
     .hint("rebalance", "barcode")
     .write.mode("append").partitionBy("barcode", "run", "document").text(f"{root}/qc_data"))
    # What was written is read back and counted.
    written = _read(run.spark, root).where(F.col("run") == name)
    counts = written.groupBy("barcode", "document").agg(F.count_if(F.col("value") != "").alias("n_rows"))
    return counts.join(barcodes.drop("run"), "barcode").select("barcode", "document", "request_id", "n_rows")


def _read(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_LAYOUT).text(f"{root}/qc_data")


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """(barcode, document, value): the rows of each barcode's newest documents."""
    found = _read(spark, root)
    newest = found.groupBy("barcode").agg(F.max("run").alias("run"))
    return found.join(newest, ["barcode", "run"], "left_semi").where("value != ''").select("barcode", "document", "value")
