"""A store of region masks: each experiment's tissue is classified once and reused by later requests.

A store is a folder of runs. Every run adds its own tables and changes no earlier one: ``tiles`` (the
classified tiles of each experiment it computed) and then ``masks`` (which request had each computed,
and how new the bundle's files were). The newest run that holds an experiment has its current mask, so
a run replaces only the masks that it computed anew. A mask is outdated once the bundle's molecules or
image have changed. An experiment without any classified tile still has a mask, an empty one.
"""

from __future__ import annotations

import time
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import metrics as met
from ..operators import regions as reg
from ..session import checkpointed, child_folders, completed_attempt, durable_write
from ..sources.settings import Settings

if TYPE_CHECKING:
    from .batch import QCRun

_MASKS = "run string, experiment_id string, request_id long, imaged boolean, files_at timestamp"
_TILES = "run string, experiment_id string, tile_x long, tile_y long, region string, n_transcripts long"


def _stored(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """One table of all finished runs."""
    # The masks are written last, so a run without them was cut short.
    runs = [r for r in child_folders(spark, store) if completed_attempt(spark, f"{store}/{r}/masks")]
    paths = [completed_attempt(spark, f"{store}/{r}/{table}") for r in runs]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_masks(spark: SparkSession, store: str) -> DataFrame:
    """(experiment_id, run, request_id, imaged, files_at): each experiment's newest mask."""
    newest = F.max(F.struct("run", "request_id", "imaged", "files_at")).alias("mask")
    return _stored(spark, store, "masks", _MASKS).groupBy("experiment_id").agg(newest).select("experiment_id", "mask.*")


def current_tiles(spark: SparkSession, store: str) -> DataFrame:
    """The classified tiles of each experiment's newest mask."""
    masks = current_masks(spark, store).select("run", "experiment_id")
    return _stored(spark, store, "tiles", _TILES).join(masks, ["run", "experiment_id"], "left_semi").drop("run")


def stored_areas(spark: SparkSession, store: str, settings: Settings) -> DataFrame:
    """Region areas per experiment from the newest masks, as ``region_areas`` gives them."""
    wanted = current_masks(spark, store).select("experiment_id", "imaged")
    return reg.areas_of(current_tiles(spark, store), wanted, ["experiment_id"], settings)


def file_times(requests: DataFrame, bundle_files: DataFrame, settings: Settings) -> DataFrame:
    """(experiment_id, files_at): when each requested bundle's molecules or image last changed."""
    paths = cat.resolve_paths(requests, settings)
    listed = paths.select("experiment_id", F.explode(F.array("transcripts_path", "image_path")).alias("path")).distinct()
    return (listed.join(bundle_files.select("path", "modified_at"), "path")
            .groupBy("experiment_id").agg(F.max("modified_at").alias("files_at")))


def mask_actions(requests: DataFrame, masks: DataFrame, run: str) -> DataFrame:
    """Per request, in order of request_id: skip, reuse or compute, and the mask that it uses.

    A request computes when it forces a new mask or nothing is stored for its experiment yet; the
    requests after it reuse what it stored. ``mask_run`` and ``mask_request_id`` name the mask.
    """
    upto = Window.partitionBy("experiment_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.coalesce("pixel_classification", F.lit(False))
    first = F.sum(F.col("wanted").cast("int")).over(upto) == 1
    computes = F.col("wanted") & (F.coalesce("force_mask", F.lit(False)) | (F.col("run").isNull() & first))
    computed_by = F.last(F.when(F.col("computes"), F.col("request_id")), ignorenulls=True).over(upto)
    known = masks.select("experiment_id", "run", F.col("request_id").alias("stored_by"))
    return (requests.select("request_id", "experiment_id", "force_mask", wanted.alias("wanted"))
            .join(known, "experiment_id", "left").withColumn("computes", computes).withColumn("new", computed_by)
            .select("request_id", "experiment_id",
                    F.when(~F.col("wanted"), "skip").when(F.col("computes"), "compute").otherwise("reuse").alias("action"),
                    F.when(F.col("wanted"), F.coalesce("new", "stored_by")).alias("mask_request_id"),
                    F.when(F.col("wanted"), F.when(F.col("new").isNotNull(), run).otherwise(F.col("run"))).alias("mask_run")))


def store_masks(batch: QCRun, store: str, run: str, computed: DataFrame, times: DataFrame, tiles: DataFrame | None = None) -> None:
    """Classify the experiments in ``computed`` (experiment_id, request_id) and add their masks to the store.

    ``tiles`` are their molecule tiles, made here when None.
    """
    if computed.isEmpty():
        return
    settings, ids = batch.settings, computed.select("experiment_id").distinct()
    tiles = met.kept_tiles(batch.molecules(), settings) if tiles is None else tiles
    tiles = checkpointed(tiles.join(ids, "experiment_id", "left_semi"))
    stain_rows = batch.inputs.stain_rows.join(ids, "experiment_id", "left_semi")
    imaged = reg.stained_experiments(stain_rows)
    plan = reg.RegionPlan(tiles, reg.stain_tiles(stain_rows, settings), imaged, settings)
    durable_write(plan.classification().select(F.lit(run).alias("run"), "*"), f"{store}/{run}/tiles")
    flagged = (computed.join(imaged.withColumn("imaged", F.lit(True)), "experiment_id", "left")
               .join(times, "experiment_id", "left"))
    durable_write(flagged.select(F.lit(run).alias("run"), "experiment_id", "request_id",
                                 F.coalesce("imaged", F.lit(False)).alias("imaged"), "files_at"), f"{store}/{run}/masks")


def refresh(batch: QCRun, store: str, tiles: DataFrame | None = None) -> DataFrame:
    """Decide for every request that can run whether its mask is reused or computed, and compute those masks.

    A stored mask counts as missing when the bundle's molecules or image changed after it was made.
    Returns the decisions (see ``mask_actions``).
    """
    run = f"{time.time_ns():020d}"
    times = checkpointed(file_times(batch.requests, batch.inputs.bundle_files, batch.settings))
    known = current_masks(batch.spark, store).join(times.withColumnRenamed("files_at", "now"), "experiment_id", "left")
    valid = known.where(F.col("now").isNull() | F.coalesce(F.col("now") <= F.col("files_at"), F.lit(False)))
    ready = batch.status().where(F.col("status") == "ok").select("request_id")
    actions = checkpointed(mask_actions(batch.requests.join(ready, "request_id", "left_semi"), valid, run))
    store_masks(batch, store, run, actions.where(F.col("action") == "compute").select("experiment_id", "request_id"), times, tiles)
    return actions


def mask_regions(batch: QCRun, store: str) -> DataFrame:
    """Use or compute the region mask of every request that can run; returns each one's action and areas.

    Only experiments with a ``compute`` action are classified. The areas are read from the stored masks;
    those of an experiment without a stain image are null, as in ``region_areas``.
    """
    spark, actions = batch.spark, refresh(batch, store)
    sizes = _stored(spark, store, "tiles", _TILES).groupBy("run", "experiment_id").agg(F.count("*").alias("n_tiles"))
    masks = _stored(spark, store, "masks", _MASKS).select("run", "experiment_id", "imaged").distinct()
    areas = reg.areas_of(_stored(spark, store, "tiles", _TILES), masks, ["run", "experiment_id"], batch.settings)
    described = areas.join(sizes, ["run", "experiment_id"], "left").na.fill(0, ["n_tiles"]).withColumnRenamed("run", "mask_run")
    return actions.join(described, ["mask_run", "experiment_id"], "left").select(
        "request_id", "experiment_id", "action", "mask_request_id", "n_tiles", "total_area", "damage_area")
