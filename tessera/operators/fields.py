"""Stain contrast of each field of view, to find fields out of focus or unevenly stained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordered import row_positions
from ..sources.settings import Settings

#: Side of the squares by which tiles and fields meet; about the size of a field.
SQUARE_UM = 512
BOUNDS = ["x_um", "y_um", "width_um", "height_um"]


def _square(coordinate: Column) -> Column:
    return F.floor(coordinate / SQUARE_UM)


def stain_focus(fields: DataFrame, stain: DataFrame, regions: DataFrame, imaged: DataFrame,
                settings: Settings) -> DataFrame:
    """Per field of an imaged experiment: stain of its tissue and background tiles, and their contrast.

    ``stain`` holds the mean stain of tiles and ``regions`` their classification. A tile belongs to
    every field that covers its centre. Tissue tiles are those with molecule signal; background tiles
    have no region. A field is low in contrast below half the median of all fields.
    """
    known = fields.join(imaged, "experiment_id", "left_semi").select("fov_id", "experiment_id", "fov_name", *BOUNDS)
    tile = settings.params.tile_um
    centres = (stain.join(regions.select("experiment_id", "tile_x", "tile_y", "region"),
                          ["experiment_id", "tile_x", "tile_y"], "left")
               .where(F.col("region").isNull() | (F.col("region") == "transcripts"))
               .select("experiment_id", "mean_intensity", F.col("region").isNotNull().alias("tissue"),
                       ((F.col("tile_x") + 0.5) * tile).alias("x"), ((F.col("tile_y") + 0.5) * tile).alias("y"))
               .withColumns({"square_x": _square(F.col("x")), "square_y": _square(F.col("y"))}))
    right, top = F.col("x_um") + F.col("width_um"), F.col("y_um") + F.col("height_um")
    # Equal squares bring tiles and fields together, so a large image spreads over many tasks.
    covered = (known.withColumn("square_x", F.explode(F.sequence(_square(F.col("x_um")), _square(right))))
               .withColumn("square_y", F.explode(F.sequence(_square(F.col("y_um")), _square(top))))
               .join(centres, ["experiment_id", "square_x", "square_y"])
               .where((F.col("x") >= F.col("x_um")) & (F.col("x") < right)
                      & (F.col("y") >= F.col("y_um")) & (F.col("y") < top)))
    tissue, background = (F.when(F.col("tissue") == side, F.col("mean_intensity")) for side in (True, False))
    stats = covered.groupBy("fov_id").agg(
        F.count(tissue).alias("tissue_tiles"), F.count(background).alias("background_tiles"),
        F.avg(tissue).alias("tissue_mean"), F.avg(background).alias("background_mean"),
        F.stddev_samp(tissue).alias("spread"))
    difference = F.col("tissue_mean") - F.col("background_mean")
    contrast = F.try_divide(difference, F.col("tissue_mean") + F.col("background_mean"))
    result = known.join(stats, "fov_id", "left").select(
        "fov_id", "experiment_id", "fov_name",
        F.coalesce("tissue_tiles", F.lit(0)).cast("long").alias("tissue_tiles"),
        F.coalesce("background_tiles", F.lit(0)).cast("long").alias("background_tiles"),
        "tissue_mean", "background_mean", F.try_divide("spread", "tissue_mean").alias("unevenness"),
        contrast.alias("contrast"))
    return _with_low_contrast(result)


def _with_low_contrast(fields: DataFrame) -> DataFrame:
    """Flags contrasts below half the median, which is found by position rather than in one task."""
    ranked = row_positions(fields, [F.col("contrast").asc_nulls_last(), F.col("fov_id")], out="rank")
    known = ranked.where(F.col("contrast").isNotNull())
    count = known.count()
    median = known.where(F.col("rank").isin((count + 1) // 2, count // 2 + 1)).agg(F.avg("contrast")).first()[0]
    limit = F.lit(median).cast("double") / 2
    return ranked.drop("rank").withColumn("low_contrast", F.col("contrast") < limit)
