"""Tissue regions from tile tables: signal, detachment, ventricle and damage.

Pixel classification is re-expressed over 10 um tiles. Each tile of an
experiment takes the first region that applies:

1. ``transcripts``: a signal tile (enough kept molecules).
2. ``detachment``: bright nuclear stain but no molecule signal.
3. ``ventricle``: an interior hole with enough marker-gene molecules around it.
4. ``damage``: any other interior hole.

A hole lies strictly between signal tiles in both its row and its column. Holes
have no rows of their own, so they are generated from the gaps between
consecutive signal tiles of each tile row: the work is proportional to the
interior gaps, never to the bounding box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.settings import Settings
from .metrics import experiments, kept_tiles, signal_from_tiles
from .reference_common import CONFIG_CTE, KEPT

TILE = ["experiment_id", "tile_x", "tile_y"]
REGIONS = ("transcripts", "detachment", "ventricle", "damage")
PIXELS_PER_TASK = 2_000_000


def stain_tiles(stain_rows: DataFrame, settings: Settings) -> DataFrame:
    """Mean stain intensity and readable-pixel count of every tile of every imaged experiment.

    A task holds a sum for each of its tiles, so the pixel rows are first dealt out by tile row to as
    many tasks as the images' pixels need. That also moves less data than tile sums would.
    """
    tile = F.lit(settings.params.tile_um)
    n_pixels = stain_rows.agg(F.sum(F.size("intensities"))).first()[0] or 0
    tile_rows = stain_rows.select(
        "experiment_id", F.floor(F.col("row_index") * F.col("pixel_um") / tile).cast("long").alias("tile_y"),
        "pixel_um", "intensities").repartition(max(n_pixels, 0) // PIXELS_PER_TASK + 1, "experiment_id", "tile_y")
    pixels = tile_rows.select(
        "experiment_id", "tile_y", "pixel_um", F.posexplode("intensities").alias("col", "intensity")
    ).where(F.col("intensity").isNotNull())
    return (
        pixels.select(
            "experiment_id", F.floor(F.col("col") * F.col("pixel_um") / tile).cast("long").alias("tile_x"),
            "tile_y", "intensity")
        .groupBy(*TILE)
        .agg(F.avg("intensity").alias("mean_intensity"), F.count(F.lit(1)).alias("n_pixels"))
    )


def stained_experiments(stain_rows: DataFrame) -> DataFrame:
    return stain_rows.select("experiment_id").distinct()


def detachment_from(stain: DataFrame, signal: DataFrame, settings: Settings) -> DataFrame:
    bright = stain.where(F.col("mean_intensity") >= settings.params.min_stain)
    return bright.join(signal.select(*TILE), TILE, "left_anti").select(*TILE, "mean_intensity")


def holes_from(signal: DataFrame, imaged: DataFrame) -> DataFrame:
    """Non-signal tiles with signal on both sides in their row and in their column."""
    sig = signal.select(*TILE).join(imaged, "experiment_id", "left_semi")
    row = Window.partitionBy("experiment_id", "tile_y").orderBy("tile_x")
    gaps = (sig.withColumn("prev_x", F.lag("tile_x").over(row))
            .where(F.col("tile_x") - F.col("prev_x") > 1))
    candidates = gaps.select(
        "experiment_id", "tile_y",
        F.explode(F.sequence(F.col("prev_x") + 1, F.col("tile_x") - 1)).alias("tile_x"))
    columns = sig.groupBy("experiment_id", "tile_x").agg(
        F.min("tile_y").alias("col_min"), F.max("tile_y").alias("col_max"))
    return (candidates.join(columns, ["experiment_id", "tile_x"])
            .where((F.col("tile_y") > F.col("col_min")) & (F.col("tile_y") < F.col("col_max")))
            .select(*TILE))


def marker_neighbourhood(tiles: DataFrame) -> DataFrame:
    """Kept marker molecules in the 3x3 block around each tile."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    spread = tiles.where(F.col("n_markers") > 0).select(
        "experiment_id", "tile_x", "tile_y", "n_markers", F.explode(offsets).alias("o"))
    return (spread.select("experiment_id",
                          (F.col("tile_x") + F.col("o.dx")).alias("tile_x"),
                          (F.col("tile_y") + F.col("o.dy")).alias("tile_y"), "n_markers")
            .groupBy(*TILE).agg(F.sum("n_markers").alias("marker_count")))


class RegionPlan:
    """The region masks of a batch, sharing one tile table and one stain table."""

    def __init__(self, tiles: DataFrame, stain: DataFrame, imaged: DataFrame, settings: Settings):
        self.settings = settings
        self.tiles = tiles
        self.stain = stain
        self.imaged = imaged
        self.signal = signal_from_tiles(tiles, settings)
        self.detachment = detachment_from(stain, self.signal, settings)
        self.holes = holes_from(self.signal, imaged)
        open_holes = self.holes.join(self.detachment.select(*TILE), TILE, "left_anti")
        counted = open_holes.join(marker_neighbourhood(tiles), TILE, "left").withColumn(
            "marker_count", F.coalesce(F.col("marker_count"), F.lit(0)).cast("long"))
        self.ventricle = counted.where(F.col("marker_count") >= settings.params.min_marker_count)
        self.damage = counted.where(F.col("marker_count") < settings.params.min_marker_count).select(*TILE)

    @classmethod
    def from_inputs(cls, transcripts: DataFrame, stain_rows: DataFrame, settings: Settings) -> "RegionPlan":
        # Several masks read the tiles; stored once, the molecules behind them are shuffled once.
        return cls(checkpointed(kept_tiles(transcripts, settings)), stain_tiles(stain_rows, settings),
                   stained_experiments(stain_rows), settings)

    def classification(self) -> DataFrame:
        labelled = (
            self.signal.select(*TILE, F.lit("transcripts").alias("region"))
            .unionByName(self.detachment.select(*TILE, F.lit("detachment").alias("region")))
            .unionByName(self.ventricle.select(*TILE, F.lit("ventricle").alias("region")))
            .unionByName(self.damage.select(*TILE, F.lit("damage").alias("region")))
        )
        counts = self.tiles.select(*TILE, "n_transcripts")
        return labelled.join(counts, TILE, "left").select(
            *TILE, "region", F.coalesce(F.col("n_transcripts"), F.lit(0)).cast("long").alias("n_transcripts"))

    def areas(self, experiment_ids: DataFrame) -> DataFrame:
        """Area of each region per experiment; only transcripts_area without a stain image."""
        imaged = self.imaged.select("experiment_id", F.lit(True).alias("imaged"))
        return areas_of(self.classification(), experiment_ids.join(imaged, "experiment_id", "left"), ["experiment_id"],
                        self.settings)


def areas_of(classified: DataFrame, wanted: DataFrame, keys: list[str], settings: Settings) -> DataFrame:
    """Area of each region for the rows of ``wanted`` (``keys`` and ``imaged``), from classified tiles."""
    area = F.lit(settings.params.tile_area)
    per_region = classified.groupBy(*keys).agg(*[F.count_if(F.col("region") == r).alias(r) for r in REGIONS])
    has_image = F.coalesce(F.col("imaged"), F.lit(False))

    def region_area(r: str):
        return (F.coalesce(F.col(r), F.lit(0)) * area).cast("double")

    out = wanted.join(per_region, keys, "left").select(
        *keys, region_area("transcripts").alias("transcripts_area"),
        *[F.when(has_image, region_area(r)).alias(f"{r}_area") for r in ("detachment", "ventricle", "damage")])
    total = F.col("transcripts_area") + F.col("detachment_area") + F.col("ventricle_area") + F.col("damage_area")
    return out.withColumn("total_area", total)


def percents(areas: DataFrame) -> DataFrame:
    """Each region's share of the total area, null when the total is null or 0."""
    total = F.col("total_area")

    def pct(r: str):
        return F.when(total > 0, F.lit(100.0) * F.col(f"{r}_area") / total)

    return areas.select("experiment_id", *[pct(r).alias(f"{r}_percent") for r in REGIONS])


def region_areas(transcripts: DataFrame, stain_rows: DataFrame, settings: Settings) -> DataFrame:
    plan = RegionPlan.from_inputs(transcripts, stain_rows, settings)
    return plan.areas(experiments(transcripts)).select(
        "experiment_id", "transcripts_area", "detachment_area", "ventricle_area", "damage_area", "total_area")


def region_percents(transcripts: DataFrame, stain_rows: DataFrame, settings: Settings) -> DataFrame:
    return percents(region_areas(transcripts, stain_rows, settings)).select(
        "experiment_id", "transcripts_percent", "detachment_percent", "ventricle_percent", "damage_percent")


def with_regions(metrics: DataFrame, areas: DataFrame) -> DataFrame:
    """Molecule metrics with the region areas and percents of each experiment that has any."""
    return (metrics.join(areas.drop("transcripts_area"), "experiment_id", "left")
            .join(percents(areas), "experiment_id", "left"))


def stain_validation(stain_rows: DataFrame) -> DataFrame:
    """Per imaged experiment: row count, widths, missing rows, unreadable pixels, pixel sizes."""
    nulls = F.size(F.filter(F.col("intensities"), lambda v: v.isNull()))
    per_exp = stain_rows.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.size("intensities")).cast("int").alias("min_width"),
        F.max(F.size("intensities")).cast("int").alias("max_width"),
        F.count_distinct("row_index").alias("__distinct_rows"),
        F.min("row_index").alias("__first"), F.max("row_index").alias("__last"),
        F.sum(nulls).cast("long").alias("null_pixels"),
        F.count_distinct("pixel_um").alias("pixel_sizes"),
    )
    missing = (F.col("__last") - F.col("__first") + 1 - F.col("__distinct_rows")).cast("long")
    return per_exp.select("experiment_id", "n_rows", "min_width", "max_width", missing.alias("missing_rows"),
                          "null_pixels", F.col("pixel_sizes").cast("long").alias("pixel_sizes"))


STAIN_TILES_SQL = """
WITH px AS (SELECT experiment_id, row_index, pixel_um, unnest(intensities) AS intensity,
                   unnest(range(len(intensities))) AS col
            FROM stain_rows)
SELECT experiment_id, floor(col * pixel_um / 10)::BIGINT AS tile_x, floor(row_index * pixel_um / 10)::BIGINT AS tile_y,
       avg(intensity) AS mean_intensity, count(*)::BIGINT AS n_pixels
FROM px WHERE intensity IS NOT NULL GROUP BY ALL
"""

STAIN_VALIDATION_SQL = """
SELECT experiment_id, count(*)::BIGINT AS n_rows, min(len(intensities))::INT AS min_width,
       max(len(intensities))::INT AS max_width,
       (max(row_index) - min(row_index) + 1 - count(DISTINCT row_index))::BIGINT AS missing_rows,
       sum(len(list_filter(intensities, lambda v: v IS NULL)))::BIGINT AS null_pixels,
       count(DISTINCT pixel_um)::BIGINT AS pixel_sizes
FROM stain_rows GROUP BY experiment_id
"""


def pixel_masks(stain_rows: DataFrame, classified: DataFrame, settings: Settings) -> DataFrame:
    """Pixel-resolution region masks of each stain image, as runs along its pixel rows.

    ``classified`` is the tile classification of the imaged experiments. Every
    readable pixel takes its tile's region: ``tissue`` for a signal tile,
    ``ventricle`` or ``damage`` for a hole tile. Any other pixel is
    ``detachment`` when it is bright by itself, so detached tissue is outlined
    at pixel resolution rather than by whole tiles; the rest is background.
    Consecutive pixels of one row with the same label form a run
    (experiment_id, row_index, label, x_start, x_end, n_pixels); background
    runs are left out, as a mask image leaves them blank.
    """
    tile = F.lit(settings.params.tile_um)
    pixels = stain_rows.select(
        "experiment_id", "row_index", "pixel_um", F.posexplode("intensities").alias("col", "intensity")
    ).where(F.col("intensity").isNotNull()).withColumns({
        "tile_x": F.floor(F.col("col") * F.col("pixel_um") / tile).cast("long"),
        "tile_y": F.floor(F.col("row_index") * F.col("pixel_um") / tile).cast("long")})
    regions = classified.where(F.col("region") != "detachment").select(*TILE, "region")
    flagged = pixels.join(regions, TILE, "left")
    label = (F.when(F.col("region") == "transcripts", F.lit("tissue"))
             .when(F.col("region").isNotNull(), F.col("region"))
             .when(F.col("intensity") >= settings.params.min_stain, F.lit("detachment")))
    labelled = flagged.select("experiment_id", "row_index", "col", label.alias("label")).where(
        F.col("label").isNotNull())
    row = Window.partitionBy("experiment_id", "row_index", "label").orderBy("col")
    return (labelled.withColumn("__run", F.col("col") - F.row_number().over(row))
            .groupBy("experiment_id", "row_index", "label", "__run")
            .agg(F.min("col").alias("x_start"), F.max("col").alias("x_end"), F.count(F.lit(1)).alias("n_pixels"))
            .drop("__run"))


# Reference SQL for the region rules. Holes are found here from whole-row and
# whole-column signal extents (a tile strictly inside both), not from gaps, so the
# query checks the gap-based operator by a different route.
_REGION_CTES = f"""{CONFIG_CTE},
k AS (SELECT DISTINCT ON (t.experiment_id, t.transcript_id) t.experiment_id, t.transcript_id,
             floor(t.x_location::DOUBLE / 10)::BIGINT AS tile_x, floor(t.y_location::DOUBLE / 10)::BIGINT AS tile_y,
             list_contains(cfg.markers, t.feature_name) AS is_marker
      FROM transcripts t, cfg WHERE {KEPT}),
tiles AS (SELECT experiment_id, tile_x, tile_y, count(*) AS n, sum(is_marker::BIGINT) AS m FROM k GROUP BY ALL),
sig AS (SELECT experiment_id, tile_x, tile_y, n FROM tiles WHERE n >= 2),
imaged AS (SELECT DISTINCT experiment_id FROM stain_rows),
px AS (SELECT experiment_id, row_index, pixel_um, unnest(intensities) AS intensity,
              unnest(range(len(intensities))) AS col FROM stain_rows),
stain AS (SELECT experiment_id, floor(col * pixel_um / 10)::BIGINT AS tile_x,
                 floor(row_index * pixel_um / 10)::BIGINT AS tile_y, avg(intensity) AS mean_intensity
          FROM px WHERE intensity IS NOT NULL GROUP BY ALL),
det AS (SELECT s.experiment_id, s.tile_x, s.tile_y, s.mean_intensity FROM stain s
        WHERE s.mean_intensity >= 200 AND NOT EXISTS (
            SELECT 1 FROM sig g WHERE g.experiment_id = s.experiment_id AND g.tile_x = s.tile_x AND g.tile_y = s.tile_y)),
srow AS (SELECT experiment_id, tile_y, min(tile_x) AS x0, max(tile_x) AS x1 FROM sig
         WHERE experiment_id IN (SELECT experiment_id FROM imaged) GROUP BY ALL),
scol AS (SELECT experiment_id, tile_x, min(tile_y) AS y0, max(tile_y) AS y1 FROM sig
         WHERE experiment_id IN (SELECT experiment_id FROM imaged) GROUP BY ALL),
holes AS (SELECT r.experiment_id, c.tile_x, r.tile_y FROM srow r JOIN scol c USING (experiment_id)
          WHERE c.tile_x > r.x0 AND c.tile_x < r.x1 AND r.tile_y > c.y0 AND r.tile_y < c.y1
            AND NOT EXISTS (SELECT 1 FROM sig g WHERE g.experiment_id = r.experiment_id
                            AND g.tile_x = c.tile_x AND g.tile_y = r.tile_y)),
open_holes AS (SELECT h.* FROM holes h WHERE NOT EXISTS (
    SELECT 1 FROM det d WHERE d.experiment_id = h.experiment_id AND d.tile_x = h.tile_x AND d.tile_y = h.tile_y)),
counted AS (SELECT h.experiment_id, h.tile_x, h.tile_y, coalesce(sum(t.m), 0)::BIGINT AS marker_count
            FROM open_holes h LEFT JOIN tiles t ON t.experiment_id = h.experiment_id
                 AND t.tile_x BETWEEN h.tile_x - 1 AND h.tile_x + 1 AND t.tile_y BETWEEN h.tile_y - 1 AND h.tile_y + 1
            GROUP BY ALL),
ven AS (SELECT * FROM counted WHERE marker_count >= 4),
dmg AS (SELECT experiment_id, tile_x, tile_y FROM counted WHERE marker_count < 4),
labelled AS (SELECT experiment_id, tile_x, tile_y, 'transcripts' AS region FROM sig
             UNION ALL SELECT experiment_id, tile_x, tile_y, 'detachment' FROM det
             UNION ALL SELECT experiment_id, tile_x, tile_y, 'ventricle' FROM ven
             UNION ALL SELECT experiment_id, tile_x, tile_y, 'damage' FROM dmg),
areas AS (SELECT e.experiment_id,
                 (100 * count(l.region) FILTER (WHERE l.region = 'transcripts'))::DOUBLE AS transcripts_area,
                 CASE WHEN e.experiment_id IN (SELECT experiment_id FROM imaged) THEN
                     (100 * count(l.region) FILTER (WHERE l.region = 'detachment'))::DOUBLE END AS detachment_area,
                 CASE WHEN e.experiment_id IN (SELECT experiment_id FROM imaged) THEN
                     (100 * count(l.region) FILTER (WHERE l.region = 'ventricle'))::DOUBLE END AS ventricle_area,
                 CASE WHEN e.experiment_id IN (SELECT experiment_id FROM imaged) THEN
                     (100 * count(l.region) FILTER (WHERE l.region = 'damage'))::DOUBLE END AS damage_area
          FROM (SELECT DISTINCT experiment_id FROM transcripts) e LEFT JOIN labelled l USING (experiment_id)
          GROUP BY e.experiment_id)"""

DETACHMENT_MASK_SQL = f"WITH {_REGION_CTES} SELECT * FROM det"

VENTRICLE_MASK_SQL = f"WITH {_REGION_CTES} SELECT * FROM ven"

DAMAGE_MASK_SQL = f"WITH {_REGION_CTES} SELECT * FROM dmg"

TILE_CLASSIFICATION_SQL = f"""WITH {_REGION_CTES}
SELECT l.experiment_id, l.tile_x, l.tile_y, l.region, coalesce(t.n, 0)::BIGINT AS n_transcripts
FROM labelled l LEFT JOIN tiles t USING (experiment_id, tile_x, tile_y)"""

REGION_AREAS_SQL = f"""WITH {_REGION_CTES}
SELECT *, transcripts_area + detachment_area + ventricle_area + damage_area AS total_area FROM areas"""

REGION_PERCENTS_SQL = f"""WITH {_REGION_CTES},
tot AS (SELECT *, transcripts_area + detachment_area + ventricle_area + damage_area AS total FROM areas)
SELECT experiment_id,
       CASE WHEN total > 0 THEN 100 * transcripts_area / total END AS transcripts_percent,
       CASE WHEN total > 0 THEN 100 * detachment_area / total END AS detachment_percent,
       CASE WHEN total > 0 THEN 100 * ventricle_area / total END AS ventricle_percent,
       CASE WHEN total > 0 THEN 100 * damage_area / total END AS damage_percent
FROM tot"""


def stain_tile_outliers(stain: DataFrame, signal: DataFrame, threshold: float = 3.5,
                        accuracy: int = 10000) -> DataFrame:
    """Tissue tiles whose mean stain is far from their experiment's typical tissue stain.

    Only tiles with molecule signal are scored, since background and tissue
    stain form two separate populations. Each tile gets the modified z-score
    of Iglewicz and Hoaglin, ``0.6745 * (x - median) / MAD``, over its
    experiment's tissue tiles; ``|z| > threshold`` (3.5 by their rule) marks a
    saturated (``bright``) or unstained / dead (``dark``) tile. Medians are
    approximate (rank error at most n / ``accuracy``) so no experiment's tiles
    are gathered into one task; experiments whose MAD is 0 are not scored.
    """
    tissue = stain.join(signal.select(*TILE), TILE, "left_semi").select(*TILE, "mean_intensity")
    centre = tissue.groupBy("experiment_id").agg(
        F.percentile_approx("mean_intensity", 0.5, accuracy).alias("experiment_median"))
    deviations = tissue.join(centre, "experiment_id").withColumn(
        "__dev", F.abs(F.col("mean_intensity") - F.col("experiment_median")))
    spread = deviations.groupBy("experiment_id").agg(F.percentile_approx("__dev", 0.5, accuracy).alias("mad"))
    z = F.lit(0.6745) * (F.col("mean_intensity") - F.col("experiment_median")) / F.col("mad")
    scored = deviations.join(spread.where(F.col("mad") > 0), "experiment_id").withColumn("robust_z", z)
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        *TILE, "mean_intensity", "experiment_median", "mad", "robust_z",
        F.when(F.col("robust_z") > 0, F.lit("bright")).otherwise(F.lit("dark")).alias("direction"))
