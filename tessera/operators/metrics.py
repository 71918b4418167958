"""Molecule-level QC metrics: filtering, counts, genes, signal tiles and density.

The transcripts table is the only large input. Every metric here is built so
that molecules cross the network at most once, keyed by
``(experiment_id, transcript_id)`` to drop re-sent copies; that key spreads even
a very large experiment over all partitions. Everything after that point is a
tile-sized or gene-sized partial aggregate.

Copies are exact, so filtering before the de-duplication gives the same rows
as filtering after it, and lets the quality and position tests reach the
Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.settings import Settings
from .reference_common import CONFIG_CTE, KEPT

KEY = ["experiment_id", "transcript_id"]


def is_control(feature: Column, prefixes: list[str]) -> Column:
    if not prefixes:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [feature.startswith(p) for p in prefixes])


def position_missing() -> Column:
    x, y = F.col("x_location"), F.col("y_location")
    return x.isNull() | y.isNull() | F.isnan(x) | F.isnan(y)


def low_quality(settings: Settings) -> Column:
    qv = F.col("qv")
    return qv.isNull() | F.isnan(qv) | (qv < F.lit(settings.params.min_quality))


def measured_condition(settings: Settings) -> Column:
    """Whether a molecule's quality and position pass QC, a control probe's too."""
    return (
        F.col("qv").isNotNull() & (F.col("qv") >= F.lit(settings.params.min_quality))
        & ~F.isnan(F.col("qv"))
        & F.col("x_location").isNotNull() & F.col("y_location").isNotNull()
        & ~F.isnan(F.col("x_location")) & ~F.isnan(F.col("y_location"))
    )


def keep_condition(settings: Settings) -> Column:
    """The QC test of one molecule: quality, position and not a control probe."""
    return measured_condition(settings) & ~is_control(F.col("feature_name"), settings.control_prefixes)


def tile_of(coord: str, settings: Settings) -> Column:
    return F.floor(F.col(coord) / F.lit(settings.params.tile_um)).cast("long")


def scan_transcripts(transcripts: DataFrame) -> DataFrame:
    """All bundles' molecules with the fixed schema, one row per (experiment, transcript)."""
    cols = ["experiment_id", "transcript_id", "feature_name", "x_location", "y_location", "z_location",
            "qv", "cell_id", "overlaps_nucleus", "nucleus_distance", "fov_name"]
    return transcripts.select(*cols).dropDuplicates(KEY)


def filter_transcripts(transcripts: DataFrame, settings: Settings) -> DataFrame:
    """Molecules that pass QC, with their tile; one row per (experiment, transcript)."""
    kept = transcripts.where(keep_condition(settings)).select(
        "experiment_id", "transcript_id", "feature_name", "x_location", "y_location", "qv")
    return kept.dropDuplicates(KEY).withColumns({
        "tile_x": tile_of("x_location", settings), "tile_y": tile_of("y_location", settings)})


def experiments(transcripts: DataFrame) -> DataFrame:
    """Distinct experiment ids present in the molecule table."""
    return transcripts.select("experiment_id").distinct()


def kept_tiles(transcripts: DataFrame, settings: Settings) -> DataFrame:
    """Per (experiment, tile): kept molecules and kept marker-gene molecules.

    The only molecule-sized shuffle of the metrics: a narrow projection keyed by
    (experiment, transcript) to remove copies. The tile aggregate after it is
    combined map-side.
    """
    markers = settings.marker_genes
    is_marker = (F.col("feature_name").isin(markers) if markers else F.lit(False)).cast("long")
    kept = (
        transcripts.where(keep_condition(settings))
        .select("experiment_id", "transcript_id",
                tile_of("x_location", settings).alias("tile_x"),
                tile_of("y_location", settings).alias("tile_y"),
                is_marker.alias("is_marker"))
        .dropDuplicates(KEY)
    )
    return kept.groupBy("experiment_id", "tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("n_transcripts"), F.sum("is_marker").alias("n_markers"))


def signal_from_tiles(tiles: DataFrame, settings: Settings) -> DataFrame:
    return tiles.where(F.col("n_transcripts") >= settings.params.min_tile_count).select(
        "experiment_id", "tile_x", "tile_y", "n_transcripts")


def signal_mask(transcripts: DataFrame, settings: Settings) -> DataFrame:
    return signal_from_tiles(kept_tiles(transcripts, settings), settings)


def tile_totals(tiles: DataFrame, settings: Settings) -> DataFrame:
    """Per experiment: kept count, on-tissue count and signal-tile count from the tile table."""
    signal = F.col("n_transcripts") >= settings.params.min_tile_count
    return tiles.groupBy("experiment_id").agg(
        F.sum("n_transcripts").alias("filtered_transcript_count"),
        F.sum(F.when(signal, F.col("n_transcripts")).otherwise(F.lit(0))).alias("on_tissue_transcript_count"),
        F.sum(F.when(signal, F.lit(1)).otherwise(F.lit(0))).alias("signal_tiles"),
    )


def count_transcripts(transcripts: DataFrame, settings: Settings) -> DataFrame:
    """Raw distinct molecules and kept molecules per experiment."""
    flagged = transcripts.select(*KEY, keep_condition(settings).cast("long").alias("kept")).dropDuplicates(KEY)
    return flagged.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("raw_count"), F.sum("kept").alias("filtered_transcript_count"))


def count_genes(transcripts: DataFrame, settings: Settings) -> DataFrame:
    """Distinct kept genes of every experiment with molecules, zeros included, in one pass.

    Each gene carries whether any of its molecules is kept, which copies cannot change.
    """
    genes = transcripts.groupBy("experiment_id", "feature_name").agg(
        F.max(F.coalesce(keep_condition(settings), F.lit(False))).alias("kept"))
    return genes.groupBy("experiment_id").agg(F.sum(F.col("kept").cast("long")).alias("n_genes"))


def gene_counts(transcripts: DataFrame, settings: Settings) -> DataFrame:
    """Kept molecules of every gene in every experiment, with the gene's share."""
    kept = (transcripts.where(keep_condition(settings))
            .select(*KEY, "feature_name").dropDuplicates(KEY))
    per_gene = kept.groupBy("experiment_id", "feature_name").agg(F.count(F.lit(1)).alias("transcript_count"))
    per_exp = per_gene.groupBy("experiment_id").agg(F.sum("transcript_count").alias("total"))
    return per_gene.join(per_exp, "experiment_id").select(
        "experiment_id", "feature_name", "transcript_count",
        (F.col("transcript_count") / F.col("total")).alias("share"))


def filter_breakdown(transcripts: DataFrame, settings: Settings) -> DataFrame:
    """Per experiment, the copies dropped and the molecules each QC rule removed, in rule order."""
    rule = (F.when(position_missing(), F.lit(1))
            .when(low_quality(settings), F.lit(2))
            .when(is_control(F.col("feature_name"), settings.control_prefixes), F.lit(3))
            .otherwise(F.lit(0)))
    per_molecule = transcripts.select(*KEY, rule.alias("rule")).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("rule").alias("rule"))

    def count_rule(code: int) -> Column:
        return F.sum(F.when(F.col("rule") == code, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return per_molecule.groupBy("experiment_id").agg(
        F.sum(F.col("copies") - 1).cast("long").alias("duplicate_rows"),
        count_rule(1).alias("missing_position"),
        count_rule(2).alias("low_quality"),
        count_rule(3).alias("control_probe"),
        count_rule(0).alias("kept"),
    )


def experiment_metrics(genes: DataFrame, tiles: DataFrame, settings: Settings) -> DataFrame:
    """Counts, signal area and densities of every experiment in ``genes`` (see ``count_genes``), zero-filled."""
    area = settings.params.tile_area
    joined = genes.join(tile_totals(tiles, settings), "experiment_id", "left")
    zero = F.lit(0).cast("long")
    out = joined.select(
        "experiment_id",
        F.coalesce(F.col("filtered_transcript_count"), zero).cast("long").alias("filtered_transcript_count"),
        F.coalesce(F.col("n_genes"), zero).cast("long").alias("n_genes"),
        F.coalesce(F.col("on_tissue_transcript_count"), zero).cast("long").alias("on_tissue_transcript_count"),
        (F.coalesce(F.col("signal_tiles"), zero) * F.lit(area)).cast("double").alias("transcripts_area"),
    )
    density = F.try_divide(F.col("on_tissue_transcript_count").cast("double"), F.col("transcripts_area"))
    out = out.withColumn("transcript_density_um2", F.when(F.col("transcripts_area") > 0, density))
    per_gene = F.when(F.col("n_genes") > 0,
                      F.col("transcript_density_um2") / F.col("n_genes").cast("double"))
    return out.withColumn("transcript_density_um2_per_gene", per_gene)


def transcript_density(transcripts: DataFrame, settings: Settings) -> DataFrame:
    return experiment_metrics(count_genes(transcripts, settings), kept_tiles(transcripts, settings), settings)


def count_on_tissue(transcripts: DataFrame, settings: Settings) -> DataFrame:
    return transcript_density(transcripts, settings).select("experiment_id", "on_tissue_transcript_count")


def approx_gene_counts(transcripts: DataFrame, settings: Settings, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct kept genes: one pass, no molecule shuffle."""
    kept = F.when(keep_condition(settings), F.col("feature_name"))
    return transcripts.groupBy("experiment_id").agg(F.approx_count_distinct(kept, rsd).alias("n_genes_approx"))


def approx_quality_quantiles(transcripts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of quality over distinct molecules."""
    unique = transcripts.select(*KEY, "qv").dropDuplicates(KEY)
    valid = F.col("qv").isNotNull() & ~F.isnan(F.col("qv"))
    q = F.percentile_approx(F.when(valid, F.col("qv")), [0.1, 0.5, 0.9], accuracy)
    agg = unique.groupBy("experiment_id").agg(
        F.sum(F.when(valid, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("n"), q.alias("q"))
    return agg.select(
        "experiment_id", "n",
        *[F.when(F.col("n") > 0, F.col("q")[i]).cast("float").alias(name)
          for i, name in enumerate(["q10", "q50", "q90"])])


COUNT_TRANSCRIPTS_SQL = f"""
WITH {CONFIG_CTE},
t AS (SELECT DISTINCT ON (experiment_id, transcript_id) * FROM transcripts)
SELECT t.experiment_id, count(*)::BIGINT AS raw_count,
       sum(CASE WHEN {KEPT} THEN 1 ELSE 0 END)::BIGINT AS filtered_transcript_count
FROM t, cfg GROUP BY t.experiment_id
"""

COUNT_GENES_SQL = f"""
WITH {CONFIG_CTE},
g AS (SELECT t.experiment_id, count(DISTINCT t.feature_name) AS n FROM transcripts t, cfg WHERE {KEPT} GROUP BY 1)
SELECT e.experiment_id, coalesce(g.n, 0)::BIGINT AS n_genes
FROM (SELECT DISTINCT experiment_id FROM transcripts) e LEFT JOIN g USING (experiment_id)
"""

GENE_COUNTS_SQL = f"""
WITH {CONFIG_CTE},
k AS (SELECT DISTINCT ON (t.experiment_id, t.transcript_id) t.experiment_id, t.transcript_id, t.feature_name
      FROM transcripts t, cfg WHERE {KEPT}),
g AS (SELECT experiment_id, feature_name, count(*) AS transcript_count FROM k GROUP BY ALL)
SELECT experiment_id, feature_name, transcript_count::BIGINT AS transcript_count,
       transcript_count / sum(transcript_count) OVER (PARTITION BY experiment_id) AS share
FROM g
"""

FILTER_BREAKDOWN_SQL = f"""
WITH {CONFIG_CTE},
r AS (SELECT t.experiment_id, t.transcript_id, count(*) AS copies,
             first(CASE WHEN t.x_location IS NULL OR t.y_location IS NULL
                             OR (NOT isfinite(t.x_location) AND NOT isinf(t.x_location)) OR (NOT isfinite(t.y_location) AND NOT isinf(t.y_location)) THEN 1
                        WHEN t.qv IS NULL OR t.qv < 20 OR (NOT isfinite(t.qv) AND NOT isinf(t.qv)) THEN 2
                        WHEN len(list_filter(cfg.prefixes, lambda p: starts_with(t.feature_name, p))) > 0 THEN 3
                        ELSE 0 END) AS rule
      FROM transcripts t, cfg GROUP BY 1, 2)
SELECT experiment_id, sum(copies - 1)::BIGINT AS duplicate_rows,
       sum(CASE WHEN rule = 1 THEN 1 ELSE 0 END)::BIGINT AS missing_position,
       sum(CASE WHEN rule = 2 THEN 1 ELSE 0 END)::BIGINT AS low_quality,
       sum(CASE WHEN rule = 3 THEN 1 ELSE 0 END)::BIGINT AS control_probe,
       sum(CASE WHEN rule = 0 THEN 1 ELSE 0 END)::BIGINT AS kept
FROM r GROUP BY experiment_id
"""

_KEPT_TILES = f"""k AS (SELECT DISTINCT ON (t.experiment_id, t.transcript_id) t.experiment_id, t.transcript_id,
             floor(t.x_location::DOUBLE / 10)::BIGINT AS tile_x, floor(t.y_location::DOUBLE / 10)::BIGINT AS tile_y
      FROM transcripts t, cfg WHERE {KEPT})"""

SIGNAL_MASK_SQL = f"""
WITH {CONFIG_CTE}, {_KEPT_TILES}
SELECT experiment_id, tile_x, tile_y, count(*)::BIGINT AS n_transcripts FROM k GROUP BY ALL HAVING count(*) >= 2
"""

TRANSCRIPT_DENSITY_SQL = f"""
WITH {CONFIG_CTE}, {_KEPT_TILES},
tiles AS (SELECT experiment_id, tile_x, tile_y, count(*) AS n FROM k GROUP BY ALL),
per AS (SELECT experiment_id, sum(n) AS filtered, sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS on_tissue,
               sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS sig FROM tiles GROUP BY 1),
genes AS (SELECT t.experiment_id, count(DISTINCT t.feature_name) AS g FROM transcripts t, cfg WHERE {KEPT} GROUP BY 1),
e AS (SELECT DISTINCT experiment_id FROM transcripts)
SELECT e.experiment_id,
       coalesce(filtered, 0)::BIGINT AS filtered_transcript_count,
       coalesce(g, 0)::BIGINT AS n_genes,
       coalesce(on_tissue, 0)::BIGINT AS on_tissue_transcript_count,
       (coalesce(sig, 0) * 100)::DOUBLE AS transcripts_area,
       CASE WHEN coalesce(sig, 0) > 0 THEN on_tissue::DOUBLE / (sig * 100)::DOUBLE END AS transcript_density_um2,
       CASE WHEN coalesce(sig, 0) > 0 AND coalesce(g, 0) > 0
            THEN on_tissue::DOUBLE / (sig * 100)::DOUBLE / g::DOUBLE END AS transcript_density_um2_per_gene
FROM e LEFT JOIN per USING (experiment_id) LEFT JOIN genes USING (experiment_id)
"""

COUNT_ON_TISSUE_SQL = f"""
WITH {CONFIG_CTE}, {_KEPT_TILES},
tiles AS (SELECT experiment_id, tile_x, tile_y, count(*) AS n FROM k GROUP BY ALL)
SELECT e.experiment_id, coalesce(sum(t.n) FILTER (WHERE t.n >= 2), 0)::BIGINT AS on_tissue_transcript_count
FROM (SELECT DISTINCT experiment_id FROM transcripts) e LEFT JOIN tiles t USING (experiment_id)
GROUP BY e.experiment_id
"""


def fov_quality(transcripts: DataFrame, settings: Settings, accuracy: int = 10000) -> DataFrame:
    """Per experiment and field of view: molecules, the share each QC rule removes, median quality.

    A field of view is one camera tile of the instrument; a bad one (out of
    focus, a bubble) shows as a low kept share or low quality against the rest
    of its slide. Counts are over distinct molecules; the median is approximate
    (rank error at most n / ``accuracy``), so a huge field of view never holds
    all of its values in one task.
    """
    rule = (F.when(position_missing(), F.lit(1))
            .when(low_quality(settings), F.lit(2))
            .when(is_control(F.col("feature_name"), settings.control_prefixes), F.lit(3))
            .otherwise(F.lit(0)))
    unique = transcripts.select(*KEY, "fov_name", "qv", rule.alias("rule")).dropDuplicates(KEY)

    def count_rule(code: int) -> Column:
        return F.sum(F.when(F.col("rule") == code, F.lit(1)).otherwise(F.lit(0))).cast("long")

    valid_qv = F.col("qv").isNotNull() & ~F.isnan(F.col("qv"))
    per_fov = unique.groupBy("experiment_id", "fov_name").agg(
        F.count(F.lit(1)).alias("n_molecules"),
        count_rule(0).alias("kept"),
        count_rule(1).alias("missing_position"),
        count_rule(2).alias("low_quality"),
        count_rule(3).alias("control_probe"),
        F.percentile_approx(F.when(valid_qv, F.col("qv")), 0.5, accuracy).alias("median_qv"),
    )
    return per_fov.select(
        "experiment_id", "fov_name", "n_molecules", "kept", "missing_position", "low_quality", "control_probe",
        (F.col("kept") / F.col("n_molecules")).alias("kept_share"),
        F.col("median_qv").cast("float").alias("median_qv"))


def cell_assignment(transcripts: DataFrame, settings: Settings, unassigned: str = "UNASSIGNED") -> DataFrame:
    """Per experiment: kept molecules assigned to a cell and lying over a nucleus, with their shares.

    A low assigned share points at poor segmentation or a stain problem; it is
    computed over the kept, distinct molecules, so copies and rejected
    molecules do not dilute it.
    """
    kept = (transcripts.where(keep_condition(settings))
            .select(*KEY, "cell_id", "overlaps_nucleus").dropDuplicates(KEY))
    per_exp = kept.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.sum(F.when(F.col("cell_id") != F.lit(unassigned), F.lit(1)).otherwise(F.lit(0))).cast("long")
        .alias("assigned"),
        F.sum(F.when(F.col("overlaps_nucleus"), F.lit(1)).otherwise(F.lit(0))).cast("long").alias("over_nucleus"))
    counts = experiments(transcripts).join(per_exp, "experiment_id", "left").select(
        "experiment_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("kept", "assigned", "over_nucleus")])
    return counts.select(
        "experiment_id", "kept", "assigned", "over_nucleus",
        F.when(F.col("kept") > 0, F.col("assigned") / F.col("kept")).alias("assigned_share"),
        F.when(F.col("kept") > 0, F.col("over_nucleus") / F.col("kept")).alias("nucleus_share"))


FOV_QUALITY_COUNTS_SQL = f"""
WITH {CONFIG_CTE},
r AS (SELECT DISTINCT ON (t.experiment_id, t.transcript_id) t.experiment_id, t.fov_name,
             CASE WHEN t.x_location IS NULL OR t.y_location IS NULL
                       OR (NOT isfinite(t.x_location) AND NOT isinf(t.x_location))
                       OR (NOT isfinite(t.y_location) AND NOT isinf(t.y_location)) THEN 1
                  WHEN t.qv IS NULL OR t.qv < 20 OR (NOT isfinite(t.qv) AND NOT isinf(t.qv)) THEN 2
                  WHEN len(list_filter(cfg.prefixes, lambda p: starts_with(t.feature_name, p))) > 0 THEN 3
                  ELSE 0 END AS rule
      FROM transcripts t, cfg)
SELECT experiment_id, fov_name, count(*)::BIGINT AS n_molecules,
       count(*) FILTER (WHERE rule = 0)::BIGINT AS kept,
       count(*) FILTER (WHERE rule = 1)::BIGINT AS missing_position,
       count(*) FILTER (WHERE rule = 2)::BIGINT AS low_quality,
       count(*) FILTER (WHERE rule = 3)::BIGINT AS control_probe,
       (count(*) FILTER (WHERE rule = 0))::DOUBLE / count(*) AS kept_share
FROM r GROUP BY ALL
"""

CELL_ASSIGNMENT_SQL = f"""
WITH {CONFIG_CTE},
k AS (SELECT DISTINCT ON (t.experiment_id, t.transcript_id) t.experiment_id, t.cell_id, t.overlaps_nucleus
      FROM transcripts t, cfg WHERE {KEPT}),
c AS (SELECT experiment_id, count(*) AS kept, count(*) FILTER (WHERE cell_id <> 'UNASSIGNED') AS assigned,
             count(*) FILTER (WHERE overlaps_nucleus) AS over_nucleus FROM k GROUP BY 1)
SELECT e.experiment_id, coalesce(kept, 0)::BIGINT AS kept, coalesce(assigned, 0)::BIGINT AS assigned,
       coalesce(over_nucleus, 0)::BIGINT AS over_nucleus,
       CASE WHEN kept > 0 THEN assigned / kept END AS assigned_share,
       CASE WHEN kept > 0 THEN over_nucleus / kept END AS nucleus_share
FROM (SELECT DISTINCT experiment_id FROM transcripts) e LEFT JOIN c USING (experiment_id)
"""
