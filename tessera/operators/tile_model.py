"""Learned tile classification from hand-annotated tiles.

Annotators label 10 um tiles as background, tissue, detachment, ventricle or
damage. Repeated labels of one tile are resolved by majority; the agreed labels
train a random forest (Spark ML) on what each tile's molecules and stain show,
including the rule-based region of the tile and of its surroundings. The model
then labels every tile of every imaged experiment. Training and prediction
are distributed Spark ML stages; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.settings import Settings
from .metrics import kept_tiles
from .regions import TILE, RegionPlan, marker_neighbourhood, stain_tiles, stained_experiments

MODEL_VERSION = "tile-forest-1"
LABELS = ("background", "tissue", "detachment", "ventricle", "damage")
RULE_CODES = {"transcripts": 1.0, "detachment": 2.0, "ventricle": 3.0, "damage": 4.0}
FEATURES = ["n_transcripts", "n_markers", "marker_count", "mean_intensity", "n_pixels", "has_stain",
            "rule_region", "signal_neighbours", "log_transcripts"]


def tile_label_consensus(labels: DataFrame) -> DataFrame:
    """One label per annotated tile: the most frequent, ties to the latest entry."""
    per_label = labels.groupBy(*TILE, "label").agg(
        F.count(F.lit(1)).alias("votes"), F.max(F.struct("labelled_at", "label_id")).alias("latest"))
    return per_label.groupBy(*TILE).agg(
        F.max_by(F.col("label"), F.struct("votes", "latest")).alias("label"),
        F.sum("votes").alias("n_labels"),
        F.max_by(F.col("votes"), F.struct("votes", "latest")).alias("agreeing"),
    )


def tile_features(transcripts: DataFrame, stain_rows: DataFrame, settings: Settings) -> DataFrame:
    """Feature row of every tile with stain or a kept molecule, in experiments with stain rows."""
    imaged = stained_experiments(stain_rows)
    # Experiments are picked after copies are removed, so a large one stays spread over all partitions.
    tiles = checkpointed(kept_tiles(transcripts, settings).join(imaged, "experiment_id", "left_semi"))
    stain = stain_tiles(stain_rows, settings)
    plan = RegionPlan(tiles, stain, imaged, settings)
    rule = plan.classification().select(*TILE, "region")
    codes = F.create_map(*[F.lit(x) for kv in RULE_CODES.items() for x in kv])
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    neighbours = (plan.signal.select("experiment_id", "tile_x", "tile_y", F.explode(offsets).alias("o"))
                  .select("experiment_id", (F.col("tile_x") + F.col("o.dx")).alias("tile_x"),
                          (F.col("tile_y") + F.col("o.dy")).alias("tile_y"))
                  .groupBy(*TILE).agg(F.count(F.lit(1)).alias("signal_neighbours")))
    base = (tiles.select(*TILE, "n_transcripts", "n_markers")
            .join(stain.select(*TILE, "mean_intensity", "n_pixels"), TILE, "full"))
    feats = (base.join(rule, TILE, "left").join(marker_neighbourhood(tiles), TILE, "left")
             .join(neighbours, TILE, "left"))
    zero = F.lit(0.0)
    return feats.select(
        *TILE,
        F.coalesce(F.col("n_transcripts").cast("double"), zero).alias("n_transcripts"),
        F.coalesce(F.col("n_markers").cast("double"), zero).alias("n_markers"),
        F.coalesce(F.col("marker_count").cast("double"), zero).alias("marker_count"),
        F.coalesce(F.col("mean_intensity"), zero).alias("mean_intensity"),
        F.coalesce(F.col("n_pixels").cast("double"), zero).alias("n_pixels"),
        F.col("mean_intensity").isNotNull().cast("double").alias("has_stain"),
        F.coalesce(F.try_element_at(codes, F.col("region")), zero).alias("rule_region"),
        F.coalesce(F.col("signal_neighbours").cast("double"), zero).alias("signal_neighbours"),
        F.log1p(F.coalesce(F.col("n_transcripts").cast("double"), zero)).alias("log_transcripts"),
    )


def training_set(features: DataFrame, consensus: DataFrame) -> DataFrame:
    """Agreed labels with their tile features; labelled tiles without molecules or stain are empty tiles."""
    zero = {c: 0.0 for c in FEATURES}
    return consensus.select(*TILE, "label").join(features, TILE, "left").fillna(zero)


def fit_tile_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_index", numTrees=40,
                                    maxDepth=8, seed=seed)
    indexer_model = indexer.fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer_model.labels)
    return Pipeline(stages=[indexer_model, assembler, forest, back]).fit(train)


def predict_tiles(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features.withColumn("label", F.lit(None).cast("string")))
    return scored.select(*TILE, F.col("predicted_label").alias("region"),
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def accuracy(model: PipelineModel, train: DataFrame) -> DataFrame:
    """Share of labelled tiles whose prediction equals the agreed label."""
    scored = model.transform(train)
    return scored.agg(F.count(F.lit(1)).alias("n_tiles"),
                      F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"))


def model_region_areas(predictions: DataFrame, tile_area: float, imaged: DataFrame | None = None) -> DataFrame:
    """Areas and percentages per experiment from predicted tiles; 'tissue' counts as transcripts.

    With ``imaged`` (the experiments that have a stain image), every one of them
    gets a row, with zero areas when no tile of it was predicted.
    """
    area = F.lit(tile_area)

    def count_of(label: str):
        return (F.sum(F.when(F.col("region") == label, F.lit(1)).otherwise(F.lit(0))) * area).cast("double")

    areas = predictions.groupBy("experiment_id").agg(
        count_of("tissue").alias("transcripts_area"), count_of("detachment").alias("detachment_area"),
        count_of("ventricle").alias("ventricle_area"), count_of("damage").alias("damage_area"))
    if imaged is not None:
        names = ["transcripts_area", "detachment_area", "ventricle_area", "damage_area"]
        areas = imaged.join(areas, "experiment_id", "left").select(
            "experiment_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in names])
    total = F.col("transcripts_area") + F.col("detachment_area") + F.col("ventricle_area") + F.col("damage_area")
    areas = areas.withColumn("total_area", total)
    return areas.select(
        "experiment_id", "transcripts_area", "detachment_area", "ventricle_area", "damage_area", "total_area",
        F.when(F.col("total_area") > 0, 100.0 * F.col("damage_area") / F.col("total_area")).alias("damage_percent"),
        F.when(F.col("total_area") > 0, 100.0 * F.col("detachment_area") / F.col("total_area"))
        .alias("detachment_percent"))


TILE_LABEL_CONSENSUS_SQL = """
WITH v AS (SELECT experiment_id, tile_x, tile_y, label, count(*) AS votes,
                  max(struct_pack(t := labelled_at, i := label_id)) AS latest
           FROM tile_labels GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, tile_x, tile_y
                                   ORDER BY votes DESC, latest.t DESC, latest.i DESC) AS rn,
             sum(votes) OVER (PARTITION BY experiment_id, tile_x, tile_y) AS n_labels
      FROM v)
SELECT experiment_id, tile_x, tile_y, label, n_labels::BIGINT AS n_labels, votes::BIGINT AS agreeing
FROM r WHERE rn = 1
"""
