"""Reports: the tables behind the QC figures and the printed summary line.

Curves are computed once per (metric, cohort) over the merged tracker and then
attached to each experiment with an equi-join on the cohorts it should see, so
the cost does not grow with the number of experiments times the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import barcode_from_id
from ..functions.text import fixed_2, general_3, thousands
from ..sources.settings import COHORTS
from .distributions import kde, metric_values

DENSITY = "transcript_density_um2_per_gene"
REGION_METRICS = ("detachment_percent", "damage_percent")


def density_report(merged_tracker: DataFrame, records: DataFrame, titles: dict[str, str]) -> DataFrame:
    """All cohorts' density-per-gene curves, plus one marker per fresh record drawn."""
    curves = kde(metric_values(merged_tracker, [DENSITY], COHORTS), titles).select(
        F.lit("curve").alias("kind"), F.lit(None).cast("long").alias("request_id"), "species", "grid_index",
        "x", "density", F.lit(None).cast("string").alias("label"))
    markers = records.where(F.col("make_figures") & F.col(DENSITY).isNotNull()).select(
        F.lit("marker").alias("kind"), "request_id", "species", F.lit(None).cast("int").alias("grid_index"),
        F.col(DENSITY).alias("x"), F.lit(None).cast("double").alias("density"),
        barcode_from_id(F.col("barcode")).alias("label"))
    return curves.unionByName(markers)


def region_report(merged_tracker: DataFrame, records: DataFrame, titles: dict[str, str]) -> DataFrame:
    """Detachment and damage curves of each experiment's own cohort, with its fresh values marked."""
    drawn = records.where(F.col("pixel_classification") & F.col("make_figures"))
    wanted = drawn.select(
        "request_id", "species",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in REGION_METRICS]))
        .alias("m"),
    ).select("request_id", "species", F.col("m.metric").alias("metric"), F.col("m.value").alias("value")).where(
        (F.col("metric") != "damage_percent") | F.col("value").isNotNull())
    cohorts = F.array(*[F.lit(c) for c in COHORTS])
    shown = F.when(F.col("species").isin(list(COHORTS)), F.array(F.col("species"))).otherwise(cohorts)
    selections = wanted.select("request_id", "metric", F.explode(shown).alias("curve_species"))
    curves = kde(metric_values(merged_tracker, list(REGION_METRICS), COHORTS), titles).select(
        "metric", F.col("species").alias("curve_species"), "grid_index", "x", "density")
    curve_rows = selections.join(curves, ["metric", "curve_species"]).select(
        "request_id", "metric", F.lit("curve").alias("kind"), "curve_species", "grid_index", "x", "density")
    marker_rows = wanted.select(
        "request_id", "metric", F.lit("marker").alias("kind"), F.col("species").alias("curve_species"),
        F.lit(None).cast("int").alias("grid_index"), F.col("value").alias("x"),
        F.lit(None).cast("double").alias("density"))
    return curve_rows.unionByName(marker_rows)


def qc_summary(records: DataFrame) -> DataFrame:
    """One formatted line per record: count, density, damage, detachment, tissue share."""
    na = F.lit("NA")
    return records.select(
        "request_id", "barcode",
        F.coalesce(thousands(F.col("filtered_transcript_count")), na).alias("filtered_count"),
        F.coalesce(general_3(F.col(DENSITY)), na).alias("density"),
        F.coalesce(fixed_2(F.col("damage_percent")), na).alias("damage"),
        F.coalesce(fixed_2(F.col("detachment_percent")), na).alias("detachment"),
        F.coalesce(fixed_2(F.col("transcripts_percent")), na).alias("tissue"),
    )
