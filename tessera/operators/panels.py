"""Gene panels judged by the molecules: failed probes and wrongly recorded panels.

Both checks compare an experiment's gene shares (see ``gene_counts``) with those of
the other experiments of a panel. The others' mean is taken from the panel's totals
less the experiment's own part, so no experiment ever meets another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.settings import Settings

#: A gene is missing when it should have at least this many molecules and has under a tenth of them.
LEAST_EXPECTED = 10.0
MISSING_SHARE = 0.1
TOLERANCE = 1e-9


def gene_dropouts(counts: DataFrame, panels: DataFrame) -> DataFrame:
    """Genes nearly missing from an experiment though others with its panel detect them.

    ``counts`` is the result of ``gene_counts`` (read several times: store it before) and ``panels``
    that of ``detect_panel``. Experiments without a known panel, or alone with theirs, are not judged.
    """
    tagged = counts.join(panels.where(F.col("gene_panel").isNotNull()), "experiment_id")
    profile = tagged.groupBy("gene_panel", "feature_name").agg(
        F.sum("share").alias("shares"), F.count(F.lit(1)).alias("detected_in"))
    totals = tagged.groupBy("experiment_id", "gene_panel").agg(F.sum("transcript_count").alias("total"))
    sizes = totals.groupBy("gene_panel").agg((F.count(F.lit(1)) - 1).alias("n_peers"))
    own = counts.select("experiment_id", "feature_name", "transcript_count", "share")
    # One row per experiment and gene of its panel: as many as gene_counts has, but for the missing ones.
    judged = (totals.join(sizes.where("n_peers > 0"), "gene_panel").join(profile, "gene_panel")
              .where(F.col("total") * F.col("shares") >= (LEAST_EXPECTED - 1) * F.col("n_peers"))
              .join(own, ["experiment_id", "feature_name"], "left"))
    others = (F.col("shares") - F.coalesce("share", F.lit(0.0))) / F.col("n_peers")
    observed = F.coalesce("transcript_count", F.lit(0)).cast("long")
    seen_elsewhere = F.col("detected_in") > F.col("share").isNotNull().cast("long")
    return (judged.where(seen_elsewhere)
            .select("experiment_id", "feature_name", "gene_panel", "n_peers",
                    (F.col("total") * others).alias("expected"), observed.alias("observed"))
            .where((F.col("expected") >= LEAST_EXPECTED) & (F.col("observed") < MISSING_SHARE * F.col("expected"))))


def panel_fits(counts: DataFrame, panels: DataFrame, settings: Settings) -> DataFrame:
    """(experiment_id, fits): how well the molecules fit each known panel, by panel name.

    A fit is the cosine similarity of the experiment's gene shares and the summed shares of the other
    experiments with that panel. Panels that no other experiment has are left out.
    """
    names = F.array(*[F.lit(p) for p, _ in settings.panels]).cast("array<string>")
    detected = panels.select("experiment_id", F.col("gene_panel").alias("detected"))
    lengths = (counts.groupBy("experiment_id").agg(F.sum(F.col("share") * F.col("share")).alias("own_sq"))
               .join(detected, "experiment_id", "left"))
    profile = (counts.join(detected.where(F.array_contains(names, F.col("detected"))), "experiment_id")
               .groupBy(F.col("detected").alias("panel"), "feature_name").agg(F.sum("share").alias("shares")))
    panel_lengths = profile.groupBy("panel").agg(F.sum(F.col("shares") * F.col("shares")).alias("panel_sq"))
    sizes = lengths.groupBy(F.col("detected").alias("panel")).agg(F.count(F.lit(1)).alias("members"))
    # The settings name a handful of panels, so this is a small multiple of gene_counts.
    products = (counts.join(profile, "feature_name").groupBy("experiment_id", "panel")
                .agg(F.sum(F.col("share") * F.col("shares")).alias("product")))
    pairs = (lengths.withColumn("panel", F.explode(names)).join(sizes, "panel").join(panel_lengths, "panel")
             .join(products, ["experiment_id", "panel"], "left")
             .withColumn("product", F.coalesce("product", F.lit(0.0)))
             .withColumn("inside", F.col("detected").eqNullSafe(F.col("panel")))
             .where(F.col("members") > F.col("inside").cast("int")))
    # Without the experiment's own shares s, the panel's sum P becomes P - s.
    product = F.when(F.col("inside"), F.col("product") - F.col("own_sq")).otherwise(F.col("product"))
    squared = F.when(F.col("inside"), F.col("panel_sq") - 2 * F.col("product") + F.col("own_sq")).otherwise(
        F.col("panel_sq"))
    fit = F.greatest(product, F.lit(0.0)) / F.sqrt(squared * F.col("own_sq"))
    return pairs.groupBy("experiment_id").agg(F.collect_list(F.struct("panel", fit.alias("fit"))).alias("fits"))


def panel_check(catalog: DataFrame, counts: DataFrame, panels: DataFrame, settings: Settings) -> DataFrame:
    """Per request with molecules: the recorded panel's fit, the best-fitting panel and its species.

    Panels whose fits are equal within ``TOLERANCE`` are tied, and the first by name is taken.
    """
    fits = panel_fits(counts, panels, settings)
    best_fit = F.array_max(F.transform("fits", lambda f: f["fit"]))
    tied = F.filter("fits", lambda f: f["fit"] >= F.col("best_fit") - TOLERANCE)
    recorded = F.filter("fits", lambda f: f["panel"] == F.col("recorded_panel"))
    present = counts.select("experiment_id").distinct()
    return (catalog.select("request_id", "experiment_id", F.col("gene_panel").alias("recorded_panel"))
            .join(present, "experiment_id").join(fits, "experiment_id", "left")
            .withColumn("best_fit", best_fit)
            .withColumn("best_panel", F.array_min(F.transform(tied, lambda f: f["panel"])))
            .withColumn("recorded_fit", F.get(recorded, 0)["fit"])
            .select("request_id", "experiment_id", "recorded_panel", "recorded_fit", "best_panel",
                    F.try_element_at(settings.panel_species(), F.col("best_panel")).alias("best_species"), "best_fit",
                    F.coalesce(F.col("recorded_fit") < F.col("best_fit") - TOLERANCE, F.lit(False)).alias("mismatch")))
