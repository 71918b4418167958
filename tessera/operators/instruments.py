"""Instruments watched over time: runs whose density departs from the instrument's last year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import experiment_path
from ..sources.settings import COHORTS, Settings
from .catalog import instrument_for_path
from .tracker import first_lines

BASELINE_DAYS = 365
LEAST_BEFORE = 3
DENSITY = "transcript_density_um2_per_gene"


def instrument_alerts(tracker: DataFrame, settings: Settings) -> DataFrame:
    """Per barcode's first line: its density against the same instrument's year before.

    Densities are divided by their species' median, so that species compare. Lines without an
    instrument (recorded, or found in the experiment's path), a date, a cohort's species or a positive
    finite density are not used. ``alert`` is null with fewer than ``LEAST_BEFORE`` earlier lines.
    """
    path = experiment_path(F.col("experiment_id"), settings.input_root)
    density = F.col(DENSITY)
    used = (first_lines(tracker).withColumn("instrument", F.coalesce("instrument", instrument_for_path(path, settings)))
            .where(F.col("instrument").isNotNull() & F.col("imaging_date").isNotNull() & F.col("species").isin(*COHORTS)
                   & (density > 0) & ~F.isnan(density) & (density < float("inf"))))
    medians = used.groupBy("species").agg(F.median(density).alias("species_median"))
    lines = used.join(F.broadcast(medians), "species").select(
        "line_no", "barcode", "instrument", "imaging_date", (density / F.col("species_median")).alias("relative_density"))
    # Lines of one day share their baseline. Each line counts on the days of the year after it, so the
    # work grows with the lines, however many one instrument has.
    days = lines.select("instrument", "imaging_date").distinct()
    later = F.sequence(F.date_add("imaging_date", 1), F.date_add("imaging_date", BASELINE_DAYS))
    before = (lines.select("instrument", F.explode(later).alias("imaging_date"), "relative_density")
              .join(days, ["instrument", "imaging_date"], "left_semi")
              .groupBy("instrument", "imaging_date")
              .agg(F.count(F.lit(1)).alias("n_before"), F.median("relative_density").alias("median_before")))
    apart = ((F.col("relative_density") < F.col("median_before") / 2)
             | (F.col("relative_density") > 2 * F.col("median_before")))
    return (lines.join(before, ["instrument", "imaging_date"], "left")
            .withColumn("n_before", F.coalesce("n_before", F.lit(0)).cast("long"))
            .select("line_no", "barcode", "instrument", "imaging_date", "relative_density", "n_before", "median_before",
                    F.when(F.col("n_before") >= LEAST_BEFORE, apart).alias("alert")))
