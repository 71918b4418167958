"""Region rules on a hand-drawn tile map (tile_y = 0 at the top).

    T T T T M
    T . T . M
    T T T T T
    T T T s s

T: two kept molecules (genes GA, GB). M: two kept molecules of marker GM.
s: bright stain; the left s also holds one GA. '.': empty.
"""

import pytest
from pyspark.sql import functions as F

from helpers import settings
from tessera.operators import metrics as met
from tessera.operators import regions as reg
from tessera.sources.tables import STAIN_ROWS, TRANSCRIPTS

MAP = ["TTTTM", "T.T.M", "TTTTT", "TTTss"]


def molecules():
    rows, tid = [], 0
    for ty, line in enumerate(MAP):
        for tx, cell in enumerate(line):
            genes = {"T": ["GA", "GB"], "M": ["GM", "GM"]}.get(cell, [])
            if (tx, ty) == (3, 3):
                genes = ["GA"]
            for g in genes:
                tid += 1
                rows.append((tid, "E", g, tx * 10 + 5.0, ty * 10 + 5.0, 0.0, 30.0, "c", False, 0.0, "f"))
    # Made-up noise for the test: a copy, a control probe, a low-quality and a NaN-position molecule.
    rows.append(rows[0])
    rows.append((900, "E", "CTRL_1", 5.0, 5.0, 0.0, 30.0, "c", False, 0.0, "f"))
    rows.append((901, "E", "GA", 15.0, 15.0, 0.0, 5.0, "c", False, 0.0, "f"))
    rows.append((902, "E", "GA", float("nan"), 15.0, 0.0, 30.0, "c", False, 0.0, "f"))
    return rows


def stain():
    # 5 um pixels: the stained tiles (3,3) and (4,3) cover pixel rows 6-7 and columns 6-9.
    return [("E", r, 5.0, [None] * 6 + [500] * 4) for r in (6, 7)]


@pytest.fixture()
def plan(spark):
    s = settings()
    transcripts = spark.createDataFrame(molecules(), TRANSCRIPTS)
    stain_rows = spark.createDataFrame(stain(), STAIN_ROWS)
    return transcripts, stain_rows, s, reg.RegionPlan.from_inputs(transcripts, stain_rows, s)


def test_tile_map_regions(plan):
    transcripts, stain_rows, s, p = plan
    regions = {(r.tile_x, r.tile_y): r.region for r in p.classification().collect()}
    assert regions[(1, 1)] == "damage" and regions[(3, 1)] == "ventricle"
    assert regions[(3, 3)] == "detachment" and regions[(4, 3)] == "detachment"
    assert sum(1 for v in regions.values() if v == "transcripts") == 16
    area = p.areas(met.experiments(transcripts)).first()
    assert (area.transcripts_area, area.detachment_area, area.damage_area, area.ventricle_area,
            area.total_area) == (1600.0, 200.0, 100.0, 100.0, 2000.0)
    pct = reg.percents(p.areas(met.experiments(transcripts))).first()
    assert (pct.transcripts_percent, pct.detachment_percent, pct.damage_percent,
            pct.ventricle_percent) == (80.0, 10.0, 5.0, 5.0)


def test_tile_map_metrics(plan):
    transcripts, stain_rows, s, _ = plan
    row = met.transcript_density(transcripts, s).first()
    assert (row.filtered_transcript_count, row.on_tissue_transcript_count, row.n_genes) == (33, 32, 3)
    assert row.transcript_density_um2 == pytest.approx(0.02)
    assert row.transcript_density_um2_per_gene == pytest.approx(0.02 / 3)
    breakdown = met.filter_breakdown(transcripts, s).first()
    assert (breakdown.duplicate_rows, breakdown.missing_position, breakdown.low_quality,
            breakdown.control_probe, breakdown.kept) == (1, 1, 1, 1, 33)
    assert met.count_on_tissue(transcripts, s).first().on_tissue_transcript_count <= 33


def test_without_stain_only_signal_area(spark, plan):
    transcripts, _, s, _ = plan
    empty = spark.createDataFrame([], STAIN_ROWS)
    area = reg.region_areas(transcripts, empty, s).first()
    assert area.transcripts_area == 1600.0
    assert area.detachment_area is None and area.total_area is None
    assert reg.region_percents(transcripts, empty, s).where(F.col("transcripts_percent").isNotNull()).count() == 0


def test_no_task_sums_the_tiles_of_all_images(spark, monkeypatch):
    monkeypatch.setattr(reg, "PIXELS_PER_TASK", 1_000, raising=False)
    # Invented images: 4 experiments of 100 x 50 pixels of 5 um, so 1,250 tiles each.
    rows = spark.range(400).select(
        F.concat(F.lit("e"), (F.col("id") % 4).cast("string")).alias("experiment_id"),
        F.floor(F.col("id") / 4).cast("int").alias("row_index"), F.lit(5.0).alias("pixel_um"),
        F.array_repeat((F.col("id") % 4).cast("int"), 50).alias("intensities")).coalesce(1)
    sums = reg.stain_tiles(rows, settings())
    spread = sums.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in spread) == 5_000
    assert len(spread) > 10 and max(r["count"] for r in spread) < 1_000
    assert sums.where("n_pixels <> 4 or concat('e', int(mean_intensity)) <> experiment_id").isEmpty()
