"""Kernel density curves and cohort statistics on hand-computed values."""

import math
import random

import pytest

from tessera.operators import distributions as dist
from tessera.operators import tracker as trk
from tessera.sources.tables import TRACKER_COLUMNS
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPED = T.StructType([T.StructField("line_no", T.LongType())] + list(trk.TRACKER_SCHEMA.fields))
METRIC = "transcript_density_um2_per_gene"


def tracker(spark, pairs):
    rows = []
    for i, (species, value) in enumerate(pairs):
        cells = {c: None for c in TRACKER_COLUMNS}
        cells.update(barcode=f"b{i}", species=species, **{METRIC: value})
        rows.append((i + 1, *[cells[c] for c in TRACKER_COLUMNS]))
    return spark.createDataFrame(rows, TYPED)


def brute_force(values, i):
    n = len(values)
    mean = sum(values) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = sd * n ** (-0.2)
    lo, hi = min(values), max(values)
    x = lo + (hi - lo) * i / 199
    return x, sum(math.exp(-((x - v) / h) ** 2 / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))


def test_kde_values(spark):
    t = tracker(spark, [("mouse", 1.0), ("mouse", 2.0), ("mouse", 3.0), ("human", 5.0), ("macaque", 2.0),
                        ("macaque", 2.0), ("marmoset", None), ("rat", 1.0), ("Mouse", 9.0), (None, 4.0),
                        ("mouse", float("nan"))])
    curves = dist.species_kde(t, METRIC, {METRIC: "Density"}).collect()
    assert {r.species for r in curves} == {"mouse"}
    by_index = {r.grid_index: r for r in curves}
    assert len(by_index) == 200
    assert by_index[0].density == pytest.approx(0.24934251, abs=1e-8)
    assert by_index[199].density == pytest.approx(0.24934251, abs=1e-8)
    for i in (0, 57, 100, 199):
        x, f = brute_force([1.0, 2.0, 3.0], i)
        assert by_index[i].x == pytest.approx(x, rel=1e-12)
        assert by_index[i].density == pytest.approx(f, rel=1e-12)
    assert curves[0].title == "Density"


def test_kde_equals_the_direct_sum_in_tails_and_gaps(spark):
    pick = random.Random(3)
    values = [pick.gauss(50, 4) for _ in range(1500)] + [50.0] * 300 + [pick.gauss(400, 1) for _ in range(20)] + [-900.0]
    curve = dist.species_kde(tracker(spark, [("mouse", v) for v in values]), METRIC, {}).collect()
    assert len(curve) == 200
    for r in curve:
        x, f = brute_force(values, r.grid_index)
        assert r.x == pytest.approx(x, rel=1e-12, abs=1e-9)
        # Relative even where the curve is nearly zero.
        assert r.density == pytest.approx(f, rel=1e-9, abs=1e-300)


def test_kde_shuffles_cells_and_not_values(spark):
    values = spark.range(200_000).selectExpr("'m' AS metric", "'mouse' AS species", "id % 997 / 7D AS value")
    bands = values.groupBy("metric", "species").agg(
        F.count("*").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"), F.lit(4.0).alias("h"))
    cells = dist.cell_sums(values, bands)
    assert cells.count() <= 997 / 7 / (4 * dist.CELL) + 1


def test_kde_selection_and_errors(spark):
    t = tracker(spark, [("mouse", 1.0), ("mouse", 2.0), ("human", 1.0), ("human", 4.0)])
    assert {r.species for r in dist.species_kde(t, METRIC, {}, species="human").collect()} == {"human"}
    assert {r.species for r in dist.species_kde(t, METRIC, {}, species="Mouse").collect()} == {"mouse", "human"}
    with pytest.raises(ValueError):
        dist.species_kde(t, "no_such_metric", {})


def test_standing_matches_brute_force(spark):
    history = [("mouse", v) for v in [1.0, 2.0, 2.0, 3.0, 5.0]] + [("human", 1.0)]
    t = tracker(spark, history)
    records = spark.createDataFrame(
        [(1, "mouse", 2.0), (2, "mouse", 4.0), (3, "human", 0.5), (4, "rat", 1.0), (5, "mouse", None)],
        f"request_id long, species string, {METRIC} double")
    got = {r.request_id: (r.cohort_n, r.below, r.equal, r.percentile)
           for r in dist.experiment_standing(t, records).collect()}
    assert got == {1: (5, 1, 2, 40.0), 2: (5, 4, 0, 80.0), 3: (1, 0, 0, 0.0)}
