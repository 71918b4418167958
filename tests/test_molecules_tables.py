"""Jobs over the molecule table against plain-Python versions of their rules, over whole tables."""

import math
from collections import Counter, defaultdict
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tessera.operators import cells, gene_store
from tessera.operators import metrics as met
from tessera.operators import tile_model
from tessera.operators import tracker as trk
from tessera.plans import history, jobs
from tessera.plans.batch import QCRun
from tessera.session import new_output_dir
from tessera.sources.bucketed import open_inputs, store_molecules
from tessera.sources.settings import load_settings
from tessera.sources.tables import BatchInputs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return str(data_dir() / request.param)


@pytest.fixture(scope="module")
def molecules(spark, folder):
    """Distinct molecules of the folder, and its settings."""
    inputs = BatchInputs(spark, folder)
    return list({(r.experiment_id, r.transcript_id): r for r in inputs.transcripts.collect()}.values()), load_settings(inputs.settings_files)


def measured(r, settings):
    return all(v is not None and not math.isnan(v) for v in (r.qv, r.x_location, r.y_location)) and r.qv >= settings.params.min_quality


def kept(r, settings):
    return measured(r, settings) and not r.feature_name.startswith(tuple(settings.control_prefixes))


def test_scan_and_filter(spark, folder, molecules):
    rows, settings = molecules
    scanned = jobs.scan_transcripts(spark, folder)
    assert Counter(map(str, scanned.collect())) == Counter(str(tuple_of(r, scanned.columns)) for r in rows)
    passed = {(r.experiment_id, r.transcript_id): (r.tile_x, r.tile_y) for r in jobs.filter_transcripts(spark, folder).collect()}
    assert passed == {(r.experiment_id, r.transcript_id): (math.floor(r.x_location / 10), math.floor(r.y_location / 10))
                      for r in rows if kept(r, settings)}


def tuple_of(row, columns):
    return type(row)(**{c: row[c] for c in columns})


def test_approximate_counts_and_quantiles(spark, folder, molecules):
    rows, settings = molecules
    genes, quality = defaultdict(set), defaultdict(list)
    for r in rows:
        genes[r.experiment_id].update([r.feature_name] if kept(r, settings) else [])
        quality[r.experiment_id] += [r.qv] if r.qv is not None and not math.isnan(r.qv) else []
    for r in jobs.approx_gene_counts(spark, folder).collect():
        exact = len(genes.pop(r.experiment_id))
        assert abs(r.n_genes_approx - exact) <= 0.05 * exact
    assert not genes
    for r in jobs.approx_quality_quantiles(spark, folder).collect():
        values = sorted(quality.pop(r.experiment_id))
        assert r.n == len(values)
        for share, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)) if values else ():
            below, upto = sum(v < q for v in values), sum(v <= q for v in values)
            assert q in values and below <= (share + 0.01) * r.n + 1 and upto >= (share - 0.01) * r.n - 1
    assert not quality


def test_cells_and_background(spark, folder, molecules):
    rows, settings = molecules
    controls = {r.feature_name for r in rows if r.feature_name.startswith(tuple(settings.control_prefixes))}
    counts, in_cell = defaultdict(Counter), defaultdict(list)
    for r in rows:
        if measured(r, settings):
            counts[r.experiment_id][r.feature_name] += 1
        if kept(r, settings) and r.cell_id != "UNASSIGNED":
            in_cell[r.experiment_id, r.cell_id].append(r)
    expected = {}
    for e, of in counts.items():
        noise = [of[c] for c in controls]
        limit = mean(noise) + 3 * stdev(noise) if len(noise) > 1 else -1
        expected |= {(e, g): (n, pytest.approx(limit)) for g, n in of.items() if g not in controls and n <= limit}
    assert {(r.experiment_id, r.feature_name): (r.transcript_count, r.noise_limit) for r in jobs.background_genes(spark, folder).collect()} == expected

    got = {(r.experiment_id, r.cell_id): r for r in jobs.publish_cell_table(spark, folder).collect()}
    assert got.keys() == in_cell.keys()
    for key, of in in_cell.items():
        genes = sorted(Counter(r.feature_name for r in of).items())
        assert (got[key].n_transcripts, got[key].genes, got[key].counts) == (len(of), [g for g, _ in genes], [n for _, n in genes])
        assert got[key].x_um == pytest.approx(mean(r.x_location for r in of))


def test_published_cells_replace_their_experiment_alone(spark, odd_tables):
    inputs = BatchInputs(spark, odd_tables)
    table, root = cells.cell_table(inputs.transcripts, load_settings(inputs.settings_files)), new_output_dir(spark, "cells")
    before = {(r.experiment_id, r.cell_id): r for r in cells.publish_cells(table.repartition(4), root).collect()}
    # Tasks that share an experiment don't each add a file to its folder.
    files = spark.read.parquet(root).select("experiment", F.input_file_name()).distinct()
    assert files.count() == len({e for e, _ in before})
    one = min(e for e, _ in before)
    changed = table.where(F.col("experiment_id") == one).withColumn("x_um", F.lit(-1.0))
    after = {(r.experiment_id, r.cell_id): r for r in cells.publish_cells(changed, root).collect()}
    assert before.keys() == after.keys() and {k[0] for k in after if after[k] != before[k]} == {one}


def test_bucketed_molecules_are_not_shuffled(spark, odd_tables):
    inputs = BatchInputs(spark, odd_tables)
    settings = load_settings(inputs.settings_files)
    store_molecules(inputs.transcripts, "molecules_in_buckets", 8)
    stored = open_inputs(spark, odd_tables, "molecules_in_buckets")
    tiles = met.kept_tiles(stored.transcripts, settings)
    plan = tiles._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    # Only counted tiles move.
    assert exchanges and all("tile_x" in line for line in exchanges)
    assert Counter(tiles.collect()) == Counter(met.kept_tiles(inputs.transcripts, settings).collect())


def test_gene_counts_grow_with_each_delivery(spark, odd_tables):
    inputs = BatchInputs(spark, odd_tables)
    settings, store = load_settings(inputs.settings_files), new_output_dir(spark, "genes")
    part = F.pmod(F.xxhash64("transcript_id"), F.lit(3))
    for i in (0, 1, 2, 1):
        gene_store.add_molecules(inputs.transcripts.where(part == i), settings, store, f"delivery-{i}")
    got = gene_store.stored_gene_counts(spark, store)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, met.count_genes(inputs.transcripts, settings).collect()))


def test_learned_regions(spark, small_tables):
    labels = {(r.experiment_id, r.tile_x, r.tile_y): r.label for r in jobs.tile_label_consensus(spark, small_tables).collect()}
    tiles = {(r.experiment_id, r.tile_x, r.tile_y): r for r in jobs.tile_region_model(spark, small_tables).collect()}
    known = [tiles[k].region == label for k, label in labels.items() if k in tiles]
    assert sum(known) >= 0.85 * len(known) > 0 and all(0 <= r.confidence <= 1 for r in tiles.values())
    for r in tile_model.model_region_areas(spark.createDataFrame(list(tiles.values())), 100.0).collect():
        of = Counter(t.region for k, t in tiles.items() if k[0] == r.experiment_id)
        assert (r.transcripts_area, r.damage_area) == (100.0 * of["tissue"], 100.0 * of["damage"])
    areas = jobs.region_areas_from_model(spark, small_tables).collect()
    assert all(r.total_area == r.transcripts_area + r.detachment_area + r.ventricle_area + r.damage_area for r in areas)


def test_changed_bundles_renew_their_lines(spark, odd_tables):
    run, written = QCRun.open(spark, odd_tables), new_output_dir(spark, "tracker")
    got = {r.experiment_id: r for r in history.changed_bundles(run, written, new_output_dir(spark, "masks")).collect()}
    assert got.keys() == {r.experiment_id for r in run.requests.collect()}
    metrics = {r.experiment_id: r for r in jobs.transcript_density(spark, odd_tables).collect()}
    percents = {r.experiment_id: r for r in jobs.region_percents(spark, odd_tables).collect()}
    before = {r.line_no: r for r in run.tracker().collect()}
    after = {r.position: r for r in spark.read.parquet(written).collect()}
    assert before.keys() == after.keys()
    for e, r in got.items():
        lines = [n for n in before if before[n].experiment_id == e]
        if r.status == "recomputed":
            assert r.changed_at > r.last_qc_at and r.tracker_lines == len(lines)
            assert r.transcript_density_um2_per_gene == metrics[e].transcript_density_um2_per_gene
            assert r.damage_percent == percents[e].damage_percent
            assert all(after[n].filtered_transcript_count == r.filtered_transcript_count for n in lines)
        else:
            assert (r.status == "no_molecules") == (e not in metrics) and r.tracker_lines == 0
            assert all([after[n][c] for c in trk.TRACKER_COLUMNS] == [before[n][c] for c in trk.TRACKER_COLUMNS] for n in lines)
