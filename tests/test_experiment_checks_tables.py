"""Panel, field and instrument checks against plain-Python versions of their rules, over whole tables."""

import datetime as dt
import math
from collections import defaultdict
from statistics import mean, median, stdev

import pytest

from conftest import data_dir
from tessera.operators import panels
from tessera.plans import jobs
from tessera.sources.settings import COHORTS, load_settings
from tessera.sources.tables import BatchInputs

FOLDERS = ["odd", "sf0.1"]


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def shares_and_panels(spark, folder):
    shares, counts = defaultdict(dict), defaultdict(dict)
    for r in jobs.gene_counts(spark, folder).collect():
        shares[r.experiment_id][r.feature_name] = r.share
        counts[r.experiment_id][r.feature_name] = r.transcript_count
    return shares, counts, {r.experiment_id: r.gene_panel for r in jobs.detect_panel(spark, folder).collect()}


@pytest.mark.parametrize("name", FOLDERS)
def test_gene_dropouts(spark, name):
    folder = str(data_dir() / name)
    shares, counts, panel = shares_and_panels(spark, folder)
    expected = {}
    for e in shares:
        peers = [p for p in shares if p != e and panel.get(e) is not None and panel.get(p) == panel[e]]
        for gene in {g for p in peers for g in shares[p]}:
            should = sum(counts[e].values()) * mean(shares[p].get(gene, 0.0) for p in peers)
            if should >= 10 and counts[e].get(gene, 0) < should / 10:
                expected[e, gene] = (panel[e], len(peers), should, counts[e].get(gene, 0))
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.gene_dropouts(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(close(a, b) if isinstance(a, float) else a == b for k in found for a, b in zip(found[k], expected[k]))


def test_gene_dropouts_ignore_genes_without_peers(spark):
    counts = spark.createDataFrame(
        [("a", "G1", 100, 1.0), ("b", "G1", 50, 0.5), ("b", "G2", 50, 0.5), ("c", "G3", 100, 1.0), ("d", "G4", 100, 1.0)],
        "experiment_id string, feature_name string, transcript_count long, share double")
    detected = spark.createDataFrame([("a", "P"), ("b", "P"), ("c", "Q"), ("d", None)],
                                     "experiment_id string, gene_panel string")
    assert [tuple(r) for r in panels.gene_dropouts(counts, detected).collect()] == [("a", "G2", "P", 1, 50.0, 0)]


@pytest.mark.parametrize("name", FOLDERS)
def test_panel_check(spark, name):
    folder = str(data_dir() / name)
    shares, _, panel = shares_and_panels(spark, folder)
    species = dict(load_settings(BatchInputs(spark, folder).settings_files).panels)

    def fit(e, peers):
        profile = defaultdict(float)
        for p in peers:
            for gene, share in shares[p].items():
                profile[gene] += share
        norm = math.sqrt(sum(v * v for v in profile.values()) * sum(v * v for v in shares[e].values()))
        return sum(profile[g] * v for g, v in shares[e].items() if g in profile) / norm

    found = {r.request_id: r for r in jobs.panel_check(spark, folder).collect()}
    catalog = [r for r in jobs.build_catalog(spark, folder).collect() if r.experiment_id in shares]
    assert len(found) == len(catalog)
    for request in catalog:
        e, row = request.experiment_id, found[request.request_id]
        peers = {k: [p for p in shares if p != e and panel.get(p) == k] for k in species}
        fits = {k: fit(e, p) for k, p in peers.items() if p}
        best = max(fits.values(), default=None)
        name_ = min((k for k, v in fits.items() if v >= best - 1e-9), default=None)
        recorded = fits.get(request.gene_panel)
        assert (row.recorded_panel, row.best_panel, row.best_species) == (request.gene_panel, name_, species.get(name_))
        assert close(row.best_fit, best) and close(row.recorded_fit, recorded)
        assert row.mismatch == (recorded is not None and recorded < best - 1e-9)


@pytest.mark.parametrize("name", FOLDERS)
def test_fov_stain_focus(spark, name):
    folder = str(data_dir() / name)
    tiles, region = defaultdict(list), {tuple(r)[:3]: r.region for r in jobs.tile_classification(spark, folder).collect()}
    for r in jobs.stain_tiles(spark, folder).collect():
        tiles[r.experiment_id].append((r, region.get((r.experiment_id, r.tile_x, r.tile_y))))
    expected = {}
    for f in BatchInputs(spark, folder).fov_locations.collect():
        if f.experiment_id not in tiles:
            continue
        inside = [(r.mean_intensity, kind) for r, kind in tiles[f.experiment_id]
                  if f.x_um <= 10 * r.tile_x + 5 < f.x_um + f.width_um and f.y_um <= 10 * r.tile_y + 5 < f.y_um + f.height_um]
        tissue, back = [[v for v, kind in inside if kind == k] for k in ("transcripts", None)]
        t, b = mean(tissue) if tissue else None, mean(back) if back else None
        expected[f.fov_id] = (len(tissue), len(back), t, b, stdev(tissue) / t if len(tissue) > 1 and t else None,
                              (t - b) / (t + b) if tissue and back and t + b else None)
    middle = median(v[-1] for v in expected.values() if v[-1] is not None)
    found = {r.fov_id: tuple(r)[3:] for r in jobs.fov_stain_focus(spark, folder).collect()}
    assert found.keys() == expected.keys() and found
    for key, row in found.items():
        assert all(close(a, b) for a, b in zip(row, expected[key]))
        contrast = expected[key][-1]
        assert row[-1] == (None if contrast is None else contrast < middle / 2)


@pytest.mark.parametrize("name", FOLDERS)
def test_instrument_alerts(spark, name):
    folder = str(data_dir() / name)
    settings = load_settings(BatchInputs(spark, folder).settings_files)
    first = {}
    for r in sorted(jobs.tracker_read(spark, folder).collect(), key=lambda r: r.line_no):
        first.setdefault(r.barcode, r)
    used = []
    for r in first.values():
        path = r.experiment_id if (r.experiment_id or "").startswith("/") else f"{settings.input_root}/{r.experiment_id}"
        instrument = r.instrument or next((n for s, n in settings.instruments if s in path), None)
        density = r.transcript_density_um2_per_gene
        if instrument and r.imaging_date and r.species in COHORTS and density and 0 < density < math.inf:
            used.append((r, instrument, density))
    medians = {s: median(d for r, _, d in used if r.species == s) for s in {r.species for r, *_ in used}}
    found = {r.line_no: r for r in jobs.instrument_alerts(spark, folder).collect()}
    assert found.keys() == {r.line_no for r, *_ in used} and found
    for r, instrument, density in used:
        before = [d / medians[o.species] for o, i, d in used if i == instrument
                  and dt.timedelta(1) <= r.imaging_date - o.imaging_date <= dt.timedelta(365)]
        row, relative, base = found[r.line_no], density / medians[r.species], median(before) if before else None
        assert row.instrument == instrument and row.n_before == len(before)
        assert close(row.relative_density, relative) and close(row.median_before, base)
        assert row.alert == (None if len(before) < 3 else relative < base / 2 or relative > 2 * base)
