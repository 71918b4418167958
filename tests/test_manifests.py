"""Manifests read back equal what was written, and a later batch replaces only its own folders."""

import json
import tempfile

from pyspark.sql import functions as F

from tessera.operators import catalog as cat
from tessera.plans import jobs
from tessera.plans.batch import manifests_write, read_manifests
from tessera.sources.settings import load_settings
from tessera.sources.tables import BatchInputs


def test_manifests_round_trip(spark, small_tables):
    inputs = BatchInputs(spark, small_tables)
    settings = load_settings(inputs.settings_files)
    catalog = cat.build_catalog(inputs.requests, inputs.run_summaries, settings)
    root = tempfile.mkdtemp(prefix="manifests-") + "/out"
    written = {r.barcode: r for r in manifests_write(catalog, settings, root).collect()}
    back = {r.barcode: r for r in read_manifests(spark, root).collect()}
    assert back.keys() == written.keys()
    paths = {r.request_id: r.asDict() for r in jobs.resolve_paths(spark, small_tables).collect()}
    info = {r.request_id: r for r in catalog.collect()}
    last = {}
    for r in info.values():
        last[r.barcode] = max(last.get(r.barcode, r.request_id), r.request_id)
    assert set(last) == set(written)
    for barcode, row in back.items():
        rid = last[barcode]
        assert json.loads(row.paths_json) == paths[rid]
        doc = json.loads(row.info_json)
        c = info[rid]
        assert doc == {"experiment_id": c.experiment_id, "barcode": c.barcode, "species": c.species,
                       "gene_panel": c.gene_panel, "instrument": c.instrument,
                       "imaging_date": c.imaging_date.isoformat() if c.imaging_date else None}

    # A later batch with one changed request replaces that barcode's documents only.
    first = min(info)
    changed = catalog.where(F.col("request_id") == first).withColumn("species", F.lit("changed species"))
    kept = set(written) - {info[first].barcode}
    manifests_write(changed, settings, root)
    again = {r.barcode: r for r in read_manifests(spark, root).collect()}
    assert set(again) == set(written)
    assert json.loads(again[info[first].barcode].info_json)["species"] == "changed species"
    for barcode in kept:
        assert (again[barcode].paths_json, again[barcode].info_json) == \
            (back[barcode].paths_json, back[barcode].info_json)
