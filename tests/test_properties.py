"""Properties over the batch tables: region laws, count bounds, partition independence, merge order."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics as met
from tessera.operators import tracker as trk
from tessera.plans import jobs
from tessera.plans.batch import RECORD_OUTPUT
from tessera.session import checkpointed
from tessera.sources.settings import load_settings
from tessera.sources.tables import TRACKER_COLUMNS, BatchInputs

FOLDERS = ["sf0.01", "odd"]


def folder_of(name):
    from conftest import data_dir

    return str(data_dir() / name)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_region_laws(spark, folder_name):
    folder = folder_of(folder_name)
    tiles = jobs.tile_classification(spark, folder)
    assert tiles.count() == tiles.select("experiment_id", "tile_x", "tile_y").distinct().count()
    for r in jobs.region_percents(spark, folder).collect():
        values = [r.transcripts_percent, r.detachment_percent, r.ventricle_percent, r.damage_percent]
        if values[0] is not None:
            assert all(0 <= v <= 100 for v in values)
            assert math.isclose(sum(values), 100.0, rel_tol=1e-9)
    for r in jobs.transcript_density(spark, folder).collect():
        assert 0 <= r.on_tissue_transcript_count <= r.filtered_transcript_count


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_results_do_not_depend_on_partitioning(spark, folder_name):
    folder = folder_of(folder_name)
    inputs = BatchInputs(spark, folder)
    settings = load_settings(inputs.settings_files)
    baseline = sorted(tuple(r) for r in met.transcript_density(inputs.transcripts, settings).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 13):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            shuffled = inputs.transcripts.repartition(partitions * 2 + 1)
            got = sorted(tuple(r) for r in met.transcript_density(shuffled, settings).collect())
            assert got == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_merge_equals_one_request_at_a_time(spark):
    folder = folder_of("odd")
    run = jobs.QCRun.open(spark, folder)
    records = run.records().select(*RECORD_OUTPUT)
    whole = [tuple(r)[1:] for r in trk.tracker_upsert(run.tracker(), records).orderBy("position").collect()]
    tracker = run.tracker()
    for (request_id,) in records.select("request_id").orderBy("request_id").collect():
        merged = trk.tracker_upsert(tracker, records.where(F.col("request_id") == request_id))
        # The merged tracker, numbered by position, is the next step's typed tracker.
        tracker = checkpointed(merged.withColumnRenamed("position", "line_no"))
    stepwise = [tuple(r)[1:] for r in tracker.select("line_no", *TRACKER_COLUMNS).orderBy("line_no").collect()]
    assert stepwise == whole
