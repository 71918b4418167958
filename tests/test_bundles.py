"""Bundle folders written from the batch tables read back as the same tables."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import normalized
from tessera.sources.bundles import read_bundle_summaries, read_bundle_transcripts, read_listing
from pyspark.sql import types as T

from tessera.sources.tables import TRANSCRIPTS, BatchInputs


def test_bundles_round_trip(spark, odd_tables):
    root = tempfile.mkdtemp(prefix="bundles-") + "/raw ü"
    molecules = pq.read_table(f"{odd_tables}/transcripts.parquet")
    ids = sorted(i for i in set(molecules.column("experiment_id").to_pylist()) if not i.startswith("/"))
    # Folder names made up for the test: spaces, '+', '%' and non-ASCII must survive the round trip.
    ids.append("odd+name %41 é")
    spark_written = ids[0]
    for eid in ids:
        os.makedirs(f"{root}/{eid}", exist_ok=True)
        source = ids[1] if eid == "odd+name %41 é" else eid
        part = molecules.filter(pc.equal(molecules.column("experiment_id"), source))
        if eid == spark_written:
            # A bundle written by Spark holds a folder of part files named transcripts.parquet.
            schema = T.StructType([f for f in TRANSCRIPTS.fields if f.name != "experiment_id"])
            spark.createDataFrame(part.drop(["experiment_id"]).select(schema.names).to_pylist(), schema) \
                .repartition(3) \
                .write.parquet(f"{root}/{eid}/transcripts.parquet")
        else:
            pq.write_table(part.drop(["experiment_id"]), f"{root}/{eid}/transcripts.parquet")
        with open(f"{root}/{eid}/metrics_summary.csv", "w", newline="") as f:
            f.write(f"run,panel_design\r\nr-{len(eid)},P{len(eid)}\r\n")

    paths = [f"{root}/{eid}" for eid in ids]
    got = read_bundle_transcripts(spark, paths, root)
    table = BatchInputs(spark, odd_tables).transcripts
    expected = table.where(F.col("experiment_id").isin(ids)).unionByName(
        table.where(F.col("experiment_id") == ids[1]).withColumn("experiment_id", F.lit("odd+name %41 é")))
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, expected.select(*got.columns).collect()))

    summaries = {r.experiment_id: r for r in read_bundle_summaries(spark, paths, root).collect()}
    assert set(summaries) == set(ids)
    for eid in ids:
        assert summaries[eid].content == f"run,panel_design\r\nr-{len(eid)},P{len(eid)}\r\n"
        assert summaries[eid].path == f"{root}/{eid}/metrics_summary.csv"

    listed = {r.path: r.size_bytes for r in read_listing(spark, [root]).collect()}
    for eid in ids:
        summary = f"{root}/{eid}/metrics_summary.csv"
        assert listed[summary] == os.path.getsize(summary)


def test_corrupt_bundle_is_skipped(spark, odd_tables):
    root = tempfile.mkdtemp(prefix="bundles-") + "/raw"
    molecules = pq.read_table(f"{odd_tables}/transcripts.parquet")
    good = sorted(i for i in set(molecules.column("experiment_id").to_pylist()) if not i.startswith("/"))[:2]
    for eid in good:
        os.makedirs(f"{root}/{eid}", exist_ok=True)
        part = molecules.filter(pc.equal(molecules.column("experiment_id"), eid))
        pq.write_table(part.drop(["experiment_id"]), f"{root}/{eid}/transcripts.parquet")
    os.makedirs(f"{root}/broken", exist_ok=True)
    # A made-up damaged file: bytes that are not Parquet.
    with open(f"{root}/broken/transcripts.parquet", "wb") as f:
        f.write(b"not a parquet file" * 10)
    paths = [f"{root}/{eid}" for eid in good] + [f"{root}/broken"]
    got = read_bundle_transcripts(spark, paths, root)
    counts = {r.experiment_id: r["count"] for r in got.groupBy("experiment_id").count().collect()}
    expected = {eid: molecules.filter(pc.equal(molecules.column("experiment_id"), eid)).num_rows for eid in good}
    assert counts == expected
    with pytest.raises(Exception):
        read_bundle_transcripts(spark, paths, root, ignore_corrupt=False).count()


def test_bundle_damaged_part_way_is_left_out_whole(spark, odd_tables):
    root = tempfile.mkdtemp(prefix="bundles-") + "/raw"
    molecules = pq.read_table(f"{odd_tables}/transcripts.parquet").drop(["experiment_id"])
    for name in ("whole", "damaged"):
        os.makedirs(f"{root}/{name}")
        pq.write_table(molecules, f"{root}/{name}/transcripts.parquet", row_group_size=molecules.num_rows // 4 + 1)
    path = f"{root}/damaged/transcripts.parquet"
    group = pq.ParquetFile(path).metadata.row_group(2).column(0)
    # Deliberately overwrite a later row group's first column.
    with open(path, "r+b") as f:
        f.seek(group.dictionary_page_offset or group.data_page_offset)
        f.write(b"\xff" * min(2000, group.total_compressed_size))
    got = read_bundle_transcripts(spark, [f"{root}/whole", f"{root}/damaged"], root)
    counts = {r.experiment_id: r["count"] for r in got.groupBy("experiment_id").count().collect()}
    assert counts == {"whole": molecules.num_rows}


def test_qc_run_from_bundles_matches_tables(spark, odd_tables):
    import dataclasses

    from tessera.plans.batch import RECORD_OUTPUT, QCRun
    from tessera.sources.bundles import BundleInputs

    root = tempfile.mkdtemp(prefix="bundles-") + "/raw"
    tables = BatchInputs(spark, odd_tables)
    molecules = pq.read_table(f"{odd_tables}/transcripts.parquet")
    summaries = {r["experiment_id"]: r["content"] for r in pq.read_table(f"{odd_tables}/run_summaries.parquet").to_pylist()}
    requested = {r.experiment_id for r in tables.requests.collect()}
    relative = sorted(e for e in requested if not e.startswith("/")
                      and e in set(molecules.column("experiment_id").to_pylist()))
    for eid in relative:
        os.makedirs(f"{root}/{eid}", exist_ok=True)
        part = molecules.filter(pc.equal(molecules.column("experiment_id"), eid))
        pq.write_table(part.drop(["experiment_id"]), f"{root}/{eid}/transcripts.parquet")
        if eid in summaries:
            with open(f"{root}/{eid}/metrics_summary.csv", "w", newline="") as f:
                f.write(summaries[eid])

    by_table = QCRun.open(spark, odd_tables)
    settings = dataclasses.replace(by_table.settings, input_root=root)
    by_bundle = QCRun.from_inputs(spark, BundleInputs(spark, tables, root, [root]), settings)
    columns = [c for c in RECORD_OUTPUT if c not in ("instrument",)]
    ok_in_tables = {r.request_id for r in by_table.status().collect() if r.status == "ok"}
    bundle_status = {r.request_id: r for r in by_bundle.status().collect()}
    expected = {r.request_id: tuple(r) for r in by_table.records().select(*columns).collect()
                if r.experiment_id in relative}
    got = {r.request_id: tuple(r) for r in by_bundle.records().select(*columns).collect()}
    assert expected and all(rid in ok_in_tables for rid in expected)
    assert {rid for rid, s in bundle_status.items() if s.status == "ok"} == set(got)
    assert normalized(got[rid] for rid in expected) == normalized(expected.values())
