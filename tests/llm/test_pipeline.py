"""Stages of the corpus pipeline on small tables with odd rows, and the whole run."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def document(i, text, source="a"):
    return i, text, "en", source, None if text is None else len(text), "kept"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(11)
    plain = [f"word{i}" for i in range(400)]
    # Rude words, credentials and benchmark passages made up for the test.
    rows = [document(i, " ".join(pick.choices(plain, k=60) + (["grimword", "vilely"] * 3 if i % 5 == 0 else [])), "abc"[i % 3])
            for i in range(600)]
    passage = " ".join(f"question{i}" for i in range(12))
    rows += [document(1001, "intro " + passage), document(1002, 'mine token = "0123456789abcdef0123" ' + rows[1][1]),
             document(1003, None, None), document(1004, ""), document(1005, rows[2][1]), rows[3]]
    target = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{target}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{target}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{target}/benchmark.parquet")
    return str(target)


def kept(frame):
    return sorted(r.doc_id for r in frame.collect())


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    ids = set(kept(left))
    assert not [i for i in range(0, 600, 5) if i in ids] and {i for i in range(600) if i % 5} | {1001, 1003, 1004} <= ids


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = pipeline.drop_near_duplicates(spark, docs, folder)
    ids = kept(left)
    # Copies, repeated rows and all texts but one without words go.
    assert 1005 not in ids and len(ids) == len(set(ids)) and {1, 2, 3, 1001, 1003} <= set(ids) and 1004 not in ids
    assert left.columns == docs.columns


def test_benchmark_and_secrets(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = pipeline.drop_contaminated(spark, docs, folder)
    assert kept(left) == [i for i in kept(docs) if i != 1001]
    clean = {r.doc_id: r for r in pipeline.redact_secrets(spark, docs, folder).collect()}
    assert "0123456789abcdef" not in clean[1002].text and "[SECRET]" in clean[1002].text and clean[1003].text is None
    assert clean[1002].n_chars == len(clean[1002].text) and clean[1002].note == "kept"


def test_whole_run(spark, folder):
    mix = pipeline.run(spark, folder)
    rows = mix.collect()
    assert {"doc_id", "text", "note", "taken"} <= set(mix.columns) and all(0 < r.taken <= 2 * r["size"] for r in rows)
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) > 300 and not {1001, 1003, 1004, 1005} & set(ids) and not [i for i in ids if i < 600 and i % 5 == 0]
    again = pipeline.mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)), folder)
    assert again.count() == 0
