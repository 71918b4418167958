"""Range-partitioned prefix scans equal a sequential scan."""

import random

from pyspark.sql import functions as F

from tessera.functions.ordered import prefix_aggregate, row_positions


def test_prefix_sum_and_max_by_group(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abc"), rng.randint(-5, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, g string, v long")
    got = {r.k: (r.s, r.m) for r in prefix_aggregate(
        prefix_aggregate(df, [F.col("k")], F.col("v"), "s", "sum", groups=["g"], partitions=7),
        [F.col("k")], F.col("v"), "m", "max", groups=["g"], partitions=5).collect()}
    running = {}
    for k, g, v in rows:
        before = running.get(g)
        expected = (None, None) if before is None else (before[0], before[1])
        assert got[k] == expected, k
        running[g] = (v if before is None else before[0] + v, v if before is None else max(before[1], v))


def test_row_positions(spark):
    df = spark.createDataFrame([(k,) for k in random.Random(4).sample(range(10_000), 500)], "k long")
    got = sorted((r.k, r.position) for r in row_positions(df, [F.col("k")], partitions=6).collect())
    assert [p for _, p in got] == list(range(1, 501))
