"""Order-dependent aggregates computed without funnelling a table through one task.

A window with no partition key moves every row into a single task. Here the rows
are range-partitioned on the ordering instead; each range is scanned on its own
and a small table of per-range totals (one row per range and group) supplies the
offset that carries the aggregate across range boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

_PART = "__range_part"


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    # Freeze the range assignment: the totals below and the rows must agree on it.
    return checkpointed(ranged)


def prefix_aggregate(
    df: DataFrame,
    order: list[Column],
    value: Column,
    out: str,
    how: str = "sum",
    groups: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum or max of ``value`` over rows strictly before each row.

    Rows are ordered by ``order`` (which must be a total order for sums to be
    exact) within each group of ``groups``. The first row of a group gets null.
    """
    groups = groups or []
    agg = {"sum": F.sum, "max": F.max}[how]
    ranged = _ranged(df.withColumn("__value", value), [F.col(g) for g in groups] + order, partitions)
    totals = ranged.groupBy(_PART, *groups).agg(agg("__value").alias("__total"))
    carried = totals.withColumn(
        "__offset",
        agg("__total").over(Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("__total")
    local = agg("__value").over(
        Window.partitionBy(_PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    # One row per range and group: a bounded, broadcastable table.
    joined = ranged.withColumn("__local", local).join(F.broadcast(carried), [_PART, *groups], "left")
    if how == "sum":
        combined = F.when(
            F.col("__local").isNull() & F.col("__offset").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("__offset"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0)))
    else:
        combined = F.greatest(F.col("__offset"), F.col("__local"))
    return joined.withColumn(out, combined).drop(_PART, "__value", "__local", "__offset")


def row_positions(df: DataFrame, order: list[Column], out: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (a total order), distributed across range partitions."""
    numbered = prefix_aggregate(df, order, F.lit(1).cast("long"), "__before", "sum", partitions=partitions)
    return numbered.withColumn(out, (F.coalesce(F.col("__before"), F.lit(0)) + 1).cast("long")).drop("__before")
