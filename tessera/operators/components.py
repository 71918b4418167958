"""Connected groups of tiles: tissue sections, damage lesions and enclosed holes.

Tiles sharing an edge are connected. The work is done on runs, not tiles: each
tile row of an experiment is cut into maximal runs of consecutive tiles (a
window over one tile row), and two runs of adjacent rows are connected when
their column ranges overlap. Those overlaps are found with one ordered sweep
over each pair of adjacent rows, so no pair of runs is ever enumerated.

Components of the run graph come from the alternating large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): every round is a group-by and a join, the number of rounds grows
with the logarithm of the component size, and each round's edge table is
checkpointed in the shared folder so lineage stays short.

A run's node id orders runs by (tile_y, first tile_x), so the smallest node of
a component names its tile with the smallest tile_y, then smallest tile_x.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

_X_OFFSET = 1 << 31
MAX_ROUNDS = 200


def node_id(tile_y: Column, tile_x: Column) -> Column:
    """Order-preserving id of (tile_y, tile_x) as one long."""
    return F.shiftleft(tile_y.cast("long"), 32) + (tile_x.cast("long") + F.lit(_X_OFFSET))


def node_y(node: Column) -> Column:
    return F.shiftright(node, 32)


def node_x(node: Column) -> Column:
    return (node - F.shiftleft(F.shiftright(node, 32), 32)) - F.lit(_X_OFFSET)


def tile_runs(tiles: DataFrame, weight: str | None = None) -> DataFrame:
    """Maximal horizontal runs of tiles: (experiment_id, tile_y, x_start, x_end, n_tiles[, weight])."""
    row = Window.partitionBy("experiment_id", "tile_y").orderBy("tile_x")
    grouped = tiles.withColumn("__run", F.col("tile_x") - F.row_number().over(row))
    aggs = [F.min("tile_x").alias("x_start"), F.max("tile_x").alias("x_end"), F.count(F.lit(1)).alias("n_tiles")]
    if weight:
        aggs.append(F.sum(weight).alias(weight))
    return grouped.groupBy("experiment_id", "tile_y", "__run").agg(*aggs).drop("__run")


def run_edges(runs: DataFrame) -> DataFrame:
    """(experiment_id, hi, lo) for runs of adjacent rows whose column ranges overlap."""
    nodes = runs.select("experiment_id", "tile_y", "x_start", "x_end",
                        node_id(F.col("tile_y"), F.col("x_start")).alias("node"))
    # Each run takes part in two row pairs: as the lower row (tag 0) and the upper row (tag 1).
    pairs = nodes.select("experiment_id", F.col("tile_y").alias("pair"), F.lit(0).alias("tag"),
                         "x_start", "x_end", "node").unionByName(
        nodes.select("experiment_id", (F.col("tile_y") - 1).alias("pair"), F.lit(1).alias("tag"),
                     "x_start", "x_end", "node"))
    before = (Window.partitionBy("experiment_id", "pair").orderBy("x_start", "tag")
              .rowsBetween(Window.unboundedPreceding, -1))
    swept = pairs.select(
        "experiment_id", "tag", "x_start", "node",
        F.last(F.when(F.col("tag") == 0, F.struct("node", "x_end")), ignorenulls=True).over(before).alias("t0"),
        F.last(F.when(F.col("tag") == 1, F.struct("node", "x_end")), ignorenulls=True).over(before).alias("t1"),
    )
    other = F.when(F.col("tag") == 0, F.col("t1")).otherwise(F.col("t0"))
    edges = swept.where(other.isNotNull() & (other["x_end"] >= F.col("x_start"))).select(
        "experiment_id", F.greatest(F.col("node"), other["node"]).alias("hi"),
        F.least(F.col("node"), other["node"]).alias("lo"))
    return edges.distinct()


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("experiment_id", "hi").agg(F.min("lo").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    # Each edge (hi, lo) becomes (hi, m(lo)), m(lo) the smallest of lo and its lower neighbours.
    low = _lowest_neighbour(edges).withColumnRenamed("hi", "lo")
    return (edges.join(low, ["experiment_id", "lo"], "left")
            .select("experiment_id", "hi", F.coalesce(F.col("low"), F.col("lo")).alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Node u links itself and its lower neighbours to its lowest neighbour.
    low = _lowest_neighbour(edges)
    joined = edges.join(low, ["experiment_id", "hi"])
    own = joined.select("experiment_id", "hi", F.col("low").alias("lo"))
    others = joined.where(F.col("lo") != F.col("low")).select(
        "experiment_id", F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return own.unionByName(others).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(experiment_id, node, root): the smallest node of each node's component, for nodes with edges."""
    current = checkpointed(edges)
    for _ in range(MAX_ROUNDS):
        current = checkpointed(_small_star(_large_star(current)))
        # Converged when the edges form stars: every node links to exactly one
        # lower node, and that node has no lower neighbour itself.
        # Both tests run as one job over the checkpointed edges.
        chained = current.join(current.select("experiment_id", F.col("lo").alias("hi")).distinct(),
                               ["experiment_id", "hi"], "left_semi").select("experiment_id", "hi")
        forked = (current.groupBy("experiment_id", "hi").count().where(F.col("count") > 1)
                  .select("experiment_id", "hi"))
        if chained.unionByName(forked).isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    stars = current.select("experiment_id", F.col("hi").alias("node"), F.col("lo").alias("root"))
    roots = current.select("experiment_id", F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return stars.unionByName(roots)


def label_runs(runs: DataFrame) -> DataFrame:
    """Runs with the root node of their component (isolated runs are their own root)."""
    with_node = runs.withColumn("node", node_id(F.col("tile_y"), F.col("x_start")))
    roots = component_roots(run_edges(runs))
    return (with_node.join(roots, ["experiment_id", "node"], "left")
            .withColumn("root", F.coalesce(F.col("root"), F.col("node"))))


def components(tiles: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per connected group of tiles: its first tile, size, bounds and optional weight sum."""
    labelled = label_runs(tile_runs(tiles, weight))
    aggs = [F.sum("n_tiles").alias("n_tiles"), F.min("x_start").alias("min_tile_x"),
            F.max("x_end").alias("max_tile_x"), F.min("tile_y").alias("min_tile_y"),
            F.max("tile_y").alias("max_tile_y")]
    if weight:
        aggs.append(F.sum(weight).alias(weight))
    return labelled.groupBy("experiment_id", "root").agg(*aggs).select(
        "experiment_id", node_x(F.col("root")).alias("first_tile_x"), node_y(F.col("root")).alias("first_tile_y"),
        *[a for a in ["n_tiles", "min_tile_x", "max_tile_x", "min_tile_y", "max_tile_y"]],
        *([weight] if weight else []))


def tissue_sections(signal: DataFrame, tile_area: float) -> DataFrame:
    """Connected groups of signal tiles per experiment."""
    groups = components(signal.select("experiment_id", "tile_x", "tile_y", "n_transcripts"), "n_transcripts")
    return groups.select(
        "experiment_id", "first_tile_x", "first_tile_y", F.col("n_tiles").cast("long").alias("n_tiles"),
        (F.col("n_tiles") * F.lit(tile_area)).cast("double").alias("area_um2"),
        F.col("n_transcripts").cast("long").alias("n_transcripts"),
        "min_tile_x", "max_tile_x", "min_tile_y", "max_tile_y")


def damage_lesions(damage: DataFrame, tile_area: float) -> DataFrame:
    """Connected groups of damage tiles per experiment."""
    groups = components(damage.select("experiment_id", "tile_x", "tile_y"))
    return groups.select("experiment_id", "first_tile_x", "first_tile_y",
                         F.col("n_tiles").cast("long").alias("n_tiles"),
                         (F.col("n_tiles") * F.lit(tile_area)).cast("double").alias("area_um2"))


def gap_runs(signal: DataFrame) -> DataFrame:
    """Runs of non-signal tiles inside each experiment's signal bounding box, flagged when on its edge."""
    runs = tile_runs(signal.select("experiment_id", "tile_x", "tile_y"))
    box = runs.groupBy("experiment_id").agg(
        F.min("x_start").alias("bx0"), F.max("x_end").alias("bx1"),
        F.min("tile_y").alias("by0"), F.max("tile_y").alias("by1"))
    row = Window.partitionBy("experiment_id", "tile_y").orderBy("x_start")
    ordered = runs.join(box, "experiment_id").select(
        "experiment_id", "tile_y", "x_start", "x_end", "bx0", "bx1", "by0", "by1",
        F.lag("x_end").over(row).alias("prev_end"), F.lead("x_start").over(row).alias("next_start"))
    inner = ordered.where(F.col("prev_end").isNotNull()).select(
        "experiment_id", "tile_y", (F.col("prev_end") + 1).alias("gx0"), (F.col("x_start") - 1).alias("gx1"),
        "bx0", "bx1", "by0", "by1")
    leading = ordered.where(F.col("prev_end").isNull() & (F.col("x_start") > F.col("bx0"))).select(
        "experiment_id", "tile_y", F.col("bx0").alias("gx0"), (F.col("x_start") - 1).alias("gx1"),
        "bx0", "bx1", "by0", "by1")
    trailing = ordered.where(F.col("next_start").isNull() & (F.col("x_end") < F.col("bx1"))).select(
        "experiment_id", "tile_y", (F.col("x_end") + 1).alias("gx0"), F.col("bx1").alias("gx1"),
        "bx0", "bx1", "by0", "by1")
    rows_present = runs.select("experiment_id", "tile_y").distinct()
    empty_rows = (box.select("experiment_id", "bx0", "bx1", "by0", "by1",
                             F.explode(F.sequence(F.col("by0"), F.col("by1"))).alias("tile_y"))
                  .join(rows_present, ["experiment_id", "tile_y"], "left_anti")
                  .select("experiment_id", "tile_y", F.col("bx0").alias("gx0"), F.col("bx1").alias("gx1"),
                          "bx0", "bx1", "by0", "by1"))
    gaps = inner.unionByName(leading).unionByName(trailing).unionByName(empty_rows).where(
        F.col("gx0") <= F.col("gx1"))
    on_edge = ((F.col("gx0") == F.col("bx0")) | (F.col("gx1") == F.col("bx1"))
               | (F.col("tile_y") == F.col("by0")) | (F.col("tile_y") == F.col("by1")))
    return gaps.select("experiment_id", "tile_y", F.col("gx0").alias("x_start"), F.col("gx1").alias("x_end"),
                       (F.col("gx1") - F.col("gx0") + 1).alias("n_tiles"), on_edge.alias("on_edge"))


def enclosed_holes(signal: DataFrame) -> DataFrame:
    """Groups of non-signal tiles that cannot reach the edge of the signal bounding box."""
    labelled = label_runs(gap_runs(signal))
    groups = labelled.groupBy("experiment_id", "root").agg(
        F.sum("n_tiles").alias("n_tiles"), F.max(F.col("on_edge").cast("int")).alias("open"))
    return groups.where(F.col("open") == 0).select(
        "experiment_id", node_x(F.col("root")).alias("first_tile_x"), node_y(F.col("root")).alias("first_tile_y"),
        F.col("n_tiles").cast("long").alias("n_tiles"))
