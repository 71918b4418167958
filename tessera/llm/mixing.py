"""A training mix of several sources by target weights, on a low-discrepancy schedule.

Each source's documents are shuffled (by a hash of their id) and laid end to end on a line of
tokens, which is cut into blocks of equal length. The schedule has one slot per block of the
mix. Slot ``i`` stands at the golden-ratio point ``frac((i + 1) / phi)``, mapped through the
cumulative target weights to a source, so every stretch of the schedule holds the sources
close to their weights. The n-th slot of a source takes its n-th block; when the blocks are used
up, the source starts again.

Nothing is ordered in one task: the line and the slot ranks are both built from totals over
bounded pieces plus the order inside each piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import BLANKS

BLOCK_WORDS = 256
MOST_REPEATS = 2.0
_PIECES = 4096
_SLOTS_PER_PIECE = 1 << 16
_GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; null has none."""
    other = "".join(chr(b) for b in BLANKS if b != 0x20)
    plain = F.translate(F.coalesce(text, F.lit("")), other, " " * len(other))
    return F.regexp_count(plain, F.lit("[^ ]++")).cast("long")


def document_key() -> Column:
    """Hash of a row's doc_id and text: the place of a document in the shuffled order of its source."""
    return F.xxhash64("doc_id", "text")


def targets(sizes: list[tuple[str | None, int]], weights: list[float], share: float,
            most_repeats: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source, in the order of ``sizes``.

    ``share`` times all words are dealt by weight. A source whose part exceeds ``most_repeats``
    times its size stops there, and the excess is dealt again among the others until none is above.
    """
    left, total = set(range(len(sizes))), share * sum(s for _, s in sizes)
    result = [0.0] * len(sizes)
    while left:
        weight = sum(weights[i] for i in left)
        dealt = {i: total * weights[i] / weight if weight else 0.0 for i in left}
        full = {i for i in left if dealt[i] > most_repeats * sizes[i][1]}
        if not full:
            for i in left:
                result[i] = dealt[i]
            break
        for i in full:
            result[i] = most_repeats * sizes[i][1]
            total -= result[i]
        left -= full
    return result


def mix(docs: DataFrame, weights: list[float], share: float, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(key, doc_id, size, source_size, target, taken): what the mix takes of every document.

    Sources in code-point order, null last, have ``weights`` in turn, repeating; ``share`` times all
    words are taken. ``taken`` counts a document's words with repeats, at most ``MOST_REPEATS`` times
    its size. Documents without words, and rows with null ids, take part like any others; repeated
    rows count once each. ``key`` is ``document_key`` of the row. The same documents give the same mix, however they are partitioned.
    """
    rows = checkpointed(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        document_key().alias("key")))
    rows = rows.withColumn("piece", F.pmod(F.shiftright("key", 20), F.lit(_PIECES)))
    # One row per source and piece: every later total is taken over these.
    pieces = checkpointed(rows.groupBy("source", "piece").agg(F.sum("size").alias("words")))
    by_source = (pieces.groupBy("source").agg(F.sum("words").alias("words"))
                 .orderBy(F.col("source").asc_nulls_last()).collect())
    sizes = [(r["source"], r["words"]) for r in by_source]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(i, name, int(words), float(goal)) for i, ((name, words), goal) in enumerate(zip(sizes, goals))],
        "number int, name string, source_size long, target double")
    line = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    inside = (Window.partitionBy("source", "piece").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = pieces.select(F.col("source").alias("name"), F.col("piece").alias("at_piece"),
                           F.coalesce(F.sum("words").over(line), F.lit(0)).alias("before"))
    placed = (rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(before, F.col("source").eqNullSafe(F.col("name")) & (F.col("piece") == F.col("at_piece")))
              .drop("name")
              .join(plan, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("start", F.col("before") + F.col("within"))
              .select("key", "doc_id", "number", "size", "source_size", "target", "start"))
    uses = block_uses(spark, sizes, goals, block_words)
    width = F.lit(block_words).cast("long")
    first, last = F.floor(F.col("start") / width), F.floor((F.col("start") + F.col("size") - 1) / width)
    filled = placed.where(F.col("size") > 0)
    spans = filled.withColumn("block", F.explode(F.sequence(first, last)))
    overlap = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * width)
               - F.greatest(F.col("start"), F.col("block") * width))
    taken = (spans.join(uses, ["number", "block"], "left")
             .groupBy("key", "doc_id", "size", "source_size", "target", "start")
             .agg(F.sum(F.coalesce("uses", F.lit(0)) * overlap).alias("taken")).drop("start"))
    empty = placed.where(F.col("size") == 0).select(
        "key", "doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    return taken.unionByName(empty)


def schedule(spark: SparkSession, sizes: list[tuple[str | None, int]], goals: list[float],
             block_words: int) -> DataFrame:
    """(slot, number, rank): the source of every slot of the mix and the slot's rank within it."""
    total = sum(goals)
    slots = round(total / block_words)
    bounds, upto = [], 0.0
    for goal in goals[:-1]:
        upto += goal
        bounds.append(upto / total if total else 1.0)
    point = F.col("slot") * F.lit(_GOLDEN) + F.lit(_GOLDEN)
    numbered = F.aggregate(F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>"),
                           F.lit(0), lambda n, b: n + (F.col("point") >= b).cast("int"))
    slots = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point - F.floor(point))
             .select("slot", numbered.alias("number"), F.floor(F.col("slot") / _SLOTS_PER_PIECE).alias("stretch")))
    counts = slots.groupBy("number", "stretch").count()
    earlier = counts.select(
        "number", "stretch", F.coalesce(F.sum("count").over(
            Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    return (slots.withColumn("within", rank).join(earlier, ["number", "stretch"])
            .select("slot", "number", (F.col("earlier") + F.col("within")).alias("rank")))


def block_uses(spark: SparkSession, sizes: list[tuple[str | None, int]], goals: list[float],
               block_words: int) -> DataFrame:
    """(number, block, uses): how often the schedule takes each block of each source."""
    blocks = spark.createDataFrame([(i, -(-words // block_words)) for i, (_, words) in enumerate(sizes)],
                                   "number int, blocks long")
    ranked = schedule(spark, sizes, goals, block_words).join(blocks, "number")
    # The schedule may run a few slots over a source's limit; those find no block.
    return (ranked.where(F.col("rank") < MOST_REPEATS * F.col("blocks"))
            .groupBy("number", F.pmod("rank", "blocks").alias("block")).agg(F.count("*").alias("uses")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times the corpus takes of each document, sources weighing 3, 1 and 2 in turn."""
    taken = mix(spark.read.parquet(f"{folder}/documents.parquet"), weights=[3.0, 1.0, 2.0], share=1.5)
    return taken.select("doc_id", "size", "source_size", "target", "taken")
