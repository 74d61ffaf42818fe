"""Mixing of sources to target weights.

Every source's documents are dealt at random into blocks.  A source's target
says how many blocks the mix draws from it: whole passes over the source, then
part of one more.  A splitting tree divides the drawn blocks among output
shards: at every node a multivariate-hypergeometric draw says how many blocks
of each source go left, which is how a full shuffle would have dealt them,
without one.  Each shard then takes its own stretch of every source's blocks and
shuffles its rows locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SMALL_PLAN = 500_000  # rows of about 50 bytes; a longer plan is joined by a shuffle


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], max_repeats: float = 3.0) -> list[float]:
    """Share out the total of ``sizes`` by weight, at most ``max_repeats`` times each size.

    What a capped source cannot take is shared among the others by weight
    until no source is above its cap.
    """
    total, out = float(sum(sizes)), [0.0] * len(sizes)
    open_ = [i for i in range(len(sizes)) if sizes[i] and weights[i] > 0]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > max_repeats * sizes[i]]
        if not full:
            for i in open_:
                out[i] = unit * weights[i]
            break
        for i in full:
            out[i] = max_repeats * sizes[i]
            total -= out[i]
        open_ = [i for i in open_ if i not in full]
    return out


def split_among_shards(blocks: list[int], shards: int, seed: int = 0) -> list[tuple[int, int, int, int]]:
    """Divide each source's blocks among shards: (source, shard, first block, end block).

    Shards get equal numbers of blocks (give or take one), and each source's
    stretches follow each other without gap or overlap.
    """
    rng = np.random.default_rng(seed)
    bounds = [sum(blocks) * k // shards for k in range(shards + 1)]
    out, nodes = [], [(0, shards, np.array(blocks, dtype=np.int64), np.zeros(len(blocks), dtype=np.int64))]
    while nodes:
        low, high, counts, first = nodes.pop()
        if high - low == 1:
            out += [(int(s), low, int(first[s]), int(first[s] + counts[s])) for s in np.flatnonzero(counts)]
            continue
        mid = (low + high) // 2
        left = rng.multivariate_hypergeometric(counts, bounds[mid] - bounds[low], method="marginals")
        nodes += [(mid, high, counts - left, first + left), (low, mid, left, first)]
    return out


def _if_small(plan: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(plan) if rows <= SMALL_PLAN else plan


def mix_sources(docs: DataFrame, weights: Callable[[list], list[float]] | None = None,
                max_repeats: float = 3.0, shard_words: int = 50_000_000, min_shards: int = 64,
                block_words: int = 1_000_000, min_blocks: int = 4096, seed: int = 0) -> DataFrame:
    """One row for every document each time the mix takes it.

    ``docs`` needs ``doc_id``, ``source`` and either ``size`` (its words) or
    ``text``.  ``weights`` maps the ordered list of sources (code-point order,
    NULL last, a source of its own) to their weights; by default all weigh the
    same.  Input columns are kept; ``size``, ``source_size``, ``target`` (words
    of the source and words the mix wants of it), ``taken``, ``shard`` and
    ``place`` are added or replaced.  A document that the mix leaves out
    appears once, with ``taken`` false and no shard.  Documents without words
    come along with their block but add nothing.  Repeated ids are taken
    together.  The result depends only on the rows and ``seed``.

    A shard is one task's work later on: ``shard_words`` are about 300 MB of
    text, and ``min_shards`` lets small mixes use many cores too.

    One row per source reaches the driver: a mix names its sources, so they
    are few whatever the number of documents.
    """
    spark = docs.sparkSession
    size = F.col("size").cast("long") if "size" in docs.columns else word_count(F.col("text"))
    sized = docs.withColumn("size", F.coalesce(size, F.lit(0))).drop(
        "source_size", "target", "taken", "shard", "place")
    totals = sorted(
        ((r["source"], int(r["words"])) for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()),
        key=lambda r: (r[0] is None, r[0] or ""))
    names, sizes = [n for n, _ in totals], [w for _, w in totals]
    goal = targets(sizes, weights(names) if weights else [1.0] * len(names), max_repeats)
    blocks = [max(min_blocks, math.ceil(w / block_words)) for w in sizes]
    passes = [int(g // w) if w else 0 for g, w in zip(goal, sizes)]
    rest = [g - f * w for g, f, w in zip(goal, passes, sizes)]

    def dealt(plan: list[tuple], columns: str) -> DataFrame:
        """Rows with their source's plan and their block, a hash of the id."""
        by_source = spark.createDataFrame([(n, *p) for n, p in zip(names, plan)], f"__source string, {columns}")
        block = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.col("__blocks")).cast("int")
        return sized.join(_if_small(by_source, len(names)), F.col("source").eqNullSafe(F.col("__source"))).withColumn("__block", block)

    # The last, partial pass takes a source's first blocks, up to the one that
    # brings its words nearest to what is left of the target.
    upto = F.sum("words").over(
        Window.partitionBy("__s").orderBy("__block").rowsBetween(Window.unboundedPreceding, 0))
    last = {r["__s"]: r["end"] for r in (
        dealt([*zip(range(len(names)), blocks, rest)], "__s int, __blocks int, __rest double")
        .groupBy("__s", "__rest", "__block").agg(F.sum("size").alias("words"))
        .withColumn("before", upto - F.col("words") / 2)
        .where((F.col("before") <= F.col("__rest")) & (F.col("__rest") > 0))
        .groupBy("__s").agg((F.max("__block") + 1).alias("end")).collect())}
    part = [last.get(i, 0) for i in range(len(names))]
    drawn = [f * b + p for f, b, p in zip(passes, blocks, part)]

    shards = max(1, min(max(min_shards, round(sum(goal) / shard_words)), sum(drawn)))
    stretches = spark.createDataFrame(
        split_among_shards(drawn, shards, seed), "__from_source int, shard int, __from int, __to int")
    draws = stretches.select("__from_source", "shard", F.explode(
        F.sequence(F.col("__from"), F.col("__to") - 1)).alias("__drawn"))
    copies = F.col("__passes") + (F.col("__block") < F.col("__part")).cast("int")
    # Rows left out get draws below zero, which no shard holds, spread over all tasks.
    draw = F.coalesce(F.col("__pass") * F.col("__blocks") + F.col("__block"), -1 - F.col("__block"))
    return (
        dealt([*zip(range(len(names)), blocks, sizes, goal, passes, part)],
              "__s int, __blocks int, source_size long, target double, __passes int, __part int")
        .withColumn("__pass", F.explode_outer(F.when(copies > 0, F.sequence(F.lit(0), copies - 1))))
        .withColumn("__draw", draw)
        .join(_if_small(draws, sum(drawn)), (F.col("__s") == F.col("__from_source")) & (F.col("__draw") == F.col("__drawn")), "left")
        .withColumns({"taken": F.col("__pass").isNotNull(),
                      "place": F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("__pass"))})
        .drop("__source", "__s", "__blocks", "__passes", "__part", "__block", "__pass", "__draw",
              "__from_source", "__drawn")
    )


def shuffled_shards(mix: DataFrame) -> DataFrame:
    """The taken rows, each shard together in one partition and shuffled within it."""
    return mix.where("taken").repartition("shard").sortWithinPartitions("shard", "place")
