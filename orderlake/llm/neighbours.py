"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the vectors level by level: by their projection on the
level's random direction, at the median of a sample.  A query enters all
trees at once.  One priority queue holds every branch not yet taken, ordered by
how far the query lies from it, and the nearest is followed next until the
leaves reached hold a given share of all vectors.  Those candidates are scored
exactly.  Copies of one vector are indexed once, so that they take no share from
the others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.storage import stored

BRANCH_LEVELS = 3  # leaves below one node at this level are searched by one task
BLOCK = 20_000  # vectors, and queries, that one task compares at once


@dataclass
class Forest:
    """``directions[tree, level]``, and ``medians[tree, node]`` with the root at node 1."""

    directions: np.ndarray
    medians: np.ndarray
    shares: np.ndarray  # of the sample, per tree and leaf
    sampled: int

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        """Directions at random, orthogonal within a tree; medians from unit vectors."""
        rng = np.random.default_rng(seed)
        depth = min(depth, sample.shape[1])
        directions = np.stack([np.linalg.qr(rng.normal(size=(sample.shape[1], depth)))[0].T for _ in range(trees)])
        forest = cls(directions, np.zeros((trees, 1 << depth)), np.zeros((trees, 1 << depth)),
                     len(sample))
        for t in range(trees):
            node = np.ones(len(sample), dtype=np.int64)
            for level in range(depth):
                along = sample @ directions[t, level]
                order = np.lexsort((along, node))
                ids, first, size = np.unique(node[order], return_index=True, return_counts=True)
                forest.medians[t, ids] = along[order][first + size // 2]
                node = 2 * node + (along >= forest.medians[t, node])
            forest.shares[t] = np.bincount(node - (1 << depth), minlength=1 << depth) / max(len(sample), 1)
        return forest

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, units: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        node = np.ones((len(self.directions), len(units)), dtype=np.int64)
        for t, directions in enumerate(self.directions):
            for level in range(self.depth):
                node[t] = 2 * node[t] + (units @ directions[level] >= self.medians[t, node[t]])
        return node - (1 << self.depth)

    def search(self, unit: np.ndarray, share: float, least: int) -> list[tuple[int, int]]:
        """Leaves (tree, leaf), nearest first, until they hold ``share`` of all vectors per tree.

        Those of one tree hold at least ``least`` vectors, or all leaves are returned.
        """
        along = (self.directions @ unit).tolist()
        queue = [(0.0, t, 1, 0) for t in range(len(along))]
        found, held, wanted = [], [0.0] * len(along), share * len(along)
        while queue and (sum(held) < wanted or round(max(held) * self.sampled) < least):
            far, t, node, level = heapq.heappop(queue)
            while level < self.depth:
                gap = along[t][level] - self.medians[t, node]
                near = 2 * node + (gap >= 0)
                heapq.heappush(queue, (far + gap * gap, t, near ^ 1, level + 1))
                node, level = near, level + 1
            found.append((t, node - (1 << self.depth)))
            held[t] += self.shares[found[-1]]
        return found


def _matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows with an id and a finite, non-zero vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def distinct_vectors(rows: DataFrame, n_ids: int) -> DataFrame:
    """Every different ``embedding`` once, with the ``n_ids`` least ids that have it.

    ``vec_id`` is the least, ``copies`` holds the others.
    """
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    least = rows.withColumn("__rank", F.dense_rank().over(by_id)).where(F.col("__rank") <= n_ids)
    ids = least.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    return ids.select(F.col("ids")[0].alias("vec_id"), F.slice("ids", 2, n_ids).alias("copies"), "embedding")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, trees: int = 4, depth: int = 8,
                       search_share: float = 0.45, sample_size: int = 20_000, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors found for each query row, by largest cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its rows.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``
    (the cosine in double precision); ties go to the smaller id.  A query never
    finds its own id.  Vectors that are NULL, zero, not finite, without id, or
    of another length than most of the sample take no part.

    The trees are fitted to at most ``sample_size`` vectors, the only ones that
    reach the driver; all vectors are indexed.  ``search_share``, of the different
    vectors, trades work for recall: data without clusters needs nearly half of all vectors for a
    recall over 0.9, clustered data far less.
    """
    rows = usable_vectors(vectors)
    columns = "query_id long, rank int, vec_id long, score double"
    different = stored(distinct_vectors(rows, k + 1), "neighbours")
    sample = different.select("vec_id", "embedding").orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample_size).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], columns)
    sizes = np.array([len(r["embedding"]) for r in sample])
    dim = int(np.bincount(sizes).argmax())
    forest = Forest.fit(_unit(np.array([r["embedding"] for r in sample if len(r["embedding"]) == dim])),
                        trees, depth, seed)
    queries = rows.where(is_query).where(F.size("embedding") == dim)
    rows = different.where(F.size("embedding") == dim)
    below = max(forest.depth - BRANCH_LEVELS, 0)
    branches = 1 << (forest.depth - below)
    # Blocks keep what one task compares bounded, however many rows a branch gets.
    share = forest.shares.reshape(len(forest.shares), branches, -1).sum(axis=2)
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks = np.ceil(share * n_rows / BLOCK).clip(1).astype(int)
    query_blocks = max(1, math.ceil(n_queries / BLOCK))

    def place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column("vec_id").to_numpy()
            for t, leaf in enumerate(forest.leaves(_unit(_matrix(batch.column("embedding"), dim)))):
                branch = leaf >> below
                for q in range(query_blocks):
                    yield pa.RecordBatch.from_pydict({
                        "cell": pa.array((t * branches + branch).astype(np.int32)),
                        "row_block": pa.array((ids % row_blocks[t, branch]).astype(np.int32)),
                        "query_block": pa.array(np.full(len(ids), q, dtype=np.int32)),
                        "leaf": pa.array((leaf & ((1 << below) - 1)).astype(np.int32)),
                        "vec_id": batch.column("vec_id"), "copies": batch.column("copies"),
                        "embedding": batch.column("embedding")})

    def place_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units = _unit(_matrix(batch.column("embedding"), dim))
            for i, (vec_id, unit) in enumerate(zip(batch.column("vec_id").to_pylist(), units)):
                cells: dict[tuple[int, int], list[int]] = {}
                for t, leaf in forest.search(unit, search_share, k + 1):
                    cells.setdefault((t, int(leaf) >> below), []).append(int(leaf) & ((1 << below) - 1))
                out = [(t * branches + b, r, leaves) for (t, b), leaves in cells.items()
                       for r in range(row_blocks[t, b])]
                yield pa.RecordBatch.from_pydict({
                    "cell": pa.array([c for c, _, _ in out], pa.int32()),
                    "row_block": pa.array([r for _, r, _ in out], pa.int32()),
                    "query_block": pa.array([vec_id // 50 % query_blocks] * len(out), pa.int32()),
                    "leaves": pa.array([x for _, _, x in out], pa.list_(pa.int32())),
                    "query_id": pa.array([vec_id] * len(out), pa.int64()),
                    "embedding": batch.column("embedding").take(pa.array([i] * len(out)))})

    def score(there: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(there) and len(wanted):
            leaf, ids = there["leaf"].to_numpy(), there["vec_id"].to_numpy()
            all_, asked = _matrix(there["embedding"], dim), _matrix(wanted["embedding"], dim)
            norms = np.sqrt((all_ * all_).sum(axis=1))
            copies = there["copies"].combine_chunks()
            for query, vector, leaves in zip(wanted["query_id"].to_pylist(), asked, wanted["leaves"].to_pylist()):
                open_ = np.zeros(1 << below, dtype=bool)
                open_[leaves] = True
                at = np.flatnonzero(open_[leaf])
                # Summed row by row, so equal vectors get equal scores.
                cosine = (all_[at] * vector).sum(axis=1) / (norms[at] * np.sqrt((vector * vector).sum()))
                # One vector more than wanted, as the query's own may have no other id.
                best = _top(cosine, ids[at], min(k + 1, len(at))) if len(at) else at
                found = [(-c, i) for c, first, more in zip(cosine[best].tolist(), ids[at[best]].tolist(),
                                                           copies.take(pa.array(at[best])).to_pylist())
                         for i in (first, *more) if i != query]
                for less, i in sorted(found)[:k]:
                    for column, value in zip(out, (query, i, -less)):
                        column.append(value)
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    keys = ["cell", "row_block", "query_block"]
    placed = "cell int, row_block int, query_block int, "
    there = rows.mapInArrow(place_rows, placed + "leaf int, vec_id long, copies array<long>, embedding array<double>")
    wanted = queries.mapInArrow(place_queries, placed + "leaves array<int>, query_id long, embedding array<double>")
    found = there.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(
        score, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _top(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores, ties by id, without sorting them all."""
    near = np.flatnonzero(score >= np.partition(score, -k)[-k])
    return near[np.lexsort((ids[near], -score[near]))[:k]]
