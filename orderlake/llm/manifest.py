"""A Merkle manifest of a dataset: one root hash, and a witness for every row.

Rows are the leaves of one binary tree per group, in key order, and the groups'
roots are the leaves of the tree above.  A row's witness lists the hashes that
lead from its leaf to the root, so a row can be checked without the others.

Witnesses grow while leaves are appended.  Two finished subtrees of one size
merge, and each hands its hash to the witnesses of the other's leaves.  Blocks of
leaves are appended side by side, each in one task.  A block starts at a multiple
of its size, so it is a whole subtree of the tree of its group.  The blocks' roots
are then appended in the same way, and what their witnesses gain is added to
those of the leaves below.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orderlake.llm.storage import stored

BLOCK_LEVELS = 12  # levels of the tree built by one task: 4,096 leaves
WITNESS = T.ArrayType(T.StructType([T.StructField("left", T.BooleanType()), T.StructField("hash", T.StringType())]))


def _digest(*hashes: str) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def grown(leaves: list[str], levels: int | None = None) -> tuple[str, list[list[str | None]]]:
    """Root and witnesses of a tree to which ``leaves`` are appended in order.

    Entry ``[level][leaf]`` of the witnesses is the hash of the subtree beside the
    leaf's own one at that level, or None where there is none; that subtree's parent
    is then the hash of it alone.  A tree of its own ends where one node is left,
    a block of a larger tree after ``levels`` levels.
    """
    witness: list[list[str | None]] = []
    open_: list[tuple[int, int, str]] = []  # level, first leaf and hash of finished subtrees, large to small

    def close(end: int, alone: bool) -> None:
        level, first, right = open_.pop()
        if level == len(witness):
            witness.append([None] * len(leaves))
        if alone:
            open_.append((level + 1, first, _digest(right)))
            return
        _, before, left = open_.pop()
        witness[level][before:first] = [right] * (first - before)
        witness[level][first:end] = [left] * (end - first)
        open_.append((level + 1, before, _digest(left, right)))

    for i, leaf in enumerate(leaves):
        open_.append((0, i, leaf))
        while len(open_) > 1 and open_[-2][0] == open_[-1][0]:
            close(i + 1, alone=False)
    while len(open_) > 1 or (levels is not None and open_[0][0] < levels):
        close(len(leaves), alone=len(open_) == 1 or open_[-2][0] != open_[-1][0])
    return open_[0][2], witness


def _placed(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its tree and the tree's ``size``.

    Rows are sorted over all tasks; what is counted are runs of rows of one tree
    within one task, so a tree that holds most rows needs no task of its own.
    """
    ordered = stored(leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn(
        "__row", F.monotonically_increasing_id()), "manifest")
    task = F.shiftright("__row", 33)
    runs = ordered.groupBy(F.col(tree).alias("__tree"), task.alias("__task")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    within = Window.partitionBy("__tree")
    earlier = within.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("__tree", "__task", F.sum("__n").over(within).alias("size"), (
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    return ordered.join(runs, F.col(tree).eqNullSafe(F.col("__tree")) & (task == F.col("__task"))).withColumn(
        "position", F.col("__row") + F.col("__shift")).drop("__tree", "__task", "__shift", "__row")


def _with_witnesses(placed: DataFrame, tree: str, levels: int) -> DataFrame:
    """Add ``witness`` and ``top``, the root of the row's tree, to placed rows."""
    rest = placed.drop("position", "size")

    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = block["size"][0].as_py()
        root, found = grown(block["leaf"].to_pylist(), levels if size > 1 << levels else None)
        position = block["position"].to_numpy()
        left = np.array([(position >> level) & 1 == 1 for level in range(len(found))], dtype=bool).T.ravel()
        hashes = pa.array([h for row in zip(*found) for h in row], pa.string())
        entries = pa.StructArray.from_arrays([pa.array(left), hashes], ["left", "hash"])
        ends = pa.array(np.arange(len(position) + 1) * len(found), pa.int32())
        return block.append_column("witness", pa.ListArray.from_arrays(ends, entries)).append_column(
            "top", pa.array([root] * len(position), pa.string()))

    schema = T.StructType([*placed.schema, T.StructField("witness", WITNESS), T.StructField("top", T.StringType())])
    blocks = placed.groupBy(tree, F.shiftright("position", levels)).applyInArrow(append, schema)
    blocks = stored(blocks, "manifest")
    above = F.shiftright("position", levels)
    tops = blocks.where((F.col("size") > 1 << levels) & (F.col("position") % (1 << levels) == 0)).select(
        tree, F.col("top").alias("leaf"), above.alias("position"), F.ceil(F.col("size") / (1 << levels)).alias("size"))
    if tops.isEmpty():
        return blocks.select(*rest.columns, "witness", "top")
    upper = _with_witnesses(tops.withColumn("block", F.col("position")), tree, levels).select(
        F.col(tree).alias("__tree"), F.col("block").alias("__block"), F.col("witness").alias("__more"), F.col("top").alias("__top"))
    joined = blocks.join(upper, F.col(tree).eqNullSafe(F.col("__tree")) & (above == F.col("__block")), "left")
    more = F.coalesce("__more", F.array().cast(WITNESS))
    return joined.select(*rest.columns, F.concat("witness", more).alias("witness"), F.coalesce("__top", "top").alias("top"))


def with_manifest(leaves: DataFrame, group: str = "lang", key: str = "doc_id", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to rows that carry a ``leaf`` hash.

    In every tree two consecutive nodes become the SHA-256 of both, a last single
    one that of itself, until one is left: the ``subroot`` of the group.  Leaves
    ascend by ``key`` (NULL first, equal keys by their hashes), and the subroots,
    by ``group`` (NULL first, UTF-8 order), are the leaves of ``root``.

    ``witness`` lists, from the leaf up, the hash beside the path at each level and
    whether it stands on the left; NULL where a node has no neighbour.  An
    empty table gives an empty one.  Hashes are lower-case hex text and hashed as such.
    """
    rows = leaves.withColumns({"__group": F.col(group), "__key": F.col(key)}).drop("subroot", "root", "witness")
    names = [c for c in rows.columns if c not in ("__group", "__key", "leaf")]
    packed = rows.select("__group", "__key", "leaf", F.struct(*names).alias("__rest"))
    trees = stored(_with_witnesses(_placed(packed, "__group", ["__key", "leaf"]), "__group", levels), "manifest")
    subroots = trees.groupBy("__group").agg(F.first("top").alias("leaf")).withColumn("__all", F.lit(0))
    whole = _with_witnesses(_placed(subroots, "__all", ["__group"]), "__all", levels).select(
        F.col("__group").alias("__g"), F.col("witness").alias("__more"), F.col("top").alias("root"))
    return trees.join(whole, F.col("__group").eqNullSafe(F.col("__g"))).select(
        "__rest.*", "leaf", F.col("top").alias("subroot"), "root", F.concat("witness", "__more").alias("witness"))


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that ``leaf`` and its ``witness`` lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda h, w: F.sha2(
        F.when(w["left"], F.concat(F.coalesce(w["hash"], F.lit("")), h)).otherwise(
            F.concat(h, F.coalesce(w["hash"], F.lit("")))), 256))


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 over a row's values: each as UTF-8 length, ``:`` and text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)
