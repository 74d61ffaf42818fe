"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form groups.  Fingerprints are embedded as bit counts of short
segments: the Manhattan distance of two such vectors never exceeds the number
of differing bits.  Two fingerprints within that distance agree on all but a
few segments, so a grid over the rest finds every fingerprint that can have a
partner, and only those are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.components import connected_components
from orderlake.llm.storage import stored, trimmed

_hash = partial(xxhash.xxh64_intdigest, seed=42)
_CHUNK = 1 << 16  # shingles whose bits are unpacked at once: 4 MB


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text: bits set in over half of its shingles' hashes.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``fp`` (as a signed long) beside every column but ``text``.  NULL texts have no words."""
    rest = docs.drop("text", "fp")
    names = rest.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trimmed(batches):
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column("__utf8")],
                             dtype=np.uint64).view(np.int64)
            kept = {n: batch.column(n) for n in names}
            yield pa.RecordBatch.from_pydict(kept | {"fp": pa.array(found)})

    texts = docs.select(*rest.columns, F.col("text").cast("binary").alias("__utf8"))
    return texts.mapInArrow(scan, T.StructType([*rest.schema, T.StructField("fp", T.LongType())]))


def grid_masks(max_bits: int) -> list[int]:
    """Masks of the two-bit segments that a grid cell compares.

    The 32 segments are dealt into ``max_bits + 4`` parts.  Vectors within
    Manhattan distance ``max_bits`` differ in at most that many parts, so they
    agree on some four parts together, and every choice of four is one grid.
    """
    parts = [sum(3 << (2 * s) for s in range(p, 32, max_bits + 4)) for p in range(max_bits + 4)]
    return [sum(chosen) for chosen in combinations(parts, 4)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _cells(fp: Column, max_bits: int) -> Column:
    # Per two-bit segment, the number of its bits that are set, in those two bits.
    low = fp.bitwiseAND(F.lit(0x5555555555555555))
    high = F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(0x5555555555555555))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(_signed(m))).alias("cell"))
        for i, m in enumerate(grid_masks(max_bits))]))


def _ball(fp: Column, radius: int) -> Column:
    """All values within ``radius`` bits of ``fp``."""
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return F.explode(F.transform(F.array(*[F.lit(_signed(x)) for x in flips]), lambda x: fp.bitwiseXOR(x)))


def fingerprint_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``max_bits`` of each other.

    ``max_bits`` must be even.  Two fingerprints differ in at most
    ``max_bits`` bits exactly when some value lies within half of that of
    both.  Linking all fingerprints around such a midpoint to the least of
    them keeps every connection with as many links as members, where pairs
    would be its square; at most 65 fingerprints lie around a midpoint for two bits.
    """
    if max_bits % 2 or max_bits < 2:
        raise ValueError("max_bits must be even and at least 2")
    cells = fps.select("fp", _cells(F.col("fp"), max_bits).alias("c")).select("fp", "c.*")
    shared = cells.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    near = cells.join(shared, ["grid", "cell"], "left_semi").select("fp").distinct()
    around = near.select("fp", _ball(F.col("fp"), max_bits // 2).alias("mid"))
    return (
        around.groupBy("mid").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row without its text, with ``fp``, ``component`` and ``component_id``.

    ``component_id`` is the least ``doc_id`` of the group that the row's
    fingerprint belongs to; rows with no near-duplicate are their own group.
    NULL and empty texts share fingerprint zero and are linked like any other.
    Rows with a NULL ``doc_id`` take part and never give a group its id;
    ``component``, the group's least fingerprint, is never NULL.
    """
    marked = stored(with_fingerprints(docs.drop("component", "component_id"), shingle), "fingerprints")
    fps = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    found = connected_components(fingerprint_links(fps, max_bits))
    grouped = fps.join(found, fps["fp"] == found["node"], "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))
    ids = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = grouped.join(ids, "component").select(F.col("fp").alias("__fp"), "component", "component_id")
    return marked.join(labels, marked["fp"] == labels["__fp"]).drop("__fp")
