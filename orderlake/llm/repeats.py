"""Passages that occur more than once in a corpus, found and removed.

A passage counts as repeated where the longest string that starts there and
also starts elsewhere (earlier or later, the longest previous factor and its
mirror) has at least ``MIN_BYTES`` bytes.  Only that threshold matters, so
suffixes are ordered by a hash of their first ``MIN_BYTES`` bytes: equal
beginnings become neighbours, and the least position among them is the first
copy.

Such an order of all suffixes would not fit any machine.  Anchors split the
work: in every window of ``MIN_BYTES`` bytes the 128-byte string with the least
hash is its anchor, so equal windows have equal anchors at the same offset, and
only texts around the same anchor need to be compared.  Most anchors occur
once and are done with.  Where the whole surroundings of an anchor recur they
are repeated as a whole.  Only the edges of repeated passages are left to be
ordered byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored

MIN_BYTES = 400
GRAM = 128  # bytes of an anchor
REACH = MIN_BYTES - GRAM  # how far a window can start before its anchor
TASK_CONTEXTS = 10_000  # surroundings of anchors compared by one task, on average
MOST_CONTEXTS = 50_000  # of one anchor; beyond that its windows are counted one by one
_POSITIONS = 1 << 20
_POSITION_BITS = np.uint64(_POSITIONS - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    h = left * _ODD[0]
    h ^= right + (left >> np.uint64(29))
    h *= _ODD[1]
    h ^= h >> np.uint64(32)
    return h


def _hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of every substring of ``length`` (8 or more) bytes."""
    h, size = np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,)), 8
    while size < length:
        step = min(size, length - size)
        h, size = _joined(h[:-step], h[step:]), size + step
    return h


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the anchors of all windows of ``MIN_BYTES`` bytes."""
    if len(data) < MIN_BYTES:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    grams, width, found = _hashes(data, GRAM), REACH + 1, []
    for first in range(0, len(grams) - REACH, _POSITIONS - REACH):
        part = grams[first:first + _POSITIONS]
        # Hash and position in one number: the least hash, then the leftmost.
        rank = (part & ~_POSITION_BITS) | np.arange(len(part), dtype=np.uint64)
        padded = np.full(-(-len(rank) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[:len(rank)] = rank
        rows = padded.reshape(-1, width)
        upto = np.minimum.accumulate(rows, axis=1).ravel()[REACH:len(rank)]
        onwards = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:len(rank) - REACH]
        found.append(np.unique(np.minimum(upto, onwards) & _POSITION_BITS).astype(np.int64) + first)
    at = np.unique(np.concatenate(found))
    return at, grams[at]


def _windows(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context number, start in it, and hash of every window of ``MIN_BYTES`` bytes."""
    which, starts, hashes = [], [], []
    for i, context in enumerate(contexts):
        h = _hashes(context, MIN_BYTES)
        hashes.append(h)
        starts.append(np.arange(len(h), dtype=np.int32))
        which.append(np.full(len(h), i, dtype=np.int32))
    return tuple(np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in (which, starts, hashes))


def _runs(which: np.ndarray, start: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Merge consecutive windows: (context, first byte, end byte)."""
    new = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    for a, b in zip(new, np.append(new[1:], len(which))):
        yield int(which[a]), int(start[a]), int(start[b - 1]) + MIN_BYTES


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, rows, ats, grams, contexts = [], [], [], [], []
        for doc, row, data in zip(*(batch.column(n).to_pylist() for n in ("doc", "row", "data"))):
            at, gram = anchors(data)
            docs.append(np.full(len(at), doc, dtype=np.int64))
            rows.append(np.full(len(at), row, dtype=np.int64))
            ats.append(at)
            grams.append(gram)
            contexts += [xxhash.xxh3_64_intdigest(data[max(0, p - REACH):p + MIN_BYTES]) for p in at.tolist()]
        if docs:
            yield pa.RecordBatch.from_pydict({
                "doc": np.concatenate(docs), "row": np.concatenate(rows), "at": np.concatenate(ats),
                "gram": np.concatenate(grams).view(np.int64),
                "context": np.array(contexts, dtype=np.uint64).view(np.int64)})


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, row, data, wanted in zip(*(batch.column(n).to_pylist() for n in ("doc", "row", "data", "wanted"))):
            firsts = [max(0, w["at"] - REACH) for w in wanted]
            yield pa.RecordBatch.from_pydict({
                "doc": pa.array([doc] * len(wanted), pa.int64()), "row": pa.array([row] * len(wanted), pa.int64()),
                "first": pa.array(firsts, pa.int64()), "task": pa.array([w["task"] for w in wanted], pa.int64()),
                "bytes": pa.array([data[a:w["at"] + MIN_BYTES] for a, w in zip(firsts, wanted)], pa.binary())})


def _repeated_in(table: pa.Table, keep_first: bool) -> pa.Table:
    """Repeated byte ranges among the contexts of one task."""
    order = [("doc", "ascending"), ("row", "ascending"), ("first", "ascending")]
    table = table.sort_by(order)
    doc, row, first = (table[n].to_numpy() for n in ("doc", "row", "first"))
    number = np.cumsum((np.diff(doc, prepend=doc[:1]) != 0) | (np.diff(row, prepend=row[:1]) != 0))
    which, start, hashes = _windows(table["bytes"].to_pylist())
    place = (number[which] << 40) + first[which] + start  # the same for a window seen from two anchors
    order = np.argsort(hashes)
    ordered = hashes[order]
    group = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]) != 0)
    sizes = np.diff(np.append(group, len(order)))
    least = np.repeat(np.minimum.reduceat(place[order], group), sizes) if len(order) else place
    if keep_first:
        repeated = place[order] != least
    else:
        repeated = np.repeat(np.maximum.reduceat(place[order], group), sizes) != least if len(order) else place > 0
    hit = np.sort(order[repeated])
    runs = list(_runs(which[hit], start[hit]))
    at = np.array([c for c, _, _ in runs], dtype=np.int64)
    return pa.table({
        "doc": doc[at], "row": row[at],
        "start": first[at] + np.array([a for _, a, _ in runs], dtype=np.int64),
        "end": first[at] + np.array([b for _, _, b in runs], dtype=np.int64)})


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        which, start, hashes = _windows(batch.column("bytes").to_pylist())
        if len(which):
            doc, row, first = (batch.column(n).to_numpy()[which] for n in ("doc", "row", "first"))
            yield pa.RecordBatch.from_pydict(
                {"doc": doc, "row": row, "start": first + start, "hash": hashes.view(np.int64)})


def _merged(spans: list[dict], size: int) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for s in sorted((max(s["start"], 0), min(s["end"], size)) for s in spans or ()):
        if out and s[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s[1]))
        else:
            out.append(s)
    return out


def repeated_ranges(texts: DataFrame, keep_first: bool = False, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """Byte ranges ``(doc, row, start, end)`` of ``texts(doc, row, data, ...)`` that are repeated.

    Ranges may overlap and reach over the ends of a text.  With ``keep_first``
    the copy with the least (doc, row, position) is not among them.
    """
    found = stored(texts.select("doc", "row", "data").mapInArrow(
        _anchor_rows, "doc long, row long, at long, gram long, context long"), "repeats")
    place = F.struct("doc", "row", "at")
    contexts = found.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("p"))
    contexts = stored(contexts, "repeats")
    shared = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")

    # Surroundings that recur as a whole.
    whole = contexts.where("n > 1").select("gram", "context", "p")
    copies = found.join(whole, ["gram", "context"])
    if keep_first:
        copies = copies.where(place != F.col("p"))
    ranges = copies.select("doc", "row", (F.col("at") - REACH).alias("start"), (F.col("at") + MIN_BYTES).alias("end"))

    # Different surroundings of the same anchor: one of each is compared.
    open_ = contexts.join(shared, "gram")
    tasks = max(1, math.ceil(open_.count() / TASK_CONTEXTS))
    task = F.when(F.col("kinds") <= most_contexts, F.pmod("gram", F.lit(tasks))).otherwise(-1).cast("long")
    wanted = open_.groupBy(F.col("p.doc").alias("d"), F.col("p.row").alias("r")).agg(
        F.collect_list(F.struct(F.col("p.at").alias("at"), task.alias("task"))).alias("wanted"))
    # All columns stay, so that a caller who joins the ranges to the same table shuffles it once for both.
    cut = texts.join(wanted, (F.col("doc") == F.col("d")) & (F.col("row") == F.col("r"))).drop("d", "r").mapInArrow(
            _context_rows, "doc long, row long, first long, task long, bytes binary")
    columns = "doc long, row long, start long, end long"
    few = cut.where("task >= 0").groupBy("task").applyInArrow(lambda t: _repeated_in(t, keep_first), columns)
    ranges = ranges.union(few)
    if shared.where(F.col("kinds") > most_contexts).isEmpty():
        return ranges
    windows = stored(cut.where("task < 0").mapInArrow(
        _window_rows, "doc long, row long, start long, hash long").distinct(), "repeats")
    place = F.struct("doc", "row", "start")
    again = windows.groupBy("hash").agg(F.min(place).alias("p"), F.count(F.lit(1)).alias("n")).where("n > 1")
    many = windows.join(again, "hash")
    if keep_first:
        many = many.where(place != F.col("p"))
    return ranges.union(many.select("doc", "row", "start", (F.col("start") + MIN_BYTES).alias("end")))


def without_repeats(docs: DataFrame, keep_first: bool = False, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """Cut repeated passages of ``MIN_BYTES`` bytes or more out of every whole text.

    Adds ``spans``, the byte ranges removed (merged, in order), and ``kept``, the
    bytes that remain, and drops ``text``; same-named columns are replaced.
    By default every copy goes; with ``keep_first`` the one in the document
    with the least id stays.  Matches never cross documents.  NULL texts count as
    empty, and rows repeated whole count as copies of each other.
    """
    rest = docs.drop("text", "spans", "kept")
    names = rest.columns
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64("doc_id", "text").alias("row"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"), F.struct(*names).alias("rest"))
    ranges = repeated_ranges(texts, keep_first, most_contexts).groupBy(
        F.col("doc").alias("d"), F.col("row").alias("r")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = texts.join(ranges, (F.col("doc") == F.col("d")) & (F.col("row") == F.col("r")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for data, found in zip(batch.column("__data").to_pylist(), batch.column("__spans").to_pylist()):
                removed = _merged(found, len(data))
                edges = [0, *(x for s in removed for x in s), len(data)]
                spans.append([{"start": a, "end": b} for a, b in removed])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            columns = {n: batch.column(n) for n in names}
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_pydict(columns | {
                "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})

    schema = rest.withColumns({
        "spans": F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))),
        "kept": F.lit(b"")}).schema
    return joined.select("rest.*", F.col("data").alias("__data"), F.col("spans").alias("__spans")).mapInArrow(cut, schema)
