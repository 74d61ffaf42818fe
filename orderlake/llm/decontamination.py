"""Benchmark passages in training documents, found word for word.

Every window of ``WINDOW`` consecutive words of a benchmark item is looked for.
A document that holds a window holds all of its shingles, so one shingle per
window is enough to find it: the rarest one, counted over all documents.  Where
that shingle occurs, its place in the window tells where the window would begin
and end; a candidate that fits into the document is compared word by word.

The benchmark is cut into parts of bounded size.  Each part is sent to all tasks
and marks what it finds in the documents, which are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.storage import stored, stretches, trimmed

WINDOW = 10  # words; a shorter item is one window
SHINGLE = 3  # words
PIECE_WORDS = 20_000  # of an item in one row
PART_WORDS = 500_000  # of the benchmark searched at once, about 3 MB of text
BATCH_BYTES = 8_000_000  # of documents held in a worker
CANDIDATES = 200_000  # compared at once

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_PLAIN).split()


def _shingles(ids: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` word ids along the last axis."""
    n = ids.shape[-1] - size + 1
    key = np.full(ids.shape[:-1] + (max(n, 0),), size, dtype=np.uint64)
    for i in range(size if n > 0 else 0):
        key = key * _ODD + ids[..., i:i + n].astype(np.uint64)
        key ^= key >> np.uint64(29)
    return key


class Windows:
    """Distinct windows of benchmark items, to be found by one shingle each."""

    def __init__(self, items: list[str | None], texts: list[str]) -> None:
        words = [t.encode().split(b" ") for t in texts]
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws), 1)}
        rows, owners = [np.empty((0, WINDOW), dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for owner, ws in enumerate(words):
            ids = np.array([self.ids[w] for w in ws] + [0] * max(0, WINDOW - len(ws)))
            rows.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW))
            owners.append(np.full(len(rows[-1]), owner))
        self.words, window = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.length = np.count_nonzero(self.words, axis=1)
        names = np.array([i or "" for i in items], dtype=object)
        named = np.array([i is not None for i in items], dtype=bool)
        owner = np.concatenate(owners)
        pairs = sorted({(w, names[o]) for w, o in zip(window.ravel().tolist(), owner.tolist()) if named[o]})
        self.items = np.array([i for _, i in pairs], dtype=object)
        self.first_item = np.searchsorted(np.array([w for w, _ in pairs], dtype=np.int64), np.arange(len(self.words) + 1))
        # One row of shingles per window; places past its end are marked as such.
        self.sizes = sorted(set(np.minimum(self.length, SHINGLE).tolist()))
        self.keys = np.zeros((len(self.words), WINDOW), dtype=np.uint64)
        self.usable = np.zeros(self.keys.shape, dtype=bool)
        for size in self.sizes:
            of = np.minimum(self.length, SHINGLE) == size
            keys = _shingles(self.words[of], size)
            self.keys[of, :keys.shape[1]] = keys
            self.usable[of, :keys.shape[1]] = np.arange(keys.shape[1]) <= (self.length[of] - size)[:, None]
        self.shingles = np.unique(self.keys[self.usable])

    def choose(self, counts: np.ndarray) -> None:
        """Search every window by its shingle of the least count, the first of several."""
        n = np.where(self.usable, counts[np.minimum(np.searchsorted(self.shingles, self.keys), max(len(counts) - 1, 0))]
                     if len(counts) else 0, np.iinfo(np.int64).max)
        self.offset = n.argmin(axis=1)
        prefix = self.keys[np.arange(len(n)), self.offset]
        self.window = np.argsort(prefix, kind="stable")
        self.prefix = prefix[self.window]

    def ids_of(self, words: list[bytes]) -> np.ndarray:
        """The words' ids; 0 for those that no item holds."""
        return np.fromiter((self.ids.get(w, 0) for w in words), dtype=np.int64, count=len(words))

    def places(self, ids: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the text has a shingle of the sorted ``table``, and its first place there."""
        at, found = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for size in self.sizes if len(table) else []:
            known = np.flatnonzero(np.convolve(ids > 0, np.ones(size), "valid") == size) if len(ids) >= size else at[0]
            keys = _shingles(ids, size)[known] if len(known) else np.empty(0, dtype=np.uint64)
            place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
            same = table[place] == keys
            at.append(known[same])
            found.append(place[same])
        return np.concatenate(at), np.concatenate(found)

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of every window that the text holds."""
        at, first = self.places(ids, self.prefix)
        n = np.searchsorted(self.prefix, self.prefix[first], "right") - first
        padded, found = np.append(ids, np.zeros(WINDOW, dtype=np.int64)), []
        for part in stretches(n.tolist(), CANDIDATES):
            m = n[part]
            window = self.window[np.repeat(first[part] - np.cumsum(m) + m, m) + np.arange(m.sum())]
            start = np.repeat(at[part], m) - self.offset[window]
            fits = (start >= 0) & (start + self.length[window] <= len(ids))
            start, window = start[fits], window[fits]
            want = self.words[window]
            same = ((padded[start[:, None] + np.arange(WINDOW)] == want) | (want == 0)).all(axis=1)
            found.append((start[same], window[same]))
        if not found:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def items_of(self, windows: np.ndarray) -> set[str]:
        return {i for w in np.unique(windows) for i in self.items[self.first_item[w]:self.first_item[w + 1]]}


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items as plain words; long ones in pieces that share all but one word of a window."""
    step = PIECE_WORDS - WINDOW + 1
    for batch in batches:
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
            words = words_of(text)
            pieces = [words[i:i + PIECE_WORDS] for i in range(0, max(len(words) - WINDOW + 1, min(len(words), 1)), step)]
            yield pa.RecordBatch.from_pydict({
                "item": pa.array([item] * len(pieces), pa.string()), "n": pa.array(map(len, pieces), pa.int64()),
                "words": pa.array([b" ".join(p) for p in pieces], pa.binary()).cast(pa.string())})


def _word_lists(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    texts = batch.column("__utf8")
    for part in stretches(pc.binary_length(texts).to_pylist(), BATCH_BYTES):
        yield batch.slice(part.start, part.stop - part.start), [words_of(t) for t in texts[part].to_pylist()]


def _shingle_counts(texts: DataFrame, windows: Windows) -> np.ndarray:
    """How often each shingle of the benchmark part occurs in all documents."""
    shared = texts.sparkSession.sparkContext.broadcast(windows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        total = np.zeros(len(w.shingles), dtype=np.int64)
        for batch in trimmed(batches):
            for _, docs in _word_lists(batch):
                for words in docs:
                    np.add.at(total, w.places(w.ids_of(words), w.shingles)[1], 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "n": total[at]})

    counted = texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(windows.shingles), dtype=np.int64)
    counts[counted["at"].to_numpy()] = counted["n"].to_numpy()
    return counts


def _merged(hits: list[dict]) -> list[dict]:
    out: list[dict] = []
    for h in sorted(hits, key=lambda h: h["start"]):
        if out and h["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], h["end"])
        else:
            out.append(dict(h))
    return out


def _marked(docs: DataFrame, windows: Windows) -> DataFrame:
    """Add what one part of the benchmark finds to ``n_words``, ``hits`` and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    schema, kept = docs.schema, [c for c in docs.columns if c not in ("n_words", "hits", "items")]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in trimmed(batches):
            for rows, texts in _word_lists(batch):
                hits, items = rows.column("hits").to_pylist(), rows.column("items").to_pylist()
                for i, words in enumerate(texts):
                    start, window = w.search(w.ids_of(words))
                    if len(start):
                        new = [{"start": a, "end": b} for a, b in zip(start.tolist(), (start + w.length[window]).tolist())]
                        hits[i], items[i] = _merged(hits[i] + new), sorted({*items[i], *w.items_of(window)})
                yield pa.RecordBatch.from_pydict({c: rows.column(c) for c in kept} | {
                    "n_words": pa.array(map(len, texts), pa.int64()),
                    "hits": pa.array(hits, ranges), "items": pa.array(items, pa.list_(pa.string()))})

    return docs.select(*kept, "n_words", "hits", "items").mapInArrow(
        mark, T.StructType([schema[c] for c in [*kept, "n_words", "hits", "items"]]))


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Words of every document that belong to a window of a benchmark item.

    Takes ``docs(text, ...)`` and ``benchmark(item_id, text)``.  Adds ``n_words``,
    ``hits`` (ranges of words, merged, the end exclusive) and ``items`` (the ids, as sorted
    text, of items with a window in the document), and drops ``text``; same-named columns are
    replaced.  NULL and empty texts have no words and an item without words has no
    window.  An item without an id marks words but is not listed.  Repeated items and
    documents are treated alike.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    pieces = stored(items.mapInArrow(_pieces, "item string, n long, words string"), "benchmark")
    parts = max(1, math.ceil((pieces.agg(F.sum("n")).first()[0] or 0) / part_words))
    rest = docs.drop("n_words", "hits", "items", "text").columns
    text = F.col("text").cast("binary").alias("__utf8")
    marked = docs.select(*rest, text, F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<struct<start:long,end:long>>").alias("hits"),
                         F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        of = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).toArrow()
        windows = Windows(of["item"].to_pylist(), of["words"].to_pylist())
        windows.choose(_shingle_counts(docs.select(text), windows))
        marked = _marked(marked, windows)
    return marked.drop("__utf8")
