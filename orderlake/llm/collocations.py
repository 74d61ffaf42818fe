"""Phrases whose words keep company more often than their parts would alone.

Phrases are mined as relations, one length after the other.  The relation of a
length lists where its frequent phrases occur, sorted by piece of text and
position, and is kept in shared storage.  Merging it with the words that follow
right after gives the occurrences of longer phrases; these are grouped and
counted, and only those of frequent groups go on to the next length.

A row of the relation is a document, or some pieces of a long one: its words in
order, with ``END`` where a piece ends, how many they were at first (``n``), and a bit
for each word that begins a frequent phrase.  Position and piece are thus the place in the row, so the merge
reads neighbours and shuffles nothing.

Groups are first counted by hash, because most phrases are rare and six bytes are
all that has to be shuffled for them.  Hashes travel packed by their first bits, many to
a row, and each pack is sorted and counted as one array.  The hashes of frequent groups
go into a bit set of bounded size.  A chance match lets a rare phrase through; the exact count of what
remains drops it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.storage import stored, stretches, trimmed

END = "."  # no word holds this character
ROW_BYTES = 80_000  # after which the pieces of a document go on in another row
BATCH_BYTES = 2_000_000  # of text merged at once; bounds a worker's memory
PACK_BITS = 12  # first bits of a hash, which say in which pack it is counted
HELD_HASHES = 1 << 19  # that a task gathers before it packs them
MOST_BITS = 1 << 29  # of the set of frequent phrases: 64 MB
RANKERS = 64  # tasks that share the ranking of one language
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


def words_and_ends(text: bytes) -> bytes:
    """Lower-cased words of a UTF-8 text in order, with ``END`` after every piece."""
    words = text.translate(_PLAIN).replace(b".", b" . ") + b" ."
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    return words.strip(b" ")


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _ODD
    values = (values ^ (values >> np.uint64(27))) * _ODD
    return values ^ (values >> np.uint64(31))


def _word_hashes(words: pa.StringArray, seed: int) -> np.ndarray:
    """A hash of every word: the sum of one for each of its bytes and their places."""
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:words.offset + len(words) + 1]
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    starts = offsets[:-1] - offsets[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(offsets))
    return _mixed(np.add.reduceat(_mixed(data + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(seed >> 1)), starts))


class _Rows:
    """Some rows of the relation for one language, with all their words in one array."""

    def __init__(self, lang: str, n: pa.Array, texts: pa.Array, begins: list[bytes] | None) -> None:
        lists = pc.split_pattern(texts, " ")
        offsets = lists.offsets.to_numpy()
        self.lang, self.n, self.words, self.ends = lang, n, lists.flatten(), offsets[1:] - offsets[0]
        self.is_word = pc.not_equal(self.words, END).to_numpy(zero_copy_only=False)
        self.begins = self.is_word if begins is None else np.concatenate([
            np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n) for b, n in zip(begins, np.diff(offsets).tolist())])

    def starts(self, length: int) -> np.ndarray:
        """Where phrases of ``length`` words begin: two frequent ones, a word shorter, that follow each other."""
        starts = np.flatnonzero(self.begins)
        return starts if length == 1 else starts[self.begins[starts + 1] == 1]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """A hash of the language and the phrase at each start."""
        words = self.words.dictionary_encode()
        each = _word_hashes(words.dictionary, xxhash.xxh3_64_intdigest(self.lang))[words.indices.to_numpy()]
        found = each[starts]
        for i in range(1, length):
            found = _mixed(found) + each[starts + i]
        return found

    def phrases(self, starts: np.ndarray, length: int) -> pa.DictionaryArray:
        parts = [self.words.take(pa.array(starts + i)) for i in range(length)]
        return pc.binary_join_element_wise(*parts, " ").dictionary_encode()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation before anything is counted: every word begins a phrase."""
    for batch in trimmed(batches):
        for part in stretches(pc.binary_length(batch.column("text")).to_pylist(), BATCH_BYTES):
            langs, rows = [], []
            for lang, text in zip(batch.column("lang")[part].to_pylist(), batch.column("text")[part].to_pylist()):
                words, first = words_and_ends(text or b""), 0
                while first < len(words):
                    end = words.find(b" . ", first + ROW_BYTES)
                    end = len(words) if end < 0 else end + 2
                    langs.append(lang)
                    rows.append(words[first:end])
                    first = end + 1
            n = [r.count(b" ") + 1 - r.count(b".") for r in rows]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(langs, pa.string()), "n": pa.array(n, pa.int64()),
                "words": pa.array(rows, pa.binary()).cast(pa.string()), "begins": pa.nulls(len(rows), pa.binary())})


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[_Rows]:
    for batch in trimmed(batches):
        for lang in batch.column("lang").unique().to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            for part in stretches(pc.binary_length(rows.column("words")).to_pylist(), BATCH_BYTES):
                begins = rows.column("begins")[part].to_pylist()
                yield _Rows(lang, rows.column("n")[part], rows.column("words")[part], None if begins[0] is None else begins)


_RELATION = "lang string, n long, words string, begins binary"


def _packed(hashes: np.ndarray, most: int) -> pa.RecordBatch:
    """The last six bytes of the hashes by their first bits, each as often as it occurs but ``most`` times at most."""
    hashes, n = np.unique(hashes, return_counts=True)
    hashes = np.repeat(hashes, np.minimum(n, most))
    packs, first = np.unique(hashes >> np.uint64(64 - PACK_BITS), return_index=True)
    ends = (6 * np.append(first, len(hashes))).astype(np.int32)
    data = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
    return pa.RecordBatch.from_pydict({"pack": pa.array(packs.astype(np.int32)), "hashes": pa.Array.from_buffers(
        pa.binary(), len(packs), [None, pa.py_buffer(ends), pa.py_buffer(data)])})


def _unpacked(packs: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(packs), dtype=np.uint8).reshape(-1, 6)
    hashes = np.zeros((len(data), 8), dtype=np.uint8)
    hashes[:, :6] = data
    return hashes.view("<u8").ravel()


def _frequent_hashes(relation: DataFrame, length: int, min_count: int) -> Broadcast:
    """A bit set of the hashes of phrases that occur ``min_count`` times or more."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in _by_lang(batches):
            held.append(rows.hashes(rows.starts(length), length))
            size += len(held[-1])
            if size >= HELD_HASHES:
                yield _packed(np.concatenate(held), min_count)
                held, size = [], 0
        if size:
            yield _packed(np.concatenate(held), min_count)

    def count(packs: pa.Table) -> pa.Table:
        hashes = _unpacked(packs.column("hashes").to_pylist())
        hashes.sort()
        last = hashes[min_count - 1:]
        frequent = np.unique(last[last == hashes[:len(last)]])
        return pa.table({"hash": frequent.view(np.int64)})

    packs = relation.mapInArrow(pack, "pack int, hashes binary")
    frequent = stored(packs.groupBy("pack").applyInArrow(count, "hash long"), "phrases")
    bits = min(MOST_BITS, 1 << max(18, (16 * frequent.count()).bit_length()))
    bit = F.pmod("hash", F.lit(bits)) + 1
    packed = frequent.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    found = np.zeros((bits // 32768, 4096), dtype=np.uint8)
    for row in packed:
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return relation.sparkSession.sparkContext.broadcast(found.ravel())


def _semi_join(relation: DataFrame, frequent: Broadcast, length: int) -> DataFrame:
    """The relation of ``length`` words: occurrences of frequent phrases alone."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = frequent.value
        for rows in _by_lang(batches):
            starts = rows.starts(length)
            bit = rows.hashes(starts, length) & np.uint64(8 * len(members) - 1)
            starts = starts[(members[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            begins, used = np.zeros(len(rows.words), dtype=bool), np.zeros(len(rows.words), dtype=bool)
            begins[starts] = True
            for i in range(length):
                used[starts + i] = True
            ends = np.append(0, rows.ends)
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.if_else(pa.array(used), rows.words, END))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([rows.lang] * len(words), pa.string()), "n": rows.n, "words": pc.binary_join(words, " "),
                "begins": pa.array([np.packbits(begins[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    return relation.mapInArrow(keep, _RELATION)


def _counts(relation: DataFrame, length: int) -> DataFrame:
    """``(lang, phrase, count)`` of the phrases in the relation of ``length`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_lang(batches):
            phrases = rows.phrases(np.flatnonzero(rows.begins), length)
            n = np.bincount(phrases.indices.to_numpy(), minlength=len(phrases.dictionary))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([rows.lang] * len(n), pa.string()), "phrase": phrases.dictionary, "count": pa.array(n)})

    found = relation.mapInArrow(count, "lang string, phrase string, count long")
    return found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words with their counts, and all words counted by language.

    Returns ``(lang, phrase, words, count)`` for every phrase that occurs
    ``min_count`` times or more in ``docs(lang, text)``, and ``(lang, n)``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    relation, found = texts.mapInArrow(_texts, _RELATION), None
    for length in range(1, max_words + 1):
        relation = _semi_join(relation, _frequent_hashes(relation, length, min_count), length)
        if length < max_words:
            relation = stored(relation, "phrases")
        if length == 1:
            totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
        counts = _counts(relation, length).where(F.col("count") >= min_count)
        counts = stored(counts.select("lang", "phrase", F.lit(length).alias("words"), "count"), "phrases")
        found = counts if found is None else found.union(counts)
    return found, totals


def phrase_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, inside_percent: int = 50,
                        most: int = 2000) -> DataFrame:
    """The ``most`` phrases of every language whose words belong together most.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line breaks into
    pieces, and these at spaces and tabs into words.  A phrase of two to
    ``max_words`` words within a piece is a candidate if it occurs ``a`` >=
    ``min_count`` times.  A cut splits it into parts that occur ``l`` and ``r``
    times; its score is ``a * a / (l * r)`` in millionths, rounded down, at the
    cut where that is least (the first of these).  A candidate is dropped if a longer one holds
    its words and occurs at least ``inside_percent`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``, best first; ties go to the larger ``a``, then
    to the phrase first in UTF-8 order.  A NULL language counts as ``und``,
    a NULL text as empty, and repeated rows count as often as they occur.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count)
    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    long = phrases.where("words > 1")
    cuts = long.select("lang", "phrase", F.col("count").alias("a"), "words",
                       F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in ("left", "l"), ("right", "r"):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}  # products reach 38 digits
    scored = cuts.select("lang", "phrase", "a", "k", "l", "r", F.call_function(
        "div", exact["a"] * exact["a"] * 1_000_000, exact["l"] * exact["r"]).alias("score"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").select(
        "lang", "phrase", "count", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "phrase", "count", "size", F.explode(
        F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    inner = inner.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("count").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    # Ranked in shares first, so that no task sorts all phrases of a language.
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKERS))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
