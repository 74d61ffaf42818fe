"""SentencePiece encoding and decoding of whole tables.

A batch of texts is encoded at once.  Its distinct words are joined into one
string whose suffixes are sorted; a binary search then gives every vocabulary
piece the range of suffixes that start with it, hence all its occurrences in
the batch.  These are edges over the string's positions.  Sorted by position
and relaxed in that order, they leave for each position the one piece that
ends there in the encoding of the text before it.

The vocabulary is a SentencePiece BPE model.  Its encoding is the only way to
cut a text in which every two neighbouring pieces stay apart when merged by
themselves, so an edge is relaxed when its piece keeps apart from the piece
before it.  The results equal the SentencePiece library's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlake.llm.storage import trimmed

SPACE = "▁"
BATCH_CHARS = 1_000_000  # characters encoded at once; bounds a worker's memory
# Private-use characters that stand for the 256 bytes of what the vocabulary lacks.
_BYTE = [chr(0x10FF00 - 256 + b) for b in range(256)]
_WORD = re.compile(" +[^ ]*")


class Vocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.bytes_of = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode()
                         for i, p in enumerate(self.pieces)]
        self.score: dict[str, float] = {}
        ids, texts = [], []
        for i, p in enumerate(self.pieces):
            if model.is_byte(i):
                value = int(p[3:5], 16)
                self.bytes_of[i] = bytes([value])
                ids.append(i)
                texts.append(_BYTE[value])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.score[p] = model.get_score(i)
                ids.append(i)
                texts.append(p)
        self.unknown = {i for i in range(n) if model.is_unknown(i)}
        # Pieces that merging never builds are never part of an encoding.
        whole = [k for k, t in enumerate(texts) if len(t) == 1 or len(self.merged(t)) == 1]
        self.ids = np.array([ids[k] for k in whole], dtype=np.int32)
        self.texts = [texts[k] for k in whole]
        self.letters = spelled(self.texts)
        self.lengths = np.array([len(t) for t in self.texts], dtype=np.int32)
        self.known_chars = {c for c in self.score if len(c) == 1}
        self._pairs = np.empty(0, dtype=np.int64)
        self._apart = np.empty(0, dtype=bool)

    def merged(self, text: str) -> list[str]:
        """``text`` merged pair by pair, the best-scored piece first, then the leftmost."""
        none, score = float("-inf"), self.score.get
        parts = list(text)
        joins = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > none:
            i = joins.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(joins):
                joins[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def keep_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two pieces (by index; -1: start of text) stay two when merged together."""
        pairs, back = np.unique(left.astype(np.int64) * len(self.texts) + right, return_inverse=True)
        at = np.searchsorted(self._pairs, pairs)
        known = at < len(self._pairs)
        known[known] = self._pairs[at[known]] == pairs[known]
        if not known.all():
            fresh = pairs[~known]
            apart = np.fromiter(map(self._is_apart, fresh.tolist()), dtype=bool, count=len(fresh))
            self._pairs = np.insert(self._pairs, at[~known], fresh)
            self._apart = np.insert(self._apart, at[~known], apart)
            at = np.searchsorted(self._pairs, pairs)
        return self._apart[at][back]

    def _is_apart(self, pair: int) -> bool:
        left, right = divmod(pair, len(self.texts))
        if left < 0:
            return True
        return self.stay_two(self.texts[left], self.texts[right])

    def stay_two(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` by itself gives these two pieces."""
        return self.merged(a + b) == [a, b]


@cache
def vocabulary(model_file: str) -> Vocabulary:
    """The model's vocabulary, read once per worker process."""
    return Vocabulary(model_file)


def _packed(codes: np.ndarray, n: int, per: int, bits: int) -> np.ndarray:
    """``per`` codes from each of the first ``n`` positions on, as one integer each."""
    key = np.zeros((n, *codes.shape[1:]), dtype=np.int64)
    for k in range(per):
        key <<= bits
        key |= codes[k:k + n]
    return key


def spelled(pieces: list[str]) -> np.ndarray:
    """The code points of every piece, one row each, filled up with zeros."""
    width = max(map(len, pieces), default=0)
    joined = "".join(p.ljust(width, "\0") for p in pieces)
    return np.frombuffer(joined.encode("utf-32-le"), dtype=np.int32).reshape(len(pieces), width)


def occurrences(text: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places (position, piece index) where a :func:`spelled` piece occurs in an array of code points.

    Suffixes are sorted by as many characters as fit one integer.  That gives
    every piece its range of suffixes; what a longer piece has beyond them is
    compared at each suffix of its range.
    """
    longest = pieces.shape[1]
    code = np.zeros(0x110001, dtype=np.int32)  # by code point; 0: in no piece
    code[text] = 1
    shared = np.zeros(len(code), dtype=bool)
    shared[pieces] = True
    shared[0] = False
    used = np.flatnonzero(shared & (code > 0))
    code[:] = 0
    code[used] = np.arange(1, len(used) + 1)
    bits = len(used).bit_length()
    per = min(62 // max(bits, 1), max(longest, 1))
    codes = np.concatenate([code[text], np.zeros(longest + per, dtype=np.int32)])
    key = _packed(codes, len(text), per, bits)
    order = np.argsort(key).astype(np.int32)
    key = key[order]

    rows = code[pieces]
    here = np.flatnonzero(((rows > 0) | (pieces == 0)).all(axis=1)).astype(np.int32)
    rows = rows[here]
    sizes = (rows > 0).sum(axis=1)
    low = _packed(np.pad(rows, ((0, 0), (0, max(per - longest, 0)))).T, 1, per, bits)[0]
    room = bits * np.maximum(per - sizes, 0)
    first = np.searchsorted(key, low)
    counts = np.searchsorted(key, low + (np.int64(1) << room)) - first
    rank = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    start, which = order[rank], np.repeat(here, counts)
    if longest > per:
        at = np.repeat(np.arange(len(here)), counts)
        long = np.flatnonzero((sizes > per)[at])
        wanted = rows[at[long], per:]
        found = codes[start[long][:, None] + np.arange(per, longest)]
        wrong = ((wanted != found) & (wanted > 0)).any(axis=1)
        start, which = np.delete(start, long[wrong]), np.delete(which, long[wrong])
    return start, which


def encode_words(words: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and where each word's ids start (with the end)."""
    missing = set().union(*words) - vocab.known_chars
    table = str.maketrans({c: "".join(_BYTE[b] for b in c.encode("utf-8", "surrogatepass")) for c in missing})
    if missing:
        words = [w if missing.isdisjoint(w) else w.translate(table) for w in words]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    first = np.cumsum(lengths + 1) - lengths - 1
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype=np.uint32)
    start, piece = occurrences(text, vocab.letters)

    longest = int(lengths.max(initial=0))
    inside = (np.arange(len(text)) - np.repeat(first, lengths + 1)).astype(np.uint16 if longest < 1 << 16 else np.int64)
    offset = inside[start]
    order = np.argsort(offset, kind="stable")
    start, piece = start[order], piece[order]
    steps = np.concatenate([[0], np.cumsum(np.bincount(offset, minlength=longest))])
    ending = np.full(len(text) + 1, -2, dtype=np.int32)  # the piece that ends before each position
    count = np.zeros(len(text) + 1, dtype=np.int32)
    ending[first] = -1
    for low, high in zip(steps, steps[1:]):
        at, p = start[low:high], piece[low:high]
        open_ = ending[at] > -2
        at, p = at[open_], p[open_]
        good = vocab.keep_apart(ending[at], p)
        at, p = at[good], p[good]
        ending[at + vocab.lengths[p]] = p
        count[at + vocab.lengths[p]] = count[at] + 1

    at = first + lengths
    bounds = np.concatenate([[0], np.cumsum(count[at])])
    ids, slot = np.empty(bounds[-1], dtype=np.int32), bounds[1:] - 1
    while len(at):  # read every word's pieces back from its end
        last = ending[at]
        ids[slot] = vocab.ids[last]
        at, slot = at - vocab.lengths[last], slot - 1
        left = ending[at] >= 0
        at, slot = at[left], slot[left]
    return ids, bounds


def split_words(text: str) -> list[str]:
    """Words with the spaces before them, less the first space.

    No piece holds a space after another character, so words are encoded
    apart.  The text counts as having one more space in front.
    """
    marked = text.replace(SPACE, " ")
    if "  " in marked or marked[0] == " " or marked[-1] == " ":
        return [w[1:].replace(" ", SPACE) for w in _WORD.findall(" " + marked)]
    return marked.split(" ")


def encode_texts(texts: list[str | None], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and where each text's ids start (with the end).

    As the library does, a text gets a leading space and its spaces become
    part of the pieces.  NULL and empty texts have no ids.
    """
    words, ends = [], [0]
    for text in texts:
        if text:
            words += split_words(text)
        ends.append(len(words))
    distinct = list(dict.fromkeys(words))
    if not distinct:
        return np.empty(0, dtype=np.int32), np.zeros(len(ends), dtype=np.int64)
    ids, bounds = encode_words([SPACE + w for w in distinct], vocab)
    number = dict(zip(distinct, range(len(distinct))))
    use = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    sizes = np.diff(bounds)[use]
    total = np.concatenate([[0], np.cumsum(sizes)])
    flat = ids[np.arange(total[-1]) + np.repeat(bounds[use] - total[:-1], sizes)]
    return flat, total[ends]


def decode_ids(ids: pa.ListArray, vocab: Vocabulary) -> list[str]:
    """The text of every list of ids, without the leading space that encoding adds."""
    pieces = pa.array(vocab.bytes_of, pa.binary()).take(ids.flatten())
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, pieces), b"")
    return [data.removeprefix(b" ").decode("utf-8", "replace") for data in joined.to_pylist()]


def slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Cut a column of texts into stretches of at most ``limit`` characters, or one text."""
    first = size = 0
    for i, length in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
        if size and size + length > limit:
            yield slice(first, i)
            first, size = i, 0
        size += length
    yield slice(first, len(texts))


def shared_file(df: DataFrame, path: str) -> str:
    """Ship a local file to every executor; return the name to open it by there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def with_piece_ids(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the SentencePiece encoding of each whole text, to every row.

    NULL and empty texts get an empty list.  A same-named column is replaced.
    """
    name, rest = shared_file(docs, model_file), docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(SparkFiles.get(name))
        for batch in trimmed(batches):
            for part in slices(batch.column("text"), BATCH_CHARS):
                rows = batch.slice(part.start, part.stop - part.start)
                ids, ends = encode_texts(rows.column("text").to_pylist(), vocab)
                kept = {n: rows.column(i) for i, n in enumerate(rows.schema.names)}
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_pydict(kept | {"ids": lists})

    return rest.mapInArrow(encode, T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def with_decoded_text(encoded: DataFrame, model_file: str, column: str = "decoded") -> DataFrame:
    """Add the text that each row's ``ids`` stand for as ``column``.

    Empty and NULL lists give an empty text.  A same-named column is replaced.
    """
    name, rest = shared_file(encoded, model_file), encoded.drop(column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(SparkFiles.get(name))
        for batch in trimmed(batches):
            texts = decode_ids(batch.column("ids"), vocab)
            kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            yield pa.RecordBatch.from_pydict(kept | {column: pa.array(texts, pa.string())})

    return rest.mapInArrow(decode, T.StructType([*rest.schema, T.StructField(column, T.StringType())]))
