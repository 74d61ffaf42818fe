"""Token counts of documents without encoding them.

The distinct words of a batch are inserted into a trie.  Every node stands for
a prefix and holds how that prefix is best cut into pieces, extended from the
nodes above it, so a prefix shared by thousands of words is worked out once.
The nodes where words end hold their token counts.

For a unigram model the best cut has the highest sum of scores.  In a BPE
model scores are only ranks and their sum means nothing; there the piece that
ends a prefix is the one that stays apart from the piece before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlake.llm.piece_encoding import (
    BATCH_CHARS, SPACE, Vocabulary, shared_file, slices, split_words, vocabulary)
from orderlake.llm.storage import trimmed

PIECE = ""  # key of the finished piece among the characters that continue it


class TokenCounter:
    """Counts the tokens of words under a SentencePiece vocabulary."""

    def __init__(self, vocab: Vocabulary, unigram: bool = False) -> None:
        self.root: dict = {}
        for text in vocab.score if unigram else vocab.texts:
            if text not in vocab.score:
                continue
            node = self.root
            for c in text:
                node = node.setdefault(c, {})
            node[PIECE] = text
        self.score = vocab.score if unigram else None
        self.unknown = min(vocab.score.values(), default=0.0) - 10.0  # of a character without a piece
        self.stay_two = cache(vocab.stay_two)

    def count_tokens(self, words: set[str]) -> dict[str, int]:
        """Tokens of each word; characters without a piece count their bytes.

        Words are inserted in sorted order, which walks the trie depth first,
        so only the branch of the current word is held.
        """
        root, score, stay_two, counts, last = self.root, self.score, self.stay_two, {}, ""
        # Per node of the branch: score, tokens and last piece of its prefix,
        # and the pieces begun above that may end below.
        branch = [(0.0, 0, "")]
        begun_at: list[list] = [[]]
        for word in sorted(words):
            depth, limit = 0, min(len(word), len(last))
            while depth < limit and word[depth] == last[depth]:
                depth += 1
            del branch[depth + 1:], begun_at[depth + 1:]
            for c in word[depth:]:
                best, begun = None, []
                for piece, start in (*begun_at[-1], (root, branch[-1])):
                    if (longer := piece.get(c)) is None:
                        continue
                    begun.append((longer, start))
                    if (text := longer.get(PIECE)) is None:
                        continue
                    if score is not None:
                        if best is None or start[0] + score[text] > best[0]:
                            best = (start[0] + score[text], start[1] + 1, text)
                    elif best is None and (not start[2] or stay_two(start[2], text)):
                        best = (0.0, start[1] + 1, text)
                if PIECE not in root.get(c, ()):
                    above = branch[-1]
                    if best is None or (score is not None and above[0] + self.unknown > best[0]):
                        best = (above[0] + self.unknown, above[1] + len(c.encode("utf-8", "surrogatepass")), "")
                branch.append(best)
                begun_at.append(begun)
            counts[word], last = branch[-1][1], word
        return counts


@cache
def token_counter(model_file: str, unigram: bool) -> TokenCounter:
    """The model's counter, built once per worker process."""
    return TokenCounter(vocabulary(model_file), unigram)


def count_batch(texts: list[str | None], counter: TokenCounter) -> list[int]:
    """Tokens of every text; NULL and empty texts have none."""
    words = [split_words(t) if t else [] for t in texts]
    counts = counter.count_tokens({SPACE + w for w in set().union(*words)})
    by_word = {w[1:]: n for w, n in counts.items()}
    return [sum(map(by_word.__getitem__, w)) for w in words]


def with_token_counts(docs: DataFrame, model_file: str, unigram: bool = False) -> DataFrame:
    """``n_tokens`` of each whole text beside every column but ``text``.

    ``unigram`` says that the model file holds a unigram model, not a BPE one.
    NULL and empty texts have 0 tokens.  A same-named column is replaced.
    """
    name, rest = shared_file(docs, model_file), docs.drop("text", "n_tokens")
    names = rest.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(SparkFiles.get(name), unigram)
        for batch in trimmed(batches):
            texts = batch.column("text")
            found = np.array([n for part in slices(texts, BATCH_CHARS)
                              for n in count_batch(texts[part].to_pylist(), counter)], dtype=np.int64)
            kept = {n: batch.column(n) for n in names}
            yield pa.RecordBatch.from_pydict(kept | {"n_tokens": pa.array(found)})

    return docs.select(*rest.columns, "text").mapInArrow(
        count, T.StructType([*rest.schema, T.StructField("n_tokens", T.LongType())]))
