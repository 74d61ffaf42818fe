"""Encoding and token counts against the SentencePiece library, and the way back."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.piece_encoding import decode_ids, encode_texts, vocabulary, with_decoded_text, with_piece_ids
from orderlake.llm.queries import piece_model
from orderlake.llm.token_counts import count_batch, token_counter, with_token_counts

TEXTS = ["", " ", "a", "  two  spaces ", "x" * 300, " " * 50, "tab\tand\r\nline", "zażółć gęślą jaźń", "中文字符 🤖",
         "\x00 nul", "<s> </s> <unk> <0x0A>", "\U0010fe41 private", "The quick brown fox, it's 12.5% off!", "ü" * 40]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model())


def check(texts, library):
    vocab = vocabulary(piece_model())
    ids, ends = encode_texts(texts, vocab)
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == (library.encode(text) if text else [])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
    assert decode_ids(lists, vocab) == [(text or "").replace("▁", " ") for text in texts]
    assert count_batch(texts, token_counter(piece_model(), False)) == [b - a for a, b in zip(ends, ends[1:])]


def test_same_ids_as_the_library(library, data_dir):
    import pyarrow.parquet as pq
    texts = pq.read_table(os.path.join(data_dir, "sf0.001", "documents.parquet"), columns=["text"])["text"].to_pylist()
    check([*TEXTS, None, "▁▁ ▁", *texts], library)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="the anidg  \n.,é中▁0\U0001f916", max_size=60), max_size=8))
def test_any_text(library, texts):
    check(texts, library)


def test_unigram_counts_follow_the_best_sum_of_scores():
    counter, score = token_counter(piece_model(), True), vocabulary(piece_model()).score
    rng = random.Random(1)
    words = {"▁" + "".join(rng.choice(["th", "e", "in", "on", "r", "q"]) for _ in range(rng.randrange(1, 9)))
             for _ in range(300)}
    for word, n in counter.count_tokens(words).items():
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[i][0] + score[word[i:end]], best[i][1] + 1)
                            for i in range(end) if word[i:end] in score))
        ties = {b for b in [best[-1][1]]}
        assert n in ties, word


def test_tables(spark, library):
    rows = [(i, t, i) for i, t in enumerate([*TEXTS, None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    back = with_decoded_text(with_piece_ids(df, piece_model()), piece_model()).collect()
    assert {r["doc_id"]: r["decoded"] for r in back} == {i: t or "" for i, t, _ in rows}
    counts = {r["doc_id"]: r["n_tokens"] for r in with_token_counts(df, piece_model()).collect()}
    assert counts == {r["doc_id"]: len(r["ids"]) for r in back}
    assert with_token_counts(df.limit(0), piece_model()).count() == with_piece_ids(df.limit(0), piece_model()).count() == 0
