"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from orderlake.llm.collocations import _packed, _unpacked, phrase_collocations

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, max_words=3, min_count=10, inside=50, most=2000):
    counts, totals, out = {}, Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.setdefault(lang, Counter()).update(zip(*(words[i:] for i in range(k))))
    for lang, f in counts.items():
        rows = []
        frequent = [p for p in f if len(p) > 1 and f[p] >= min_count]
        for p in frequent:
            if any(len(q) > len(p) and 100 * f[q] >= inside * f[p]
                   and p in [q[i:i + len(p)] for i in range(len(q) - len(p) + 1)] for q in frequent):
                continue
            cuts = [(1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["New", "york", "é", "È", "\x1f", "日本"]
    docs = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(60))
        docs.append((rng.choice(["en", "en", "de", None, "und", ""]), text + "New york city" * (i % 3)))
    once = "never seen twice " + " ".join(f"x{i}" for i in range(300))
    return docs + [("en", None), ("en", ""), (None, "..."), ("fr", once), docs[0], docs[0], ("de", "a b " * 9000)]


def rows(found):
    return sorted(tuple(r) for r in found.collect())


def test_same_phrases_as_a_plain_count(spark):
    docs = corpus()
    df = spark.createDataFrame([(i, lang, text, "clash", 1) for i, (lang, text) in enumerate(docs)], SCHEMA)
    got = phrase_collocations(df)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert rows(got) == expected(docs)
    assert rows(phrase_collocations(df, max_words=4, min_count=3, most=20)) == expected(docs, 4, 3, most=20)


def test_counts_beyond_64_bit_products_stay_exact(spark):
    docs = [("en", "again and." * 2_100_000)]  # a * a * 1,000,000 passes 2 ** 63
    df = spark.createDataFrame([(1, *docs[0], "", 0)], SCHEMA)
    best = phrase_collocations(df, max_words=2).first()
    assert (best["phrase"], best["a"], best["score"]) == ("again and", 2_100_000, 1_000_000)


def test_hashes_are_packed_by_their_first_bits():
    hashes = np.random.default_rng(3).integers(0, 2**64, 50_000, dtype=np.uint64)
    packs = _packed(np.concatenate([hashes, np.repeat(hashes[:5], 20)]), 10)
    assert packs.num_rows <= 4096  # rows to shuffle, however many hashes
    found, n = np.unique(_unpacked(packs.column("hashes").to_pylist()), return_counts=True)
    assert set(found) == set(hashes & np.uint64(2**48 - 1))
    assert sorted(n)[-6:] == [1, 10, 10, 10, 10, 10]


def test_empty_table(spark):
    assert phrase_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
