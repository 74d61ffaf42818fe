"""Benchmark windows against a search of every window in every document."""

import random
import re

import pytest

from orderlake.llm import decontamination
from orderlake.llm.decontamination import WINDOW, with_benchmark_hits

DOCS, ITEMS = "doc_id long, text string, items string, n_words string", "item_id long, text string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item, content in items:
        w = words(content)
        size = min(WINDOW, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == w[i:i + size]:
                    hit.update(range(at, at + size))
                    found |= {str(item)} - {"None"}
    return len(doc), hit, sorted(found)


def tables():
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choice(["the", "Of", "and", "ñu", "x1", "日本"]) + rng.choice([" ", ", ", ".\n", "-"])
                              for _ in range(n))
    items = [(i, prose(rng.choice([4, 9, 10, 11, 40]))) for i in range(20, 32)]
    items += [(1, "Rare"), (2, "the rare"), (3, items[0][1]), (3, "one more text of item three"), (4, None), (5, "?!"),
              (None, "an item that has no name at all but twelve words"), items[1], (6, "la " * 30), (10, prose(60))]
    docs = [(i, prose(30) + (rng.choice(items)[1] or "") + prose(20)) for i in range(60)]
    cut = words(items[-1][1])
    docs += [(100, " ".join(cut[:WINDOW - 1])), (101, " ".join(cut[5:5 + WINDOW])), (102, "so rare!"), (103, None), (104, ""),
             (105, "la " * 5000), (106, "AN ITEM that has no name at all but twelve words"), (102, "so rare!")]
    return docs, items


@pytest.mark.parametrize("part_words", [decontamination.PART_WORDS, 60])
def test_same_words_as_a_full_search(spark, monkeypatch, part_words):
    monkeypatch.setattr(decontamination, "CANDIDATES", 50)
    docs, items = tables()
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in docs], DOCS)
    got = with_benchmark_hits(df, spark.createDataFrame(items, ITEMS), part_words).collect()
    assert len(got) == len(docs)
    want = {i: expected(t, items) for i, t in docs}
    for r in got:
        n, hit, found = want[r["doc_id"]]
        covered = {w for h in r["hits"] for w in range(h["start"], h["end"])}
        assert (r["n_words"], covered, r["items"]) == (n, hit, found), r["doc_id"]
        assert all(a["end"] < b["start"] for a, b in zip(r["hits"], r["hits"][1:]))


def test_long_items_are_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 12)
    item = " ".join(f"w{i}" for i in range(50))
    docs = [(i, " ".join(f"w{j}" for j in range(i, i + WINDOW)), "", "") for i in range(41)]
    got = with_benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, item)], ITEMS))
    assert got.where("items = array('7')").count() == 41


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert with_benchmark_hits(docs.limit(0), items).count() == 0
    row = with_benchmark_hits(docs, items.limit(0)).first()
    assert (row["n_words"], row["hits"], row["items"]) == (2, [], [])
