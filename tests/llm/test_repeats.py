"""Removal of repeated passages against a table of all 400-byte strings."""

import random
from collections import defaultdict

import pytest

from orderlake.llm.repeats import MIN_BYTES, without_repeats

SCHEMA = "doc_id long, text string, spans string"


def removed_bytes(docs, keep_first=False):
    places = defaultdict(list)
    for doc, text in docs:
        for i in range(len(text) - MIN_BYTES + 1):
            places[text[i:i + MIN_BYTES]].append((doc, i))
    gone = {doc: set() for doc, _ in docs}
    for found in places.values():
        for doc, i in sorted(found)[keep_first:] if len(found) > 1 else []:
            gone[doc].update(range(i, i + MIN_BYTES))
    return gone


def corpus():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, line, long = text(500), text(200), text(3000)
    docs = [text(900), passage, text(50) + passage + text(70), text(300) + passage[:410], passage[40:] + text(600)]
    docs += [text(120) + line + text(400) for _ in range(12)]  # shared, but too short to go
    docs += [text(i * 7) + passage + text(i * 11) for i in range(12)]
    edited = list(long)
    edited[1500] = "Z"
    docs += [long, "".join(edited), long[700:], long, "a" * 1500, "ab" * 500, passage + text(30) + passage, "", "x"]
    return [(i, t) for i, t in enumerate(docs)] + [(900, None)]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("most_contexts", [50_000, 3])
def test_same_bytes_go_as_in_the_table_of_strings(spark, keep_first, most_contexts):
    docs = corpus()
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA)
    got = {r["doc_id"]: r for r in without_repeats(df, keep_first, most_contexts).collect()}
    data = [(i, (t or "").encode()) for i, t in docs]
    expected = removed_bytes(data, keep_first)
    for i, text in data:
        spans = got[i]["spans"]
        assert {b for s in spans for b in range(s["start"], s["end"])} == expected[i], i
        assert all(a["end"] < b["start"] for a, b in zip(spans, spans[1:]))
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(text) if k not in expected[i])


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(5).choices("abcdef", k=600))
    rows = spark.createDataFrame([(1, text, None), (1, text, None), (None, text, None)], SCHEMA)
    assert [len(r["kept"]) for r in without_repeats(rows).collect()] == [0, 0, 0]
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_text_longer_than_one_stretch_of_positions(spark):
    text = "".join(random.Random(6).choices("abcdefghijklmnop", k=1_100_000))
    rows = spark.createDataFrame([(1, text, None), (2, "-" * 300 + text[1_048_000:1_049_000], None)], SCHEMA)
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in without_repeats(rows).collect()}
    assert got == {1: [(1_048_000, 1_049_000)], 2: [(300, 1300)]}
