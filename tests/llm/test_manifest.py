"""The manifest against trees built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderlake.llm.manifest import folded, leaf_hash, with_manifest

SCHEMA = "doc_id long, lang string, text string, witness string, root string"


def digest(*hashes):
    return sha256("".join(hashes).encode()).hexdigest()


def tree(nodes):
    """The root, and for every leaf the hashes beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            beside[i] += [nodes[p ^ 1]] if p ^ 1 < len(nodes) else []
            at[i] = p // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def encoded(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, encoded(doc_id, lang, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, above = tree([subroots[g][0] for g in order])
    return sorted(
        (leaf, subroots[g][0], root, "".join(beside + above[i]))
        for i, g in enumerate(order) for (*_, leaf), beside in zip(sorted(groups[g]), subroots[g][1]))


def manifest(spark, rows, levels):
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    return with_manifest(df.withColumn("leaf", leaf_hash(*map(F.col, ["doc_id", "lang", "text"]))), levels=levels)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_same_hashes_as_level_by_level(spark, levels):
    sizes = {"en": 37, "de": 16, "é": 1, None: 5, "": 2, "fr": 9, "z": 8}
    rows = [(1000 * k + 3 * i, lang, f"text {i}") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "en", None), rows[0], rows[0]]  # no id, and a row three times
    got = manifest(spark, rows, levels)
    found = [(r["leaf"], r["subroot"], r["root"], "".join(w["hash"] or "" for w in r["witness"])) for r in got.collect()]
    assert sorted(found) == expected(rows)
    assert got.where(folded("leaf", F.col("witness")) != F.col("root")).count() == 0
    other = F.sha2(F.concat("leaf", F.lit("x")), 256)
    assert got.where(folded(other, F.col("witness")) == F.col("root")).count() == 0


def test_one_row_and_none(spark):
    row = manifest(spark, [(1, "en", "a")], 2).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["witness"] == []
    assert manifest(spark, [], 2).count() == 0


def test_values_cannot_run_into_each_other(spark):
    df = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "é")], "x string, y string")
    hashes = [r[0] for r in df.select(leaf_hash(F.col("x"), F.col("y"))).collect()]
    assert len(set(hashes)) == 5 and hashes[4] == sha256("0:2:é".encode()).hexdigest()
