"""SimHash fingerprints and groups against pairwise comparison."""

import random

import xxhash

from orderlake.llm.components import connected_components
from orderlake.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, near):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprints():
    rng = random.Random(2)
    texts = ["", " \n", "one", "One two", "É Ö a b c", "a b c", "A B C", "x " * 300]
    texts += [" ".join(rng.choice(["the", "a", "of", "Été"]) for _ in range(rng.randrange(60))) for _ in range(40)]
    for text in texts:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_join_all_fingerprints_within_two_bits(spark):
    rng = random.Random(4)
    values = set()
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 14)):
            values.add(v)
            for _ in range(rng.randrange(1, 4)):  # two bits stay linked, three do not
                v ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    assert {v: found.get(v, v) for v in signed} == groups_of(signed, near)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (3, 2)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}}


def test_groups_of_documents(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(900)]
    rows = [(5, " ".join(base)), (3, " ".join(base).upper()), (9, " ".join([*base[:-1], "end"])), (4, None), (2, ""),
            (None, " ".join(base)), (5, " ".join(base)), (7, "something else entirely here")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicate_groups(df).collect())
    assert got == [(0, 3), (2, 2), (3, 3), (4, 2), (5, 3), (5, 3), (7, 7), (9, 3)]
    assert near_duplicate_groups(df.limit(0)).count() == 0
