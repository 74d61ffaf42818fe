"""The licence scan against a search through every run of words, without any pruning."""

import random
import re

from orderlake.llm.licenses import NOTICES, scan_licenses


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def licenses(text, notices):
    """Licences whose notice has a Dice coefficient of 0.8 or more with some part of ``text``."""
    found, all_pairs = set(), pairs(text)
    blocks = [*text.split("\n"), *re.split(r"\n\s*\n", text), *re.split(r"(?<=[.!?:;])\s+", text)]
    for name, notice in notices:
        wanted, length = set(pairs(notice)), len(pairs(notice))
        version = re.search(r"-(\d+)\.(\d+)$", name)
        named = {p for p in wanted if version and re.fullmatch(
            rf".* [a-z]*{version[1]}|{version[1]} {version[2]}", p)}
        parts = {frozenset(all_pairs[i:i + length]) for i in range(len(all_pairs))} | {frozenset(pairs(b)) for b in blocks}
        closest = [(-2 * len(wanted & part) / (len(wanted) + len(part)), sorted(wanted & part)) for part in parts
                   if named <= part]
        dice, shared = min(closest, default=(0, []))
        if dice <= -0.8:
            found.add((name, dice, frozenset(shared)))
    # The same words count for one licence: the one that shares more of them, or else is closer.
    outdone = {m for m in found for o in found if o[0] != m[0] and m[2] <= o[2]
               and (m[2] < o[2] or (o[1], o[0]) < (m[1], m[0]))}
    return ",".join(sorted({m[0] for m in found - outdone}))


def test_scan_finds_what_a_full_search_finds(spark):
    rng = random.Random(8)
    notices = list(dict.fromkeys(NOTICES))
    filler = lambda n: " ".join(rng.choice(["the", "license", "under", "gnu", "of", "2", "x", "public"]) for _ in range(n))
    texts = []
    for _ in range(40):  # made-up texts around damaged notices
        words = " ".join(text for _, text in rng.sample(notices, rng.choice([1, 1, 2]))).split(" ")
        for _ in range(rng.randrange(1 + len(words) // 8)):
            words[rng.randrange(len(words))] = rng.choice(["other", "", "license,", "\n"])
        texts.append(f"{filler(rng.randrange(9))}{rng.choice([' ', '. ', chr(10)])}{' '.join(words)} {filler(rng.randrange(9))}")
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = [licenses(text, notices) for text in texts]
    assert sum(map(bool, expected)) > 15
    assert [r["licenses"] for r in sorted(got, key=lambda r: r["doc_id"])] == expected
