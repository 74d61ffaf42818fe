"""The jobs over a folder of tables against plain restatements of what they return."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from orderlake.llm import queries as q

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def documents():
    """Made-up documents: random words, copies, shared passages, personal data, and odd texts."""
    rng = random.Random(3)
    words = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    passage = words(120)
    texts = [words(rng.randrange(5, 90)) for _ in range(60)]
    texts += [f"{words(9)} {passage} {words(k)}" for k in (0, 3, 30)] + [passage * 2]
    texts += [texts[0], texts[0], texts[1] + " x", None, "", " \n", "é # ünï\n\nab\nab\n ab", "same line\n" * 30]
    texts += ["mail jo.doe@example.org or +49 (30) 1234-567, host 10.0.0.255, not 10.0.0.256",
              "card 4111 1111 1111 1111, not 4111 1111 1111 1112; a@b, a@b.c.d"]
    return [(i * 3, rng.choice(["a", "a", "b", "c", None]), "en", len(t or ""), t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        f"{path}/documents.parquet")
    return path


def result(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_quality_verdicts(spark, folder, documents):
    expected = {}
    for i, _, _, _, text in documents:
        words = re.findall(WORD, text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                       len(lines) - len(set(lines)), len(repeated), failed)
    got = q.quality_verdicts(spark, folder)
    assert result(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert got.where("base_failed AND kept").count() == 0


def test_documents_without_repeats(spark, folder, documents):
    places = defaultdict(set)
    data = {i: (text or "").encode() for i, *_, text in documents}
    for i, text in data.items():
        for k in range(len(text) - 399):
            places[text[k:k + 400]].add((i, k))
    hit = defaultdict(set)
    for found in places.values():
        for i, k in found if len(found) > 1 else ():
            hit[i].update(range(k, k + 400))
    expected = {i: (len(t), len(hit[i]), sum(k - 1 not in hit[i] for k in hit[i]),
                    sha(bytes(c for k, c in enumerate(t) if k not in hit[i]))) for i, t in data.items()}
    assert sum(map(bool, hit.values())) >= 4
    assert result(q.documents_without_repeats(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_personal_data_spans(spark, folder, documents):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    expected = {}
    for i, *_, text in documents:
        found = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m[0])]
                 for kind, pattern, valid in kinds]
        expected[i] = (*map(len, found), sha(",".join(sum(found, []))))
    assert sum(sum(e[:4]) for e in expected.values()) >= 5
    assert result(q.personal_data_spans(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_source_mix(spark, folder, documents):
    got = result(q.source_mix(spark, folder), "size", "source_size", "target", "taken", "shards")
    sizes = {i: len(re.findall(WORD, text or "")) for i, *_, text in documents}
    of_source = defaultdict(int)
    for i, source, *_ in documents:
        of_source[source] += sizes[i]
    assert {i: r[:2] for i, r in got.items()} == {i: (sizes[i], of_source[s]) for i, s, *_ in documents}
    target = {source: got[i][2] for i, source, *_ in documents}
    # Weights 1, 2, 3, 1 for a, b, c and no source, none above three times its size.
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    free = {target[s] / w for s, w in zip(("a", "b", "c", None), (1, 2, 3, 1)) if target[s] < 3 * of_source[s]}
    assert max(free) == pytest.approx(min(free))
    for source in of_source:
        taken = sum(got[i][3] for i, s, *_ in documents if s == source)
        assert abs(taken - target[source]) <= 250
    assert all(taken == size * len(shards) and len(shards) <= 3 for size, _, _, taken, shards in got.values())


def test_repeated_rows_are_mixed_apart(spark, tmp_path):
    rows = [(1, "a", "x " * 50)] * 3 + [(2, "b", "y " * 50)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = q.source_mix(spark, str(tmp_path)).collect()
    assert len(got) == 4 and all(r["size"] == 50 and r["taken"] <= 150 for r in got)


def test_near_duplicates(spark, folder, documents):
    fingerprints = {}
    for i, *_, text in documents:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        fingerprints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in fingerprints}
    for _ in group:
        group = {i: min(group[j] for j in group if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2) for i in group}
    expected = {i: (f"{f:016x}", group[i]) for i, f in fingerprints.items()}
    assert result(q.near_duplicates(spark, folder), "fingerprint", "component_id") == expected


def test_embedding_neighbours(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(120, 8)).astype("float32").tolist())}
    vectors[7], vectors[50], vectors[9] = vectors[3], [0.0] * 8, None
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if v and any(v)}
    got = defaultdict(list)
    for r in q.embedding_neighbours(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == {0, 100}
    found = 0
    for query, near in got.items():
        best = sorted((-float(unit[query] @ v), i) for i, v in unit.items() if i != query)[:5]
        found += len({i for _, i in best} & {i for i, _ in near})
        assert [s for _, s in near] == pytest.approx([float(unit[query] @ unit[i]) for i, _ in near])
        assert len(near) == 5 and near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert found >= 9
