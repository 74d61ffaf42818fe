"""Text rules and host verdicts against a plain restatement."""

import random
import re
from collections import Counter

from orderlake.llm.quality import host_failure_rates, with_host_verdicts, with_text_rules

SCHEMA = "doc_id long, source string, text string, n_words string"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_restatement(spark):
    rng = random.Random(1)
    phrase = " ".join("abcdefghij")
    texts = [None, "", " \n\t ", "one", "é ü x", "a\n\na\na ", "#|<> *", phrase, f"{phrase} {phrase}", "x " * 500]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "$", "ç"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    texts += [" ".join(rng.choice("abc") for _ in range(60)) for _ in range(20)]
    rows = [(i, "s", t, "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in with_text_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, _, text, _ in rows:
        n, chars, symbols, lines, repeated = measures(text)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == (
            n, chars, symbols, lines, repeated), text
        assert got[i]["base_failed"] == (n < 20 or 100 * repeated > 30 * n)


def test_failing_host_takes_its_good_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(i, "good", good, None) for i in range(50)] + [(100 + i, "bad", bad, None) for i in range(50)]
    rows += [(200, "bad", good, None), (201, None, good, None), (202, "small", bad, None), (203, "small", good, None)]
    scored = with_text_rules(spark.createDataFrame(rows, SCHEMA))
    kept = {r["doc_id"]: r["kept"] for r in with_host_verdicts(scored).collect()}
    assert len(kept) == len(rows)
    assert kept[0] and kept[201] and kept[203]
    assert not kept[200] and not kept[202]
    rates = {r["host"]: r["host_failure_rate"] for r in host_failure_rates(scored).collect()}
    assert rates["good"] < rates["small"] < rates["bad"]


def test_empty_table(spark):
    scored = with_text_rules(spark.createDataFrame([], SCHEMA))
    assert with_host_verdicts(scored).count() == 0
