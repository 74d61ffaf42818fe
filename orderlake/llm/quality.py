"""Text rules per document and verdicts per host.

Every document is measured on its own first.  The share of rule-breaking
documents per host is then shrunk towards the corpus average by a beta prior
fitted to all hosts, so that a host with three documents is not judged by
chance, and hosts whose shrunk rate is too high are rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import let, stored

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words in a window that counts as repeated

RULE_COLUMNS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "base_failed", "rule_failed",
]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words covered by an eight-word window that occurs twice or more."""
    def windows(hashes):
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)),
        )

    def starts(ordered):
        same = lambda x, j: F.get(ordered, j)["h"] == x["h"]
        hits = F.transform(ordered, lambda x, j: F.when(same(x, j - 1) | same(x, j + 1), x["i"]))
        return F.array_sort(F.filter(hits, lambda i: i.isNotNull()))

    def covered(positions):
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last"))
        return F.aggregate(positions, first, step, lambda a: a["n"])

    def count(found):
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found),
                      covered(let(ordered, starts))).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, let(let(hashes, windows), count)).otherwise(0)


def with_text_rules(docs: DataFrame) -> DataFrame:
    """Add :data:`RULE_COLUMNS` to every row; same-named columns are replaced.

    NULL and empty texts have no words and fail.  ``base_failed`` is the
    document's own verdict (under 20 words, or over 30% of its words in
    repeated windows).  ``rule_failed`` is the wider evidence against its
    host: it also counts texts heavy in symbols or repeated lines.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.withColumn("__words", words_of(F.col("text"))).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.aggregate("__words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("__words")).cast("long"),
    }).drop("__words")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "rule_failed",
        F.col("base_failed") | (10 * F.col("n_symbols") > F.col("n_words"))
        | (5 * F.col("n_dup_lines") > F.col("n_words")))


def host_failure_rates(scored: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: its documents, failures and shrunk failure rate.

    The beta prior is fitted by moments: its mean is the corpus failure rate,
    and its weight is larger the less the hosts differ beyond what chance
    explains.  Only that one row of sums reaches the driver.  Rows without a
    host take no part.
    """
    hosts = scored.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("rule_failed").cast("long")).alias("n_failed"))
    s = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares")).first()
    mean = s["failed"] / s["docs"] if s["docs"] else 0.0
    weight = 1.0
    if 0 < mean < 1:
        noise = mean * (1 - mean) * s["hosts"] / s["docs"]
        spread = s["squares"] / s["docs"] - mean * mean - noise
        weight = min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1.0), 1000.0)
    rate = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return hosts.withColumn("host_failure_rate", rate)


def with_host_verdicts(scored: DataFrame, host: str = "source", max_rate: float = 0.7) -> DataFrame:
    """Add ``host_failure_rate`` and ``kept`` to rows that carry the text rules.

    ``kept`` is false for a document that fails by itself or whose host's
    shrunk failure rate exceeds ``max_rate``.  A document without a host is
    judged by itself alone.  Every input row gives one output row.

    The rates are stored first.  Spark then knows their size and broadcasts them where they are
    small, so that documents need no shuffle.
    """
    hosts = stored(host_failure_rates(scored, host).select(
        F.col("host").alias("__host"), F.col("host_failure_rate").alias("__rate")), "quality")
    joined = scored.join(hosts, F.col(host) == F.col("__host"), "left")
    return joined.withColumns({
        "host_failure_rate": F.col("__rate"),
        "kept": ~F.col("base_failed") & (F.coalesce(F.col("__rate"), F.lit(0.0)) <= max_rate),
    }).drop("__host", "__rate")
