"""Each operation applied to a folder of tables; all take ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.collocations import phrase_collocations
from orderlake.llm.decontamination import with_benchmark_hits
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.manifest import folded, leaf_hash, with_manifest
from orderlake.llm.mixing import mix_sources, word_count
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.personal_data import with_personal_data
from orderlake.llm.piece_encoding import with_decoded_text, with_piece_ids
from orderlake.llm.quality import RULE_COLUMNS, with_host_verdicts, with_text_rules
from orderlake.llm.repeats import without_repeats
from orderlake.llm.sharding import place_on_shards
from orderlake.llm.simhash import near_duplicate_groups
from orderlake.llm.storage import stored
from orderlake.llm.token_counts import with_token_counts


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns)


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def one_two_three(sources: list) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of the sources."""
    return [1.0 + i % 3 for i in range(len(sources))]


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it and its source may stay."""
    docs = _documents(spark, tables_dir, "doc_id", "source", "text")
    scored = stored(with_text_rules(docs).drop("text"), "quality")
    return with_host_verdicts(scored).select("doc_id", *RULE_COLUMNS, "host_failure_rate", "kept")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    back = with_decoded_text(with_piece_ids(docs, piece_model()), piece_model())
    # The encoding marks spaces with U+2581, so that character comes back as a space.
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return back.select("doc_id", F.size("ids").alias("n_tokens"), "ids", same.alias("round_trip"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licenses(_documents(spark, tables_dir, "doc_id", "text")).drop("text")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document recurs in the corpus, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the four common kinds."""
    base = ["email", "ip", "card", "phone"]
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kinds: F.filter("pii", lambda s: s["kind"].isin(kinds))
    found = with_personal_data(_documents(spark, tables_dir, "doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written(of(base)), 256).alias("base_sha256"),
        written(F.col("pii")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3, ... by source takes of every document, and the shards that get it."""
    docs = _documents(spark, tables_dir, "doc_id", "source", "text")
    # The number keeps rows apart that repeat an id.
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.monotonically_increasing_id().alias("row")), "mixing")
    return mix_sources(sized, one_two_three).groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards")).drop("row")


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 64; rows without an id go by their text."""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    key = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text"))]
    return place_on_shards(docs, key, [f"shard-{i:03}" for i in range(64)]).select("doc_id", "slot", "shard")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the least id among its near-duplicates."""
    groups = near_duplicate_groups(_documents(spark, tables_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece tokens of every document."""
    return with_token_counts(_documents(spark, tables_dir, "doc_id", "source", "text"), piece_model())


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language."""
    return phrase_collocations(_documents(spark, tables_dir, "lang", "text"))


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the manifest, checked after some rows were changed.

    ``n_chars`` is one too high in the rows whose id has a checksum divisible by
    seven.  These, and only these, must no longer lead to the root.
    """
    docs = _documents(spark, tables_dir, "doc_id", "source", "lang", "n_chars", "text")
    row = lambda n_chars: leaf_hash(*map(F.col, ["doc_id", "source", "lang"]), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", row(F.col("n_chars")).alias("leaf"),
                         F.when(changed, row(F.col("n_chars") + 1)).alias("changed_leaf"))
    proven = with_manifest(leaves).withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), F.col("witness")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("witness.hash", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stem from benchmark items, and from which."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = with_benchmark_hits(_documents(spark, tables_dir, "doc_id", "text"), benchmark)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
