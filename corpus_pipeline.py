"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, tables_dir)``; its result is written and read
again as the next one's documents.  ``run`` applies them to the documents table.

Python workers outlive a stage and keep the memory of their largest batch.
Stages therefore set the session to small batches and never need two workers
for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.mixing import mix_sources, shuffled_shards
from orderlake.llm.personal_data import redact_documents
from orderlake.llm.piece_encoding import with_decoded_text, with_piece_ids
from orderlake.llm.quality import with_host_verdicts, with_text_rules
from orderlake.llm.queries import one_two_three, piece_model
from orderlake.llm.simhash import near_duplicate_groups
from orderlake.llm.storage import stored
from orderlake.session import use_small_batches


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a failing source."""
    packed = docs.select("text", "source", F.struct("*").alias("document"))
    scored = stored(with_text_rules(packed).drop("text"), "quality")
    return with_host_verdicts(scored).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates.

    Groups are found without carrying the texts along, which are then shuffled
    once.  Rows that repeat an id and its text are reduced to one; rows without an
    id cannot be named as a group's representative and stay.
    """
    use_small_batches(spark)
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle=3, max_bits=2)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").withColumn("__copy", F.row_number().over(same))
    kept = kept.where("__copy = 1").select(docs.columns)
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    use_small_batches(spark)
    return redact_documents(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, shuffled by shard."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    return shuffled_shards(mix_sources(packed.drop("size"), one_two_three)).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' SentencePiece ids instead of their texts, and whether they decode to these."""
    use_small_batches(spark)
    encoded = stored(with_piece_ids(docs, piece_model()), "encoding")
    back = with_decoded_text(encoded, piece_model(), "__decoded")
    # The encoding marks spaces with U+2581, so that character comes back as a space.
    same = F.col("__decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return back.withColumn("round_trip", same).drop("text", "__decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("mixing", mix_by_weight),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
