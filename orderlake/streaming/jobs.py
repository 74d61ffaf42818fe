"""Streaming ingest, cleaning, enrichment, running counts and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.cleaning import clean_orders
from orderlake.operators.enrich import JOIN_KEY, enrich_orders
from orderlake.operators.joins import DEFAULT_HOT_KEYS, HotKeyPolicy
from orderlake.operators.upsert import merge_extracts
from orderlake.plans.ingest import DATASET_COLUMNS, output_columns, parse_landed
from orderlake.plans.report import MEASURE, PERSON, STATE
from orderlake.sources.files import open_parquet, path_exists, replace_parquet

BATCH_COLUMN = "batch_id"


def batch_dir(path: str, batch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs under ``path`` as one table (without ``batch_id``)."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def read_ingested(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """The raw table that an ingest stream writes, with every column that any file had."""
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    base = list(DATASET_COLUMNS[dataset])
    return stored.select(*base, *sorted(set(stored.columns) - {*base, BATCH_COLUMN}))


# Ingest of landed CSV files ------------------------------------------------


def start_ingest_stream(
    landing: DataFrame,
    dataset: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    extra_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Append each newly landed file's records to the raw table of ``dataset``.

    ``landing`` is a stream of landing-table rows (one row per file).  A
    file name seen before is dropped by streaming deduplication, whose state
    (one entry per file) is kept in the checkpoint.  Each batch keeps all of its
    files' header columns, and ``extra_columns`` even if no file has them;
    :func:`read_ingested` reads the batches as one table.
    Records with too many fields go to ``quarantine_path``.
    """
    files = landing.where(F.col("dataset") == dataset).dropDuplicates(["file_name"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            columns = output_columns(batch.sparkSession, batch, dataset, extra_columns)
            rows, bad = parse_landed(batch, dataset, columns)
            rows.write.mode("overwrite").parquet(batch_dir(table_path, batch_id))
            bad.write.mode("overwrite").parquet(batch_dir(quarantine_path, batch_id))
        finally:
            batch.unpersist()

    return _start(files.writeStream.foreachBatch(write_batch), checkpoint, available_now)


# Orders --------------------------------------------------------------------


def start_clean_orders_stream(
    orders: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean each arriving order row and append it to the cleaned table.

    Cleaning is per row, so it is stateless; the file sink commits each
    micro-batch exactly once.
    """
    writer = (
        clean_orders(orders)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
    )
    return _start(writer, checkpoint, available_now)


def start_enrich_orders_stream(
    orders: DataFrame,
    customers: DataFrame,
    sink_path: str,
    checkpoint: str,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving orders, left-join them to the fixed cleaned customers, append.

    Each micro-batch runs the batch join with hot-key salting, so an account
    that dominates a batch is still spread over many tasks.  An order
    without a customer is written once with NULL customer columns.  Pass
    ``customers`` stored bucketed on ``customer_id`` (see
    :func:`orderlake.sources.files.store_bucketed`) so that each micro-batch
    shuffles only its own rows, not the customer table.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_orders(batch).persist()
        try:
            merged = enrich_orders(cleaned, customers, policy=policy, split_nulls=True)
            merged.write.mode("overwrite").parquet(batch_dir(sink_path, batch_id))
        finally:
            cleaned.unpersist()

    return _start(orders.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def start_state_counts_stream(
    orders: DataFrame,
    customers: DataFrame,
    table_path: str,
    log_path: str,
    checkpoint: str,
    distinct: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table at ``table_path`` at one current count per customer state.

    Counts are joined order rows with a person id or, with ``distinct``,
    distinct person ids.  Each micro-batch is first reduced to one row per
    account, so a busy account costs one row per task, and joined to the
    customers; a ``customers`` table stored bucketed on ``customer_id`` is joined
    without being shuffled.  What the batch adds goes to its own folder under
    ``log_path`` and the table is replaced by the sum of all folders, so a batch
    that is replayed changes nothing.
    """
    pairs_path, added_path = f"{log_path}/persons", f"{log_path}/added"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_account = clean_orders(batch).groupBy(JOIN_KEY).agg(F.count(F.lit(1)).alias("__n"))
        joined = enrich_orders(per_account, customers, policy=HotKeyPolicy(enabled=False), split_nulls=True)
        rows = joined.select(STATE, F.when(F.col(PERSON).isNotNull(), F.col("__n")).otherwise(0).alias("__n"))
        if distinct:
            pairs = joined.where(F.col(PERSON).isNotNull()).select(STATE, PERSON).distinct()
            if path_exists(spark, pairs_path):
                seen = spark.read.parquet(pairs_path).where(F.col(BATCH_COLUMN) < batch_id).select(
                    F.col(STATE).alias("__state"), F.col(PERSON).alias("__person"))
                pairs = pairs.join(
                    seen, F.col(STATE).eqNullSafe(F.col("__state")) & (F.col(PERSON) == F.col("__person")), "left_anti")
            pairs.write.mode("overwrite").parquet(batch_dir(pairs_path, batch_id))
            new = spark.read.parquet(batch_dir(pairs_path, batch_id))
            rows = rows.select(STATE, F.lit(0).alias("__n")).union(new.select(STATE, F.lit(1)))
        added = rows.groupBy(STATE).agg(F.sum("__n").cast("bigint").alias(MEASURE))
        added.write.mode("overwrite").parquet(batch_dir(added_path, batch_id))
        totals = spark.read.parquet(added_path).groupBy(STATE).agg(F.sum(MEASURE).alias(MEASURE))
        replace_parquet(spark, totals, table_path, "state counts")

    return _start(orders.writeStream.foreachBatch(write_batch), checkpoint, available_now)


# Upserts of order extracts ---------------------------------------------------


def start_upsert_stream(
    updates: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge arriving extracts into the stored cleaned orders, newest winning.

    The table at ``table_path`` must exist.  Each micro-batch is cleaned, merged
    with it by order id and the table is replaced, compressed with zstd since every
    batch writes all of it and ids take most of its room.  Because the merge keeps the
    greatest (extracted_at, source_file), late, repeated or replayed rows never
    overwrite newer ones.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = merge_extracts(open_parquet(spark, table_path), clean_orders(batch))
        replace_parquet(spark, merged, table_path, "orders", compression="zstd")

    return _start(updates.writeStream.foreachBatch(write_batch), checkpoint, available_now)
