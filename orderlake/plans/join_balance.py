"""How evenly the enrich join spreads its rows over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.enrich import enrich_orders
from orderlake.operators.joins import HotKeyPolicy

# A small customer table would be broadcast, and adaptive execution would merge
# and split tasks; neither tells how the join itself deals out its rows.
PLAIN_SHUFFLE_JOIN = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


def _rows_per_task(orders: DataFrame, customers: DataFrame, spread: bool, tasks: int) -> DataFrame:
    joined = enrich_orders(orders, customers, policy=HotKeyPolicy(tasks=tasks, enabled=spread))
    # Counted before any further shuffle, so in the tasks that join the rows.
    counted = joined.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("row_count"))
    every = orders.sparkSession.range(tasks).select(F.col("id").cast("int").alias("task"))
    return every.join(counted, "task", "left").select(
        F.lit(spread).alias("hot_keys_spread"), "task", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def join_balance(spark: SparkSession, orders_path: str, customers_path: str, result_path: str) -> DataFrame:
    """Rows that each task of the enrich join puts out, with hot accounts spread and without.

    Reads cleaned orders and customers stored as Parquet and stores the counts at
    ``result_path``: one row per ``hot_keys_spread`` and ``task``, tasks without rows
    included, with ``row_count`` and ``even_shares``, how many times an even share that is.
    The join runs in a session of its own, so the caller's settings stay as they are.
    """
    own = spark.newSession()
    for name, value in PLAIN_SHUFFLE_JOIN.items():
        own.conf.set(name, value)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.shuffle.partitions", tasks)
    orders, customers = own.read.parquet(orders_path), own.read.parquet(customers_path)
    counts = _rows_per_task(orders, customers, True, tasks).union(_rows_per_task(orders, customers, False, tasks))
    counts.write.parquet(result_path)
    stored = spark.read.parquet(result_path)
    total = stored.groupBy("hot_keys_spread").agg(F.sum("row_count").alias("__total"))
    return stored.join(total, "hot_keys_spread").select(
        "hot_keys_spread", "task", "row_count",
        F.coalesce(F.try_divide(F.col("row_count") * tasks, F.col("__total")), F.lit(0.0)).alias("even_shares"))
