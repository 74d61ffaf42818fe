"""The states that every order went through, and when each one held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.operators.upsert import as_extract_rows


def order_status_history(orders: DataFrame, extracts: DataFrame) -> DataFrame:
    """One row per order and status, in the order in which they held.

    ``orders`` are cleaned first records, whose status is of unknown time and comes
    first; ``extracts`` are cleaned later rows with ``extracted_at`` and
    ``source_file``.  Of several rows for one moment the one with the greatest
    ``source_file`` counts, then the greatest status (NULL lowest).
    Consecutive moments with one status are one state.

    Returns ``order_id``, ``version`` from 1, ``order_status``, ``valid_from`` (NULL if
    the status came from ``orders``) and ``valid_to``, the next version's start (NULL for
    the latest).  Orders without an id share one history.  Neither the order of
    rows nor repeated ones change anything.

    All steps need the rows of an order together, so they are shuffled once, with four columns.
    """
    columns = ["order_id", "extracted_at", "source_file", "order_status"]
    rows = as_extract_rows(orders).select(columns).unionByName(extracts.select(columns)).repartition("order_id")
    moments = rows.groupBy("order_id", "extracted_at").agg(
        F.max(F.struct("source_file", "order_status"))["order_status"].alias("order_status"))
    in_time = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("extracted_at"))
    # A struct tells a first row (NULL) from one that follows a NULL status.
    before = F.lag(F.struct("order_status")).over(in_time)
    changes = moments.withColumn("__before", before).where(
        F.col("__before").isNull() | ~F.col("order_status").eqNullSafe(F.col("__before.order_status")))
    return changes.select(
        "order_id", F.row_number().over(in_time).alias("version"), "order_status",
        F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(in_time).alias("valid_to"))
