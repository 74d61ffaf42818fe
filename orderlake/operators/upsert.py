"""Newest-record-wins merge of order extracts.

Later extracts of the order system revise orders (status and delivery
dates move on).  Rows arrive out of order, so the merge is by content, not
arrival: per ``order_id`` the row with the greatest ``extracted_at``, then
the greatest ``source_file``, wins; a row without ``extracted_at`` (the
original order record) loses to any extract.  ``max`` over a struct is
associative, commutative and idempotent, so re-applying a batch, splitting
batches differently or changing their order leaves the result unchanged.

The aggregation is partial on both sides of the shuffle, so an order id
with a very large number of revisions is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import ORDER_COLUMNS

EXTRACT_COLUMNS = ("extracted_at", "source_file")
MERGED_COLUMNS = ORDER_COLUMNS + ("extracted_at",)


def as_extract_rows(orders: DataFrame) -> DataFrame:
    """Cleaned order rows in extract shape.

    A table that was merged before keeps its ``extracted_at`` and
    ``source_file``; plain cleaned orders get NULL for both.
    """
    extra = [
        F.col(c) if c in orders.columns else F.lit(None).cast(t).alias(c)
        for c, t in (("extracted_at", "timestamp_ntz"), ("source_file", "string"))
    ]
    return orders.select(*ORDER_COLUMNS, *extra)


def newest_per_order(rows: DataFrame) -> DataFrame:
    """Reduce extract-shaped rows to the winning row per ``order_id``.

    Keeps ``source_file`` so the result can be merged again.
    """
    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    ranked = F.struct(
        F.col("extracted_at"), F.col("source_file"), *[F.col(c) for c in rest]
    )
    return (
        rows.groupBy("order_id")
        .agg(F.max(ranked).alias("w"))
        .select("order_id", *[F.col(f"w.{c}").alias(c) for c in rest + list(EXTRACT_COLUMNS)])
    )


def merge_extracts(orders: DataFrame, extracts: DataFrame) -> DataFrame:
    """Merge cleaned extract rows into an orders table, keeping merge columns.

    ``orders`` is the cleaned orders table, possibly merged before; the
    result has the eight order columns, ``extracted_at`` and ``source_file``,
    so it can be stored and merged into again: applying the same extracts a
    second time leaves it unchanged.
    """
    rows = as_extract_rows(orders).unionByName(
        extracts.select(*ORDER_COLUMNS, *EXTRACT_COLUMNS)
    )
    return newest_per_order(rows)


def upsert_order_extracts(orders: DataFrame, extracts: DataFrame) -> DataFrame:
    """Merge cleaned extract rows into cleaned orders, newest extract winning.

    One row per order id found in either input; the columns are the eight
    order columns and ``extracted_at`` (NULL for orders never revised).
    """
    return merge_extracts(orders, extracts).select(*MERGED_COLUMNS)
