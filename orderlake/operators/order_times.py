"""One row per order from records that may repeat or differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMES = {
    "purchased": "order_purchase_timestamp",
    "handed_over": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
    "promised": "order_estimated_delivery_date",
}


def order_times(records: DataFrame, *keys: str, **more: Column) -> DataFrame:
    """Each order's earliest known times, under the names in :data:`TIMES`.

    Records with equal ``keys`` are one order; those with a NULL key are left out.
    ``more`` are further aggregates.  Every task combines its own records first, so an
    order with very many of them is shuffled as a few rows.
    """
    known = records.dropna(subset=list(keys))
    times = [F.min(column).alias(name) for name, column in TIMES.items()]
    return known.groupBy(*keys).agg(*times, *[c.alias(name) for name, c in more.items()])
