"""The per-state report over the warehouse table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.aggregates import (
    approx_count_distinct_by_group,
    count_and_distinct_by_group,
    count_by_group,
    count_distinct_by_group,
    sort_report,
    top_k,
)
from orderlake.sources.files import write_single_csv

log = logging.getLogger("orderlake")

STATE = "customer_state"
PERSON = "customer_unique_id"
MEASURE = "unique_customer_count"


def state_counts(warehouse: DataFrame, distinct: bool = False) -> DataFrame:
    """Per customer state (NULL included), rows carrying a person id.

    ``distinct=False`` counts rows with a non-NULL ``customer_unique_id``
    (order rows, whatever the column name says); ``distinct=True`` counts
    distinct person ids.
    """
    if distinct:
        return count_distinct_by_group(warehouse, STATE, PERSON, MEASURE)
    return count_by_group(warehouse, STATE, PERSON, MEASURE)


def state_report(warehouse: DataFrame, distinct: bool = False) -> DataFrame:
    """:func:`state_counts` sorted by count descending, then state, NULL last."""
    return sort_report(state_counts(warehouse, distinct), MEASURE, STATE)


def top_states(warehouse: DataFrame, k: int = 5, distinct: bool = False) -> DataFrame:
    """The first ``k`` rows of :func:`state_report`."""
    return top_k(state_counts(warehouse, distinct), MEASURE, STATE, k)


def distinct_customers_by_state(warehouse: DataFrame) -> DataFrame:
    """Distinct non-NULL person ids per customer state (exact)."""
    return state_counts(warehouse, distinct=True)


def approx_distinct_customers_by_state(warehouse: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct persons per state, as ``approx_customer_count``."""
    return approx_count_distinct_by_group(warehouse, STATE, PERSON, "approx_customer_count")


def state_counts_both(warehouse: DataFrame) -> DataFrame:
    """Row count and distinct-person count per state, side by side."""
    return count_and_distinct_by_group(
        warehouse, STATE, PERSON, MEASURE, "distinct_customer_count"
    )


def publish_state_report(
    warehouse: DataFrame, csv_path: str, distinct: bool = False, preview: int = 5
) -> DataFrame:
    """Write the sorted report as one headered CSV file and log its first rows.

    The aggregate is computed once and cached for both outputs (it holds one
    row per state).  Returns the sorted report.
    """
    report = state_report(warehouse, distinct).cache()
    write_single_csv(report, csv_path)
    for row in report.limit(preview).collect():
        log.info("state report: %s %d", row[STATE], row[MEASURE])
    return report


def delivery_delay_by_state(warehouse: DataFrame) -> DataFrame:
    """Delivery punctuality per customer state (NULL included).

    ``delivered_orders``: rows with both a delivery date and a promised date;
    ``late_orders``: those delivered on a later calendar day than promised;
    ``days_late``: the sum of whole days late over the late rows.  All three
    are exact integer counts, so the average delay is ``days_late /
    late_orders``.  One hash aggregate with map-side partial sums.
    """
    delivered = F.col("order_delivered_customer_date")
    promised = F.col("order_estimated_delivery_date")
    both = delivered.isNotNull() & promised.isNotNull()
    days = F.datediff(F.to_date(delivered), F.to_date(promised))
    late = both & (days > 0)
    return warehouse.groupBy(STATE).agg(
        F.count(F.when(both, F.lit(1))).alias("delivered_orders"),
        F.count(F.when(late, F.lit(1))).alias("late_orders"),
        F.coalesce(F.sum(F.when(late, days)), F.lit(0)).cast("bigint").alias("days_late"),
    )


def monthly_orders_by_status(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase month and cleaned status.

    ``purchase_month`` is the first day of the purchase month (NULL when the
    purchase time is missing or unparsable).  The distinct count is planned
    with its first shuffle keyed by (month, status, order id), so a busy
    month is spread over many tasks.
    """
    month = F.trunc(F.to_date(F.col("order_purchase_timestamp")), "month")
    return (
        orders.select(month.alias("purchase_month"), "order_status", "order_id")
        .groupBy("purchase_month", "order_status")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
