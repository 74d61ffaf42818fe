"""Attaching customer attributes to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean_customers
from orderlake.operators.joins import DEFAULT_HOT_KEYS, HotKeyPolicy, keyed_join

JOIN_KEY = "customer_id"


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    null_safe: bool = True,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
    split_nulls: bool = False,
) -> DataFrame:
    """Left-join cleaned orders to cleaned customers on ``customer_id``.

    Every order row is kept.  An account held by k customer rows yields k
    copies of each of its orders; an order without a match gets NULL customer
    columns.  With ``null_safe`` (the default) a NULL account id matches
    customer rows whose id is NULL; ``null_safe=False`` uses SQL equality so
    NULL keys never match, which suits data with many NULL keys.

    Columns: the order columns in order, then the customer columns other
    than the key.  ``split_nulls`` joins NULL account ids separately so a
    customer table stored bucketed on ``customer_id`` is joined without
    being shuffled (see :func:`orderlake.operators.joins.keyed_join`).
    """
    return keyed_join(orders, customers, JOIN_KEY, "left", null_safe=null_safe,
                      policy=policy, split_nulls=split_nulls)


def orphan_orders(
    orders: DataFrame,
    customers: DataFrame,
    null_safe: bool = True,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
) -> DataFrame:
    """Distinct (order_id, customer_id) of orders whose account matches no customer.

    The match rule is that of :func:`enrich_orders`.  The anti-join runs
    first on the two needed columns, so only the few orphan rows reach the
    de-duplicating shuffle.
    """
    pairs = orders.select("order_id", JOIN_KEY)
    orphans = keyed_join(pairs, customers.select(JOIN_KEY), JOIN_KEY, "left_anti",
                         null_safe=null_safe, policy=policy)
    return orphans.distinct()


def duplicate_customer_ids(raw_customers: DataFrame) -> DataFrame:
    """Account ids (exact raw text) held by two or more customer rows.

    ``record_count`` counts the rows; ``version_count`` counts distinct rows
    once cleaned (all columns compared, NULL equal to NULL), so 1 means the
    rows are exact repeats.  One aggregation keyed on the id; the distinct
    count is planned with map-side partial aggregation.
    """
    keyed = raw_customers.select(
        F.struct(F.col(JOIN_KEY).alias("id")).alias("__raw_key"), *raw_customers.columns
    )
    cleaned = clean_customers(keyed)
    return (
        cleaned.groupBy(F.col("__raw_key.id").alias(JOIN_KEY))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct(F.struct(*[F.col(c) for c in raw_customers.columns])).alias(
                "version_count"
            ),
        )
        .where(F.col("record_count") >= 2)
    )
