"""What was known about a person's earlier orders when each order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.operators.order_times import order_times
from orderlake.plans.report import PERSON

_COUNTS = ("orders", "deliveries", "late_deliveries")


def order_history_features(warehouse: DataFrame) -> DataFrame:
    """Features of every order from the same person's past, without a look ahead.

    An order is a person and an order id with a known purchase time.  Only what happened
    strictly before that time counts: ``earlier_orders`` placed, ``known_deliveries`` of
    those, and ``known_late_deliveries``, received on a later date than promised.
    ``days_since_previous`` is NULL for a person's first order.

    Totals are kept per person and day.  Running totals over a person's days, plus those
    within the day, give each order its past, so a person with a third of all
    orders is spread over as many tasks as there are days.
    """
    orders = order_times(warehouse, PERSON, "order_id").where("purchased IS NOT NULL")
    late = F.coalesce(F.to_date("delivered") > F.to_date("promised"), F.lit(False)).cast("int")
    none, one = F.lit(0), F.lit(1)
    event = lambda at, order_id, *counts: F.struct(
        at.alias("at"), order_id.alias("order_id"), *[c.alias(n) for n, c in zip(_COUNTS, counts)])
    # A delivery recorded before its own purchase becomes known with the purchase.
    known = F.when(F.col("delivered").isNotNull(), F.greatest("purchased", "delivered"))
    events = orders.select(PERSON, F.inline(F.array(
        event(F.col("purchased"), F.col("order_id"), one, none, none),
        event(known, F.lit(None).cast("string"), none, one, late),
    ))).where("at IS NOT NULL").withColumn("day", F.to_date("at"))

    bought = F.when(F.col("orders") > 0, F.col("at"))
    days = events.groupBy(PERSON, "day").agg(
        *[F.sum(c).alias(c) for c in _COUNTS], F.max(bought).alias("previous"))
    past = Window.partitionBy(PERSON).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        F.col(PERSON).alias("__person"), F.col("day").alias("__day"),
        *[F.sum(c).over(past).alias(f"{c}_before") for c in _COUNTS], F.max("previous").over(past).alias("previous"))

    earlier = (f"OVER (PARTITION BY {PERSON}, day ORDER BY at "
               "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    within = events.select(
        "*", *[F.expr(f"sum({c}) {earlier}").alias(f"{c}_today") for c in _COUNTS],
        F.expr(f"max(CASE WHEN orders > 0 THEN at END) {earlier}").alias("previous_today"))
    joined = within.where("orders > 0").join(
        before, (F.col(PERSON) == F.col("__person")) & (F.col("day") == F.col("__day")))
    total = lambda c: F.coalesce(f"{c}_before", F.lit(0)) + F.coalesce(f"{c}_today", F.lit(0))
    return joined.select(
        PERSON, "order_id", F.col("at").alias("purchased_at"), total("orders").alias("earlier_orders"),
        F.datediff("day", F.to_date(F.coalesce("previous_today", "previous"))).alias("days_since_previous"),
        total("deliveries").alias("known_deliveries"), total("late_deliveries").alias("known_late_deliveries"))
