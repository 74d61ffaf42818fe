"""How many orders were open on every day, by what they waited for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.operators.order_times import order_times

WAITING = ("created", "approved", "invoiced", "processing")
UNDER_WAY = ("shipped",)


def daily_open_orders(orders: DataFrame) -> DataFrame:
    """Orders waiting for hand-over and orders with the carrier, for every calendar date.

    ``orders`` are cleaned.  An order waits from its purchase date until the day before
    its hand-over, and is under way from then until the day before its delivery.
    One that never got there counts up to the last date if any of its records has a status
    that says so (:data:`WAITING`, :data:`UNDER_WAY`), and not at all otherwise.
    The dates run from the first to the last purchase date without gaps.

    Each order becomes at most five changes of the two counts.  They are added up per
    date before one task, which then sees a row per day, turns them into running totals.
    """
    has = lambda statuses: F.coalesce(F.max(F.trim("order_status").isin(*statuses)), F.lit(False))
    each = order_times(orders, "order_id", is_waiting=has(WAITING), is_under_way=has(UNDER_WAY))
    bought, sent, received = (F.to_date(c) for c in ("purchased", "handed_over", "delivered"))

    def change(day: Column, when: Column, waiting: int = 0, under_way: int = 0, purchases: int = 0) -> Column:
        return F.struct(F.when(when, day).alias("day"), F.lit(waiting).alias("waiting"),
                        F.lit(under_way).alias("under_way"), F.lit(purchases).alias("purchases"))

    waited = F.when(sent.isNull(), F.col("is_waiting")).otherwise(bought < sent)
    travelled = F.when(received.isNull(), F.col("is_under_way")).otherwise(sent < received)
    changes = each.select(F.inline(F.array(
        change(bought, F.lit(True), purchases=1),
        change(bought, waited, waiting=1), change(sent, bought.isNotNull() & waited, waiting=-1),
        change(sent, travelled, under_way=1), change(received, sent.isNotNull() & travelled, under_way=-1))))
    days = changes.where("day IS NOT NULL").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("waiting", "under_way", "purchases")])

    everything, in_order = Window.partitionBy(), Window.orderBy("day")
    purchase_day = F.when(F.col("purchases") > 0, F.col("day"))
    spans = days.select(
        F.greatest("day", F.min(purchase_day).over(everything)).alias("first"),
        F.least(F.date_sub(F.lead("day").over(in_order), 1), F.max(purchase_day).over(everything)).alias("last"),
        F.sum("waiting").over(in_order).alias("waiting_orders"),
        F.sum("under_way").over(in_order).alias("orders_under_way"))
    # The counts of a day hold until the next day with a change.
    return spans.where("first <= last").select(
        F.explode(F.sequence("first", "last")).alias("order_date"), "waiting_orders", "orders_under_way")
