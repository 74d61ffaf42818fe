"""The state report as it stood on earlier days.

Customers can land after their orders.  Until then their orders count under no state,
so each later landing moves counts of earlier orders.  Instead of joining
everything again for every day, each pair of an order and a customer record is
counted once, on the day from which both are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.operators.enrich import JOIN_KEY
from orderlake.plans.report import MEASURE, PERSON, STATE

ROWS = "joined_row_count"


def _changes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """What each ``day`` adds to or takes from the two counts of a state.

    Both sides are first reduced to one row per account and day (and state), so
    an account with very many orders is joined as a few rows.
    """
    day = F.to_date("written_at").alias("day")
    placed = orders.groupBy(F.col(JOIN_KEY).alias("account"), day).agg(F.count(F.lit(1)).alias("orders"))
    known = customers.groupBy(F.col(JOIN_KEY).alias("holder"), day.alias("since"), STATE).agg(
        F.count(F.lit(1)).alias("records"), F.count(PERSON).alias("persons"))
    same = F.col("account").eqNullSafe(F.col("holder"))
    matched = placed.join(known, same).select(
        F.greatest("day", "since").alias("day"), STATE,
        (F.col("orders") * F.col("records")).alias(ROWS), (F.col("orders") * F.col("persons")).alias(MEASURE))

    # Orders count under NULL from their own day until the first customer record lands.
    first = known.groupBy("holder").agg(F.min("since").alias("since"))
    waiting = placed.join(first, same, "left").where(F.col("since").isNull() | (F.col("since") > F.col("day")))
    moves = F.array(F.struct("day", F.col("orders").alias(ROWS)),
                    F.struct(F.col("since").alias("day"), (-F.col("orders")).alias(ROWS)))
    moved = waiting.select(F.inline(moves)).where(F.col("day").isNotNull())
    unknown = moved.select("day", F.lit(None).cast("string").alias(STATE), ROWS, F.lit(0).cast("long").alias(MEASURE))
    return matched.unionByName(unknown).groupBy("day", STATE).agg(F.sum(ROWS).alias(ROWS), F.sum(MEASURE).alias(MEASURE))


def state_report_history(orders: DataFrame, customers: DataFrame, days: DataFrame) -> DataFrame:
    """Per day and customer state, the counts over everything that had landed by its end.

    ``orders`` and ``customers`` are cleaned records with the ``written_at`` of their
    file; ``days`` lists the days to report on as ``report_date``.  ``joined_row_count`` counts the
    rows of the join of both (as in :func:`orderlake.operators.enrich.enrich_orders`) and
    ``unique_customer_count`` those with a person id, as in the state report.  States without rows
    on a day, and days before the first order, have no row.
    """
    in_time = Window.partitionBy(STATE).orderBy("day")
    so_far = _changes(orders, customers).select(
        "day", F.lead("day").over(in_time).alias("next"), STATE,
        *[F.sum(c).over(in_time).cast("bigint").alias(c) for c in (ROWS, MEASURE)]).where(F.col(ROWS) > 0)
    last = days.agg(F.max("report_date")).first()[0]
    until = F.coalesce(F.date_sub("next", 1), F.lit(last).cast("date"))
    held = so_far.where(F.col("day") <= until).select(
        F.explode(F.sequence("day", until)).alias("report_date"), STATE, ROWS, MEASURE)
    return held.join(days.distinct(), "report_date", "left_semi")
