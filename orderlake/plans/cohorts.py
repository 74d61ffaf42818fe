"""Customer retention by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.plans.report import PERSON


def customer_cohorts(warehouse: DataFrame) -> DataFrame:
    """How many persons of each cohort buy again, by months since their first purchase.

    A cohort are the persons whose earliest purchase is in ``cohort_month``.
    ``active_customers`` counts those of them who bought ``months_after`` calendar
    months later, ``cohort_size`` all of them.  Rows without a person or a purchase
    time don't count; months in which nobody of a cohort bought have no row.

    A person's months are collected as a set, in every task first, so a person
    with very many orders is shuffled as a few months.  That is the only large shuffle.
    """
    at = F.col("order_purchase_timestamp")
    month = (F.year(at) * 12 + F.month(at) - 1).alias("month")
    bought = warehouse.where(F.col(PERSON).isNotNull() & at.isNotNull()).select(PERSON, month)
    months = bought.groupBy(PERSON).agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month")).groupBy(
        "first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count(F.lit(1)).alias("active_customers"))
    first_day = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    # Everybody of a cohort bought in its first month.
    size = F.first("active_customers").over(Window.partitionBy("first").orderBy("months_after"))
    return active.select(first_day.alias("cohort_month"), "months_after", "active_customers", size.alias("cohort_size"))
