"""The risk that an order arrives after its promised date, judged at hand-over.

An order is late when its way takes more days than were left at hand-over.  The
model is therefore the distribution of days under way among past deliveries, and an
order's risk is the share of them that took longer than it has left.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.operators.order_times import order_times
from orderlake.sources.files import replace_parquet

log = logging.getLogger("orderlake")

LONGEST = 366  # days under way; anything longer counts as this


def learn_days_under_way(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The late probability for every number of days left at hand-over.

    ``orders`` are those of :func:`order_times`.  Only deliveries completed before
    ``cutoff`` are used.  The result has a row for each ``days_left`` from -1
    to :data:`LONGEST`.  One is added to both outcomes, so with nothing to learn from every
    probability is a half.
    """
    before = F.lit(cutoff).cast("timestamp_ntz")
    past = orders.where((F.col("handed_over") < before) & (F.col("delivered") < before))
    days = F.datediff(F.to_date("delivered"), F.to_date("handed_over"))
    took = past.groupBy(F.greatest(F.lit(0), F.least(F.lit(LONGEST), days)).alias("days")).count()
    left = orders.sparkSession.range(-1, LONGEST + 1, numPartitions=1).select(F.col("id").cast("int").alias("days_left"))
    counts = left.join(took, F.col("days_left") == F.col("days"), "left").select(
        "days_left", F.coalesce("count", F.lit(0)).alias("deliveries"))
    longer = F.sum("deliveries").over(Window.orderBy("days_left").rowsBetween(1, Window.unboundedFollowing))
    total = F.sum("deliveries").over(Window.partitionBy())
    return counts.select("days_left", ((F.coalesce(longer, F.lit(0)) + 1) / (total + 2)).alias("late_probability"))


def score_orders(orders: DataFrame, model: DataFrame, since: dt.datetime) -> DataFrame:
    """The risk of every order handed over at or after ``since`` that has a promised date.

    ``was_late`` is NULL until the order is delivered.  Neither it nor the delivery has any
    part in the probability.
    """
    left = F.datediff(F.to_date("promised"), F.to_date("handed_over"))
    scored = orders.where(F.col("promised").isNotNull() & (F.col("handed_over") >= F.lit(since).cast("timestamp_ntz")))
    return scored.withColumn("days_left", F.greatest(F.lit(-1), F.least(F.lit(LONGEST), left))).join(
        F.broadcast(model), "days_left").select(
        "order_id", "late_probability", (F.to_date("delivered") > F.to_date("promised")).alias("was_late"))


def fit_of_scores(scores: DataFrame) -> dict[str, float | int | None]:
    """How well scores match orders already delivered.

    ``ranked_right`` is the share of pairs of a late and a punctual order in which the late
    one scored higher (ties count half).  Scores are few, so orders are counted
    per score first.
    """
    late = F.col("was_late").cast("int")
    by_score = scores.where("was_late IS NOT NULL").groupBy("late_probability").agg(
        F.sum(late).alias("late"), F.sum(1 - late).alias("punctual"))
    below = F.sum("punctual").over(Window.orderBy("late_probability")) - F.col("punctual") / 2
    row = by_score.withColumn("won", F.col("late") * below).agg(
        F.sum(F.col("late") + F.col("punctual")).alias("orders"),
        F.try_divide(F.sum("late"), F.sum(F.col("late") + F.col("punctual"))).alias("late_share"),
        F.try_divide(F.sum(F.col("late_probability") * (F.col("late") + F.col("punctual"))),
                     F.sum(F.col("late") + F.col("punctual"))).alias("mean_probability"),
        F.try_divide(F.sum("won"), F.sum("late") * F.sum("punctual")).alias("ranked_right")).first()
    return row.asDict()


def late_delivery_risk(spark: SparkSession, orders: DataFrame, cutoff: dt.datetime, run_dir: str) -> DataFrame:
    """Learn from deliveries before ``cutoff``, store the model, and score the orders since.

    ``orders`` are cleaned.  The model is kept under ``run_dir`` for later scoring, and its
    fit is logged.  Returns ``order_id``, ``late_probability`` and ``was_late``.
    """
    replace_parquet(spark, order_times(orders, "order_id"), f"{run_dir}/orders", "order times")
    each = spark.read.parquet(f"{run_dir}/orders")
    replace_parquet(spark, learn_days_under_way(each, cutoff), f"{run_dir}/model", "days under way")
    scores = score_orders(each, spark.read.parquet(f"{run_dir}/model"), cutoff)
    log.info("late delivery risk: %s", fit_of_scores(scores))
    return scores
