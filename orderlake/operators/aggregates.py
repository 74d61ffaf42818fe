"""Per-group counts, report ordering and top-k.

All aggregates are hash aggregates with map-side partial aggregation, so a
group holding a large share of rows (one state holds about 40% of orders)
is pre-combined in every task before the shuffle.  The exact distinct count
is planned by Spark as a two-level aggregate whose first shuffle is keyed on
(group, value), which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_group(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per ``key`` value (NULL is a group), the number of non-NULL ``value``s."""
    return df.groupBy(key).agg(F.count(F.col(value)).alias(alias))


def count_distinct_by_group(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per ``key`` value, the number of distinct non-NULL ``value``s (exact)."""
    return df.groupBy(key).agg(F.count_distinct(F.col(value)).alias(alias))


def approx_count_distinct_by_group(
    df: DataFrame, key: str, value: str, alias: str, log_buckets: int = 14
) -> DataFrame:
    """Per ``key`` value, a HyperLogLog estimate of the distinct non-NULL count.

    A sketch has two to the ``log_buckets`` buckets (14: about 0.8% relative
    standard error) and is merged map-side, so its cost does not grow with the
    group size.  An all-NULL group estimates exactly 0.
    """
    sketch = F.hll_sketch_agg(F.col(value), log_buckets)
    return df.groupBy(key).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(alias)
    )


def count_and_distinct_by_group(
    df: DataFrame, key: str, value: str, count_alias: str, distinct_alias: str
) -> DataFrame:
    """Both counts in one aggregation."""
    return df.groupBy(key).agg(
        F.count(F.col(value)).alias(count_alias),
        F.count_distinct(F.col(value)).alias(distinct_alias),
    )


def report_order(measure: str, key: str) -> list[Column]:
    """Measure descending, then key ascending with NULL last: a total order."""
    return [F.desc(measure), F.asc_nulls_last(key)]


def sort_report(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Globally sort a report by :func:`report_order`."""
    return df.orderBy(*report_order(measure, key))


def top_k(df: DataFrame, measure: str, key: str, k: int = 5) -> DataFrame:
    """The first ``k`` rows in report order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*report_order(measure, key)).limit(k)
