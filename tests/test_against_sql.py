"""Each job against SQL that states its result, on the sf0.01 and odd tables."""

import pytest

from orderlake.plans import queries as q
from orderlake.plans import queries_sql as s
from tests.helpers import assert_same_rows

TABLES = ["shop_customers", "shop_orders", "order_updates"]

CASES = [
    (q.cleaned_customers, s.CLEANED_CUSTOMERS_SQL),
    (q.cleaned_orders, s.CLEANED_ORDERS_SQL),
    (q.cleaned_orders_strict, s.CLEANED_ORDERS_STRICT_SQL),
    (q.orders_timestamp_audit, s.TIMESTAMP_AUDIT_SQL),
    (q.quarantined_timestamps, s.BAD_TIMESTAMPS_SQL),
    (q.enriched_orders, s.ENRICHED_ORDERS_SQL),
    (q.enriched_orders_sql_equality, s.ENRICHED_ORDERS_SQL_EQUALITY_SQL),
    (q.orders_without_customer, s.ORDERS_WITHOUT_CUSTOMER_SQL),
    (q.customer_ids_held_twice, s.CUSTOMER_IDS_HELD_TWICE_SQL),
    (q.warehouse_after_load, s.ENRICHED_ORDERS_SQL),
    (q.warehouse_after_atomic_load, s.ENRICHED_ORDERS_SQL),
    (q.published_state_report, s.STATE_ROW_COUNTS_SQL),
    (q.published_distinct_state_report, s.STATE_DISTINCT_COUNTS_SQL),
    (q.states_top_five, s.TOP_FIVE_STATES_SQL),
    (q.distinct_persons_by_state, s.STATE_DISTINCT_COUNTS_SQL),
    (q.state_counts_side_by_side, s.STATE_BOTH_COUNTS_SQL),
    (q.stage_counts, s.STAGE_ROW_COUNTS_SQL),
    (q.orders_with_extracts, s.ORDERS_WITH_EXTRACTS_SQL),
    (q.state_report_with_extracts, s.STATE_REPORT_WITH_EXTRACTS_SQL),
    (q.delivery_delay_per_state, s.DELIVERY_DELAY_BY_STATE_SQL),
    (q.monthly_orders_per_status, s.MONTHLY_ORDERS_BY_STATUS_SQL),
    (q.order_statuses_over_time, s.ORDER_STATUS_HISTORY_SQL),
    (q.purchases_by_cohort, s.CUSTOMER_COHORTS_SQL),
    (q.open_orders_by_day, s.DAILY_OPEN_ORDERS_SQL),
    (q.order_pasts, s.ORDER_HISTORY_FEATURES_SQL),
    (q.customers_with_places, s.CUSTOMERS_WITH_PLACES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    tables_dir = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, TABLES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salted_join_on_real_data_matches_sql(spark, data_dir, folder):
    from orderlake.operators.cleaning import clean_customers, clean_orders
    from orderlake.operators.enrich import enrich_orders, orphan_orders
    from orderlake.operators.joins import HotKeyPolicy, hot_keys

    d = f"{data_dir}/{folder}"
    orders = clean_orders(spark.read.parquet(f"{d}/shop_orders.parquet"))
    customers = clean_customers(spark.read.parquet(f"{d}/shop_customers.parquet"))
    # Low enough that the busiest account (and the NULL ids) count as hot.
    policy = HotKeyPolicy(tasks=50, sample_fraction=1.0)
    assert len(hot_keys(orders, "customer_id", policy)) >= 1
    assert_same_rows(enrich_orders(orders, customers, policy=policy), s.ENRICHED_ORDERS_SQL, d, TABLES)
    assert_same_rows(orphan_orders(orders, customers, policy=policy), s.ORDERS_WITHOUT_CUSTOMER_SQL, d, TABLES)
