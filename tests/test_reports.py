"""Report order, export file, plans and the approximate count."""

import glob
import os


from orderlake.operators.cleaning import clean_customers, clean_orders
from orderlake.operators.enrich import enrich_orders
from orderlake.plans.report import (
    approx_distinct_customers_by_state,
    distinct_customers_by_state,
    publish_state_report,
    state_report,
    top_states,
)

SCHEMA = "customer_state string, customer_unique_id string"


def test_order_breaks_ties_by_state_with_null_last(spark):
    rows = [("b", "1"), ("a", "2"), (None, "3"), (" a", None), ("c", "4"), ("c", "5")]
    report = state_report(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in report.collect()] == [("c", 2), ("a", 1), ("b", 1), (None, 1), (" a", 0)]


def test_top_k_plan_is_take_ordered(spark):
    df = spark.createDataFrame([("a", "1")], SCHEMA)
    plan = top_states(df)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_published_csv_is_one_ordered_file_with_exact_values(spark, scratch):
    rows = [(" NV", "1"), ("NV", "2"), ("NV", "3"), ('a"b', "4"), (None, "5")]
    path = os.path.join(scratch, "report")
    publish_state_report(spark.createDataFrame(rows, SCHEMA), path)
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines == [
        "customer_state,unique_customer_count",
        "NV,2",
        " NV,1",
        '"a""b",1',
        ",1",
    ]


def test_plans_stay_in_the_jvm(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    merged = enrich_orders(
        clean_orders(spark.read.parquet(f"{d}/shop_orders.parquet")),
        clean_customers(spark.read.parquet(f"{d}/shop_customers.parquet")),
    )
    for df in (merged, state_report(merged), distinct_customers_by_state(merged)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    df = clean_orders(spark.read.parquet(f"{d}/shop_orders.parquet")).select("order_status")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_status:string>" in plan


def test_approximate_count_within_five_percent(spark, data_dir):
    d = f"{data_dir}/sf0.1"
    merged = enrich_orders(
        clean_orders(spark.read.parquet(f"{d}/shop_orders.parquet")),
        clean_customers(spark.read.parquet(f"{d}/shop_customers.parquet")),
    ).cache()
    exact = {r[0]: r[1] for r in distinct_customers_by_state(merged).collect()}
    approx = {r[0]: r[1] for r in approx_distinct_customers_by_state(merged).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        assert (approx[state] == 0) == (n == 0)
        assert abs(approx[state] - n) <= 0.05 * n
    merged.unpersist()
