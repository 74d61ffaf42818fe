"""Ready-to-run jobs over a folder of extract tables.

Each function takes a session and the folder holding the extract tables
(``shop_customers``, ``shop_orders``, ``order_updates``, ``landing_files``
as Parquet) and returns a DataFrame.  Jobs that store tables write them to a
fresh run folder under the session's shared checkpoint folder and return the
stored result read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import (
    bad_timestamps,
    clean_customers,
    clean_orders,
    timestamp_audit,
)
from orderlake.operators.enrich import duplicate_customer_ids, enrich_orders, orphan_orders
from orderlake.operators.places import complete_places
from orderlake.operators.status_history import order_status_history
from orderlake.operators.upsert import MERGED_COLUMNS, merge_extracts, upsert_order_extracts
from orderlake.plans import report as rpt
from orderlake.plans.cohorts import customer_cohorts
from orderlake.plans.ingest import ingest_dataset, landed_records, quarantine_all
from orderlake.plans.join_balance import join_balance
from orderlake.plans.landing_history import state_report_history
from orderlake.plans.lateness import late_delivery_risk
from orderlake.plans.open_orders import daily_open_orders
from orderlake.plans.person_history import order_history_features
from orderlake.plans.pipeline import build_warehouse, orders_etl_run
from orderlake.plans.tables import read_table
from orderlake.session import new_run_dir
from orderlake.sources.files import replace_parquet, rewrite_parquet
from orderlake.sources.warehouse import ParquetTable, load_warehouse, load_warehouse_atomic

log = logging.getLogger("orderlake")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_customers(read_table(spark, tables_dir, "shop_customers"))


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_orders(read_table(spark, tables_dir, "shop_orders"))


def _stored(spark: SparkSession, df: DataFrame, job: str, label: str) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/{label}"
    replace_parquet(spark, df, path, label=label)
    return spark.read.parquet(path)


# Cleaning ---------------------------------------------------------------


def cleaned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records with padded postal codes and upper-case city and state."""
    return _stored(spark, _customers(spark, tables_dir), "clean_customers", "customers")


def cleaned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records with parsed timestamps, filled approval time, lower-case status."""
    return _stored(spark, _orders(spark, tables_dir), "clean_orders", "orders")


def cleaned_orders_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order cleaning where only exact ``yyyy-MM-dd HH:mm:ss`` text parses."""
    return clean_orders(read_table(spark, tables_dir, "shop_orders"), timestamp_format="strict")


def orders_timestamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present, parsed, unparsable and filled counts per order timestamp column."""
    return timestamp_audit(read_table(spark, tables_dir, "shop_orders"))


def quarantined_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present but unparsable timestamp texts, stored as a side table of cleaning."""
    bad = bad_timestamps(read_table(spark, tables_dir, "shop_orders"))
    return _stored(spark, bad, "clean_orders", "bad_timestamps")


def customers_with_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records whose missing city or state is taken from others with their postal code."""
    return complete_places(_customers(spark, tables_dir))


# Joining ----------------------------------------------------------------


def enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned order with its customer's attributes (left join, NULL-safe key)."""
    merged = enrich_orders(_orders(spark, tables_dir), _customers(spark, tables_dir))
    return _stored(spark, merged, "enrich_orders", "merged")


def enriched_orders_sql_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrich join with SQL equality, so NULL account ids never match."""
    return enrich_orders(_orders(spark, tables_dir), _customers(spark, tables_dir), null_safe=False)


def orders_without_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (order_id, customer_id) of orders whose account matches no customer."""
    return orphan_orders(_orders(spark, tables_dir), _customers(spark, tables_dir))


def customer_ids_held_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account ids held by several customer rows, with row and version counts."""
    return duplicate_customer_ids(read_table(spark, tables_dir, "shop_customers"))


# Warehouse and reports ---------------------------------------------------


def _warehouse(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, dict]:
    run = new_run_dir(spark, job)
    target = ParquetTable(f"{run}/warehouse")
    result = build_warehouse(
        spark,
        read_table(spark, tables_dir, "shop_customers"),
        read_table(spark, tables_dir, "shop_orders"),
        run,
        target,
    )
    return run, result.stage_rows


def _warehouse_table(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    run, _ = _warehouse(spark, tables_dir, job)
    return spark.read.parquet(f"{run}/warehouse")


def warehouse_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table's contents after replacing it with the merged orders."""
    return _warehouse_table(spark, tables_dir, "load_warehouse")


def warehouse_after_atomic_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the merged orders as a new table version and switch readers to it at once."""
    run = new_run_dir(spark, "load_warehouse_atomic")
    merged = enrich_orders(_orders(spark, tables_dir), _customers(spark, tables_dir))
    table = "orderlake_warehouse_" + run.rsplit("/", 1)[-1][:12]
    load_warehouse_atomic(spark, merged, table, f"{run}/warehouse")
    return spark.table(table)


def published_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying a person id per state, sorted, top five logged, one CSV file written."""
    run, _ = _warehouse(spark, tables_dir, "state_report")
    return rpt.publish_state_report(spark.read.parquet(f"{run}/warehouse"), f"{run}/report")


def published_distinct_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report counting distinct persons per state, exported like the row-count report."""
    run, _ = _warehouse(spark, tables_dir, "state_report_distinct")
    return rpt.publish_state_report(
        spark.read.parquet(f"{run}/warehouse"), f"{run}/report", distinct=True
    )


def states_top_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five states with the most warehouse rows carrying a person id."""
    return rpt.top_states(_warehouse_table(spark, tables_dir, "top_states"))


def distinct_persons_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct person ids per state in the warehouse table."""
    return rpt.distinct_customers_by_state(
        _warehouse_table(spark, tables_dir, "distinct_customers_by_state")
    )


def approx_persons_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct persons per state (1% relative std. error)."""
    return rpt.approx_distinct_customers_by_state(
        _warehouse_table(spark, tables_dir, "approx_distinct_customers_by_state")
    )


def state_counts_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and distinct-person count per state."""
    return rpt.state_counts_both(_warehouse_table(spark, tables_dir, "state_counts_both"))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the job's stages: customers, orders, merged and loaded rows."""
    _, rows = _warehouse(spark, tables_dir, "stage_row_counts")
    return spark.createDataFrame(
        [(stage, int(n)) for stage, n in rows.items()], "stage string, row_count bigint"
    )


# Later extracts ----------------------------------------------------------


def orders_with_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later extracts merged into the stored cleaned orders table, newest winning.

    The cleaned orders are stored first; the extracts are then merged into
    that table in place (replaced only once the merged copy is complete).
    """
    path = f"{new_run_dir(spark, 'upsert_order_extracts')}/orders"
    replace_parquet(spark, _orders(spark, tables_dir), path, label="clean orders")
    extracts = clean_orders(read_table(spark, tables_dir, "order_updates"))
    rewrite_parquet(spark, path, lambda current: merge_extracts(current, extracts))
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


def state_report_with_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state report rebuilt over orders merged with their newest extracts."""
    run = new_run_dir(spark, "state_report_after_updates")
    orders = upsert_order_extracts(
        _orders(spark, tables_dir), clean_orders(read_table(spark, tables_dir, "order_updates"))
    ).drop("extracted_at")
    replace_parquet(spark, orders, f"{run}/orders", label="updated orders")
    merged = enrich_orders(spark.read.parquet(f"{run}/orders"), _customers(spark, tables_dir))
    target = ParquetTable(f"{run}/warehouse")
    load_warehouse(merged, target)
    return rpt.publish_state_report(spark.read.parquet(target.path), f"{run}/report")


# CSV export files ----------------------------------------------------------


def _ingested(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    run = new_run_dir(spark, f"ingest_{dataset}")
    res = ingest_dataset(
        spark,
        read_table(spark, tables_dir, "landing_files"),
        dataset,
        f"{run}/raw",
        f"{run}/quarantine",
        extra_columns=("export_note",),
    )
    return spark.read.parquet(res.table_path)


def ingested_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers CSV export files as one raw table, fields bound by header name."""
    return _ingested(spark, tables_dir, "customers")


def ingested_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders CSV export files as one raw table, fields bound by header name."""
    return _ingested(spark, tables_dir, "orders")


def malformed_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV records with more fields than their file's header: file, start line, field count."""
    return quarantine_all(read_table(spark, tables_dir, "landing_files"))


def landed_files_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from landed CSV files to the warehouse table and the state report."""
    run = new_run_dir(spark, "orders_etl_run")
    result = orders_etl_run(
        spark,
        read_table(spark, tables_dir, "landing_files"),
        run,
        ParquetTable(f"{run}/warehouse"),
        f"{run}/report",
    )
    return result.report


# Histories ------------------------------------------------------------------


def order_statuses_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status of every order and the time span in which it held."""
    return order_status_history(
        _orders(spark, tables_dir), clean_orders(read_table(spark, tables_dir, "order_updates")))


def purchases_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons who buy again, by month of first purchase and months since then."""
    return customer_cohorts(_warehouse_table(spark, tables_dir, "customer_cohorts"))


def _landed_backlog(spark: SparkSession, tables_dir: str, run: str) -> tuple[str, str]:
    """Cleaned orders and customers of the backlog files, stored with their files' landing times."""
    files = read_table(spark, tables_dir, "backlog_files")
    paths = f"{run}/orders", f"{run}/customers"
    replace_parquet(spark, clean_orders(landed_records(files, "orders")), paths[0], "backlog orders")
    replace_parquet(spark, clean_customers(landed_records(files, "customers")), paths[1], "backlog customers")
    return paths


def state_report_by_landing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state report as it stood at the end of every day on which files landed."""
    orders, customers = _landed_backlog(spark, tables_dir, new_run_dir(spark, "state_report_history"))
    days = read_table(spark, tables_dir, "backlog_files").select(F.to_date("written_at").alias("report_date"))
    return state_report_history(spark.read.parquet(orders), spark.read.parquet(customers), days.distinct())


def backlog_join_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per task of the enrich join over the backlog, in which one account holds a third of all orders."""
    run = new_run_dir(spark, "join_balance")
    return join_balance(spark, *_landed_backlog(spark, tables_dir, run), f"{run}/balance")


# Punctuality and volume ------------------------------------------------------


def delivery_delay_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered, late and total days late per customer state of the warehouse rows."""
    return rpt.delivery_delay_by_state(_warehouse_table(spark, tables_dir, "delivery_delay_by_state"))


def monthly_orders_per_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned orders per purchase month and status."""
    return rpt.monthly_orders_by_status(_orders(spark, tables_dir))


def open_orders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders waiting for hand-over and orders with the carrier, for every day."""
    return daily_open_orders(_orders(spark, tables_dir))


def order_pasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each order's person had ordered and received by then."""
    return order_history_features(_warehouse_table(spark, tables_dir, "order_history_features"))


def late_order_risks(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """The risk of a late arrival for orders handed over since ``cutoff``, learned from earlier ones."""
    return late_delivery_risk(spark, _orders(spark, tables_dir), cutoff, new_run_dir(spark, "late_delivery_risk"))
