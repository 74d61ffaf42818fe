"""The order job end to end: raw extracts -> warehouse table -> state report.

Every stage writes its output to its own folder and the next stage reads
that folder back, which cuts the lineage (a lost executor recomputes from
the last written table, not from the raw files) and makes a rerun after a
stop give the same outputs: each write replaces its target, and no input
is ever overwritten.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.cleaning import clean_customers, clean_orders
from orderlake.operators.enrich import enrich_orders
from orderlake.operators.joins import DEFAULT_HOT_KEYS, HotKeyPolicy
from orderlake.plans.ingest import ingest_dataset
from orderlake.plans.report import publish_state_report
from orderlake.sources.files import replace_parquet
from orderlake.sources.warehouse import JdbcTable, ParquetTable, load_warehouse, read_warehouse

log = logging.getLogger("orderlake")


@dataclass
class PipelineResult:
    """Row counts per stage, the output locations and the sorted report."""

    stage_rows: dict[str, int] = field(default_factory=dict)
    warehouse: ParquetTable | JdbcTable | None = None
    report_path: str | None = None
    report: DataFrame | None = None


def build_warehouse(
    spark: SparkSession,
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    work_dir: str,
    warehouse: ParquetTable | JdbcTable,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
    null_safe: bool = True,
) -> PipelineResult:
    """Clean both inputs, left-join them and replace the warehouse table.

    Stage counts: ``customers`` and ``orders`` (input rows; cleaning keeps
    every row), ``merged`` and ``loaded``.  Each is logged as its stage ends.
    A Parquet warehouse receives the merged rows directly; a JDBC warehouse
    is loaded from the merged Parquet table under ``work_dir``.
    """
    work = work_dir.rstrip("/")
    rows: dict[str, int] = {}
    # The two cleaning stages are independent: submit them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(
            replace_parquet, spark, clean_customers(raw_customers),
            f"{work}/clean/customers", "clean customers",
        )
        orders = pool.submit(
            replace_parquet, spark, clean_orders(raw_orders), f"{work}/clean/orders", "clean orders"
        )
        rows["customers"], rows["orders"] = customers.result(), orders.result()
    result = merge_and_load(
        spark,
        spark.read.parquet(f"{work}/clean/customers"),
        spark.read.parquet(f"{work}/clean/orders"),
        work,
        warehouse,
        policy=policy,
        null_safe=null_safe,
    )
    result.stage_rows = {**rows, **result.stage_rows}
    return result


def merge_and_load(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    work_dir: str,
    warehouse: ParquetTable | JdbcTable,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
    null_safe: bool = True,
) -> PipelineResult:
    """Left-join cleaned orders to cleaned customers and replace the warehouse.

    Stage counts ``merged`` and ``loaded`` are logged as each stage ends.
    """
    work = work_dir.rstrip("/")
    result = PipelineResult(warehouse=warehouse)
    rows = result.stage_rows
    merged = enrich_orders(orders, customers, null_safe=null_safe, policy=policy)
    if isinstance(warehouse, ParquetTable):
        # The merged table is written once, straight into the warehouse
        # location (drop and recreate); the load is checked by counting the
        # stored table, which Parquet answers from file footers.
        rows["merged"] = replace_parquet(spark, merged, warehouse.path, "merge into warehouse")
        rows["loaded"] = spark.read.parquet(warehouse.path).count()
    else:
        rows["merged"] = replace_parquet(spark, merged, f"{work}/merged", "merge")
        rows["loaded"] = load_warehouse(spark.read.parquet(f"{work}/merged"), warehouse)
    for stage, n in rows.items():
        log.info("stage %s: %d rows", stage, n)
    return result


def orders_etl_run(
    spark: SparkSession,
    files: DataFrame,
    work_dir: str,
    warehouse: ParquetTable | JdbcTable,
    report_path: str,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
    distinct: bool = False,
) -> PipelineResult:
    """Landed CSV export files -> raw Parquet -> warehouse -> CSV report.

    ``files`` is the landing table (``file_name``, ``dataset``, ``content``).
    Records with too many fields are quarantined under ``work_dir``.  The
    report file is kept.
    """
    work = work_dir.rstrip("/")
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = {
            dataset: pool.submit(
                ingest_dataset, spark, files, dataset,
                f"{work}/raw/{dataset}", f"{work}/quarantine/{dataset}",
            )
            for dataset in ("customers", "orders")
        }
        ingested = {dataset: f.result() for dataset, f in futures.items()}
    result = build_warehouse(
        spark,
        spark.read.parquet(ingested["customers"].table_path),
        spark.read.parquet(ingested["orders"].table_path),
        work,
        warehouse,
        policy=policy,
    )
    result.report = publish_state_report(read_warehouse(spark, warehouse), report_path, distinct)
    result.report_path = report_path
    return result
