"""Incremental runs of the order job over newly landed CSV files.

State lives under ``state_dir``:

* ``raw/<dataset>/batch=<id>`` -- parsed records of each run's new files;
* ``clean/<dataset>/batch=<id>`` -- the same records cleaned;
* ``quarantine/<dataset>/batch=<id>`` -- their malformed records;
* ``ledger/batch=<id>`` -- the names of the files a run handled;
* ``merged/since=<m>/version=<n>/batch=<id>`` -- merged rows of the orders of a batch, as of version n;
* ``versions/version=<n>`` -- for each batch, the version that holds its current rows;
* ``published/version=<n>`` -- which versions reached warehouse and report.

A run parses and cleans only files whose names are not in the ledger,
writes their records under a fresh batch id and then writes the ledger
entries; the ledger write is the commit.  Batches without ledger entries
(left by a run that stopped) are ignored, and their files are handled again
by the next run, so a stop at any point neither loses nor repeats a file.

The merged table is then brought up to date.  Only these batches of orders are
joined with all customers and written:

* those committed since the last version;
* earlier ones with an order whose account is among the customer records committed
  since then, so a customer arriving after its orders is attached to them.

All other batches stay where an earlier version wrote them.  Customers mostly land
close to their orders, so a small arrival writes a small part of the table however long the
history is.  Writing the list of batches commits the version; a warehouse that
is a catalog view then moves to it in one step and without a copy.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean_customers, clean_orders
from orderlake.operators.enrich import JOIN_KEY, enrich_orders
from orderlake.operators.joins import DEFAULT_HOT_KEYS, HotKeyPolicy, keyed_join
from orderlake.plans.ingest import DATASET_COLUMNS, output_columns, parse_landed
from orderlake.plans.pipeline import PipelineResult
from orderlake.plans.report import publish_state_report, state_report
from orderlake.sources.files import path_exists, replace_parquet, write_parquet
from orderlake.sources.warehouse import ParquetTable, read_warehouse

log = logging.getLogger("orderlake")

BATCH = "batch"
CLEANERS = {"customers": clean_customers, "orders": clean_orders}


def _ledger(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/ledger"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def new_files(spark: SparkSession, landed: DataFrame, state_dir: str) -> DataFrame:
    """Landed files whose names the ledger does not hold, one row per name."""
    files = landed.dropDuplicates(["file_name"])
    ledger = _ledger(spark, state_dir)
    if ledger is None:
        return files
    return files.join(ledger.select("file_name"), "file_name", "left_anti")


def ingest_new_files(
    spark: SparkSession, landed: DataFrame, state_dir: str
) -> tuple[str, int]:
    """Parse, clean and commit the landed files the ledger does not hold.

    Returns the batch id and the number of files committed under it.  Without new
    files nothing is written.
    """
    state = state_dir.rstrip("/")
    batch_id = uuid.uuid4().hex
    fresh = new_files(spark, landed, state).select("file_name", "dataset", "content")
    fresh = fresh.persist()
    try:
        if fresh.isEmpty():
            log.info("incremental run: no new files")
            return batch_id, 0
        for dataset in DATASET_COLUMNS:
            rows, bad = parse_landed(fresh, dataset, output_columns(spark, fresh, dataset))
            raw_path = f"{state}/raw/{dataset}/{BATCH}={batch_id}"
            write_parquet(rows, raw_path, f"ingest {dataset}")
            write_parquet(bad, f"{state}/quarantine/{dataset}/{BATCH}={batch_id}", "quarantine")
            write_parquet(
                CLEANERS[dataset](spark.read.parquet(raw_path)),
                f"{state}/clean/{dataset}/{BATCH}={batch_id}",
                f"clean {dataset}",
            )
        handled = fresh.select("file_name", F.lit(batch_id).alias(BATCH))
        n_files = write_parquet(handled, f"{state}/ledger/{BATCH}={batch_id}", "ledger")
    finally:
        fresh.unpersist()
    log.info("incremental batch %s: %d new files", batch_id, n_files)
    return batch_id, n_files


def _in_batches(spark: SparkSession, state: str, dataset: str, batches: DataFrame) -> DataFrame:
    """Records of the given batches and their batch ids, with every header column that any batch had."""
    stored = spark.read.option("mergeSchema", "true").parquet(f"{state}/clean/{dataset}")
    base = list(DATASET_COLUMNS[dataset])
    extra = sorted(set(stored.columns) - {*base, BATCH})
    return stored.join(batches, BATCH, "left_semi").select(*base, *extra, BATCH)


@dataclass(frozen=True)
class Version:
    """A version of the merged table; all files since version ``since`` have the same columns."""

    state: str
    number: int
    since: int

    @property
    def root(self) -> str:
        return f"{self.state}/merged/since={self.since}"

    @property
    def published(self) -> str:
        return f"{self.state}/published/version={self.number}"

    def query(self, columns: list[str]) -> str:
        """SQL that reads this version's rows, whatever later runs write."""
        names = ", ".join(_quoted(c) for c in columns)
        return (f"SELECT {names} FROM parquet.{_quoted(self.root)} WHERE (version, {BATCH}) IN (SELECT stored_in, {BATCH} "
                f"FROM parquet.{_quoted(f'{self.state}/versions/version={self.number}')} WHERE stored_in <= {self.number})")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.query(self.columns(spark)))

    def columns(self, spark: SparkSession) -> list[str]:
        return [c for c in spark.read.parquet(self.root).columns if c not in ("version", BATCH)]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _latest_version(spark: SparkSession, state: str) -> tuple[Version | None, DataFrame | None]:
    """The newest complete version and where it holds each batch."""
    path = f"{state}/versions"
    if not path_exists(spark, path):
        return None, None
    lists = spark.read.schema(f"{BATCH} string, stored_in int, since int, version int").parquet(path)
    newest = lists.agg(F.max(F.struct("version", "since")).alias("v")).first()["v"]
    if newest is None:
        return None, None
    return Version(state, newest["version"], newest["since"]), lists.where(F.col("version") == newest["version"])


def update_warehouse(
    spark: SparkSession,
    state_dir: str,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
) -> tuple[Version, dict[str, int]]:
    """Bring the merged table up to date with every committed batch.

    Returns the newest version and the stage row counts.  When no batch was committed since
    that version, nothing is written.  When a batch brought a column that no earlier one
    had, all orders are joined again.
    """
    state = state_dir.rstrip("/")
    ledger = _ledger(spark, state)
    if ledger is None:
        raise ValueError(f"nothing has been committed under {state}")
    all_batches = ledger.select(BATCH).distinct()
    customers = _in_batches(spark, state, "customers", all_batches)
    orders = _in_batches(spark, state, "orders", all_batches)
    rows = {"customers": customers.count(), "orders": orders.count()}
    join = lambda some, how: enrich_orders(some, customers.drop(BATCH), policy=how)
    columns = [c for c in join(orders, HotKeyPolicy(enabled=False)).columns if c != BATCH]
    latest, held = _latest_version(spark, state)
    number = latest.number + 1 if latest else 1
    version, changed = Version(state, number, number), all_batches
    if latest and latest.since:
        fresh = all_batches.join(held, BATCH, "left_anti")
        if fresh.isEmpty():
            rows["merged"] = latest.read(spark).count()
            return latest, rows
        if latest.columns(spark) == columns:
            version = Version(state, number, latest.since)
            accounts = customers.join(fresh, BATCH, "left_semi").select(JOIN_KEY).distinct()
            earlier = orders.join(held, BATCH, "left_semi").select(JOIN_KEY, BATCH)
            met = keyed_join(earlier, accounts, JOIN_KEY, "left_semi", policy=policy)
            changed = fresh.unionByName(met.select(BATCH)).distinct()
    changed = changed.persist()
    try:
        merged = join(orders.join(changed, BATCH, "left_semi"), policy).select(*columns, BATCH)
        # Files of even size for every batch, large ones in several.
        write_parquet(merged.hint("rebalance", BATCH), f"{version.root}/version={number}", "merged batches", BATCH)
        stored_in = F.lit(number) if version.since == number else F.coalesce("stored_in", F.lit(number))
        kept = all_batches if version.since == number else all_batches.join(
            held.join(changed, BATCH, "left_anti").select(BATCH, "stored_in"), BATCH, "left")
        write_parquet(kept.select(BATCH, stored_in.cast("int").alias("stored_in"), F.lit(version.since).alias("since")),
                      f"{state}/versions/version={number}", "version")
    finally:
        changed.unpersist()
    rows["merged"] = version.read(spark).count()
    return version, rows


def incremental_run(
    spark: SparkSession,
    landed: DataFrame,
    state_dir: str,
    warehouse: ParquetTable | str,
    report_path: str,
    policy: HotKeyPolicy = DEFAULT_HOT_KEYS,
) -> PipelineResult:
    """Handle the files of ``landed`` not handled before; update the outputs.

    ``landed`` is the landing table as far as it has arrived (``file_name``,
    ``dataset``, ``content``).  ``warehouse`` is the name of a catalog view, which moves
    to the new version without copying, or a Parquet table, which gets a whole copy.  A run that finds no new files, after one
    that completed for the same outputs, writes nothing.  Returns the stage counts and the report.
    """
    ingest_new_files(spark, landed, state_dir)
    version, rows = update_warehouse(spark, state_dir, policy)
    result = PipelineResult(stage_rows=rows, report_path=report_path)
    target = warehouse.path if isinstance(warehouse, ParquetTable) else warehouse
    done, outputs = version.published, f"{target} {report_path}"
    if isinstance(warehouse, ParquetTable):
        result.warehouse = warehouse
    if path_exists(spark, done) and not spark.read.parquet(done).where(F.col("outputs") == outputs).isEmpty():
        table = read_warehouse(spark, warehouse) if isinstance(warehouse, ParquetTable) else spark.table(warehouse)
        rows["loaded"] = table.count()
        result.report = state_report(table)
        return result
    if isinstance(warehouse, ParquetTable):
        replace_parquet(spark, version.read(spark), warehouse.path, "warehouse")
        table = spark.read.parquet(warehouse.path)
    else:
        spark.sql(f"CREATE OR REPLACE VIEW {warehouse} AS {version.query(version.columns(spark))}")
        table = spark.table(warehouse)
    rows["loaded"] = table.count()
    for stage, n in rows.items():
        log.info("stage %s: %d rows", stage, n)
    result.report = publish_state_report(table, report_path)
    spark.createDataFrame([(outputs,)], "outputs string").write.mode("append").parquet(done)
    return result
