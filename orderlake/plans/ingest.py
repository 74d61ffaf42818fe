"""Ingest of CSV export files into raw Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import CUSTOMER_COLUMNS, ORDER_COLUMNS
from orderlake.sources.csv_files import scan_csv_files
from orderlake.sources.csv_text import bind_by_header, csv_records, header_names, malformed_records
from orderlake.sources.files import replace_parquet

log = logging.getLogger("orderlake")

DATASET_COLUMNS = {"customers": CUSTOMER_COLUMNS, "orders": ORDER_COLUMNS}
FILE_GROUPS = 65_536


def landed_files(files: DataFrame, dataset: str) -> DataFrame:
    """The landing-table rows of one dataset, with the columns parsing needs."""
    return files.where(F.col("dataset") == dataset).select("file_name", "content")


def output_columns(
    spark: SparkSession,
    files: DataFrame,
    dataset: str,
    extra_columns: Sequence[str] | None = None,
) -> list[str]:
    """The dataset's columns, then the other header names, sorted.

    ``extra_columns`` are always included.  The other header names are
    found with one distinct aggregation over the file headers; only that
    list of names reaches the driver.
    """
    base = list(DATASET_COLUMNS[dataset])
    names = {r["name"] for r in header_names(landed_files(files, dataset)).collect()}
    extra = sorted((names | set(extra_columns or ())) - set(base))
    return base + extra


def parse_landed(
    files: DataFrame, dataset: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Raw rows of a dataset, bound by header name, and its quarantine.

    Returns ``(rows, quarantine)``: ``rows`` has ``columns`` as text, one row
    per record (repeats kept); ``quarantine`` lists records with too many
    fields by file name, start line and field count.
    """
    records = csv_records(landed_files(files, dataset))
    return bind_by_header(records, columns), malformed_records(records)


def landed_records(files: DataFrame, dataset: str) -> DataFrame:
    """A dataset's records in their usual columns, each with the ``written_at`` of its file."""
    of_dataset = files.where(F.col("dataset") == dataset).select("file_name", "content", "written_at")
    return bind_by_header(csv_records(of_dataset), DATASET_COLUMNS[dataset], keep=("written_at",))


def quarantine_all(files: DataFrame) -> DataFrame:
    """Records with more fields than their file's header, over every file."""
    return malformed_records(csv_records(files.select("file_name", "content")))


@dataclass(frozen=True)
class IngestResult:
    rows: int
    quarantined: int
    table_path: str
    quarantine_path: str


def ingest_dataset(
    spark: SparkSession,
    files: DataFrame,
    dataset: str,
    table_path: str,
    quarantine_path: str,
    extra_columns: Sequence[str] | None = None,
) -> IngestResult:
    """Parse a dataset's landed files into Parquet, replacing ``table_path``.

    Records with too many fields go to ``quarantine_path`` instead.  The row
    count is logged.  Nothing is cached: while the rows are written, each task notes which
    of :data:`FILE_GROUPS` groups of files hold such records, and only those files are
    read again for the quarantine.
    """
    columns = output_columns(spark, files, dataset, extra_columns)
    landed, malformed = landed_files(files, dataset), Observation()
    group = F.pmod(F.xxhash64("file_name"), F.lit(FILE_GROUPS))
    records = csv_records(landed).observe(
        malformed, F.collect_set(F.when(F.size("fields") > F.size("header"), group)).alias("groups"))
    n = replace_parquet(spark, bind_by_header(records, columns), table_path, label=f"ingest {dataset}")
    concerned = landed.where(group.isin(malformed.get["groups"]))
    q = replace_parquet(spark, malformed_records(csv_records(concerned)), quarantine_path, label=f"quarantine {dataset}")
    if q:
        log.warning("ingest %s: %d records with too many fields quarantined", dataset, q)
    log.info("ingest %s: %d rows", dataset, n)
    return IngestResult(n, q, table_path, quarantine_path)


def ingest_csv_files(
    spark: SparkSession,
    path: str,
    dataset: str,
    table_path: str,
    quarantine_path: str,
    extra_columns: Sequence[str] = (),
    quoted_line_breaks: bool = True,
) -> IngestResult:
    """Read the CSV export files under ``path`` into a raw Parquet table, replacing it.

    Columns, missing values and quarantine are those of :func:`ingest_dataset`, but the quarantine
    holds the text of each bad record instead of its line number.  Set
    ``quoted_line_breaks`` to False for exports whose fields hold none: then every file is
    split among tasks, whatever its size.  Nothing is cached.
    """
    base = list(DATASET_COLUMNS[dataset])
    rows, bad = scan_csv_files(spark, path, base, quoted_line_breaks)
    missing = sorted(set(extra_columns) - set(rows.columns))
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in missing})
    rows = rows.select(*base, *sorted(set(rows.columns) - set(base)))
    n = replace_parquet(spark, rows, table_path, label=f"ingest {dataset}")
    q = replace_parquet(spark, bad, quarantine_path, label=f"quarantine {dataset}")
    log.info("ingest %s: %d rows, %d records with too many fields quarantined", dataset, n, q)
    return IngestResult(n, q, table_path, quarantine_path)
