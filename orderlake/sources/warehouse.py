"""The warehouse table that the reports read.

A warehouse target is either a Parquet table at a path (the default for
data-lake deployments) or a JDBC table.  ``load_warehouse`` drops and
recreates the table, so loading twice leaves one copy and a rerun after a
failed load replaces what it left.

``load_warehouse_atomic`` gives readers either the old or the complete new
table: each load writes a new version folder, and the catalog table is
switched to it with ``ALTER TABLE ... SET LOCATION``, a single metastore
update.  Earlier versions stay in place for readers that are still scanning
them; removing old versions is left to the operator's retention policy.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import open_parquet, write_parquet
from orderlake.sources.jdbc import read_jdbc, write_jdbc_replace

log = logging.getLogger("orderlake")


@dataclass(frozen=True)
class ParquetTable:
    """A warehouse table stored as Parquet at ``path``."""

    path: str


@dataclass(frozen=True)
class JdbcTable:
    """A warehouse table in a database reached over JDBC."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    # Options of read_jdbc that split the read into parallel parts.
    read_options: dict = field(default_factory=dict)


def load_warehouse(df: DataFrame, target: ParquetTable | JdbcTable) -> int:
    """Replace the warehouse table with ``df``; return and log the row count."""
    if isinstance(target, ParquetTable):
        rows = write_parquet(df, target.path, label="warehouse")
    else:
        rows = write_jdbc_replace(df, target.url, target.table, target.properties)
    log.info("warehouse: %d rows loaded", rows)
    return rows


def read_warehouse(spark: SparkSession, target: ParquetTable | JdbcTable) -> DataFrame:
    """The whole warehouse table."""
    if isinstance(target, ParquetTable):
        return open_parquet(spark, target.path)
    return read_jdbc(spark, target.url, target.table, target.properties, **target.read_options)


def switch_table(spark: SparkSession, table: str, path: str) -> None:
    """Point catalog ``table`` at the Parquet table under ``path``.

    Columns that the new version adds are declared first; readers of the old
    version see them as NULL until the switch.
    """
    if spark.catalog.tableExists(table):
        known = {c.lower() for c in spark.table(table).columns}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema
               if f.name.lower() not in known]
        if new:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, path=path, source="parquet")


def load_warehouse_atomic(
    spark: SparkSession, df: DataFrame, table: str, root: str
) -> int:
    """Load ``df`` as a new version under ``root`` and switch catalog ``table`` to it.

    Readers that resolve ``table`` see the previous version until the switch
    and the complete new one after it.
    """
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    rows = write_parquet(df, version, label="warehouse version")
    switch_table(spark, table, version)
    log.info("warehouse: %s now points at %s (%d rows)", table, version, rows)
    return rows
