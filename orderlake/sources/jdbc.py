"""JDBC warehouse tables.

Connection settings always come from the caller.  Writes drop, recreate and
fill the table; reads keep zone-less timestamps zone-less and can be split
into parallel range or predicate reads.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("orderlake")


def write_jdbc_replace(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    batchsize: int = 10_000,
    max_connections: int | None = None,
) -> int:
    """Drop, recreate and fill ``table``; return and log the loaded row count.

    Spark commits each partition separately, so a failed load can leave a
    partial table; rerunning replaces it.  ``max_connections`` caps the
    number of concurrent writers (Spark coalesces to that many partitions).
    """
    obs = Observation(f"jdbc_{uuid.uuid4().hex[:8]}")
    writer = (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batchsize))
    )
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    writer.jdbc(url, table, properties=dict(properties))
    rows = int(obs.get["rows"])
    log.info("warehouse: loaded %d rows into %s", rows, table)
    return rows


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a whole table, zone-less timestamps staying ``TIMESTAMP_NTZ``.

    Give ``partition_column`` with bounds and ``num_partitions`` for a
    numeric or time column, or ``predicates`` (one per partition) for string
    keys; otherwise the read is a single task.
    """
    props = {"fetchsize": str(fetchsize), "preferTimestampNTZ": "true", **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def swap_statements(staging: str, table: str) -> list[str]:
    """Drop ``table`` and give its name to ``staging``; the new name takes no schema."""
    return [f"DROP TABLE IF EXISTS {table}", f"ALTER TABLE {staging} RENAME TO {table.rsplit('.', 1)[-1]}"]


def swap_jdbc_table(spark: SparkSession, url: str, staging: str, table: str,
                    properties: Mapping[str, str]) -> None:
    """Replace ``table`` by ``staging`` in one transaction (for databases with
    transactional DDL, such as PostgreSQL).  Runs two statements on the Spark
    driver; no data passes through it."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for statement in swap_statements(staging, table):
            stmt.execute(statement)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def load_jdbc_atomic(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                     batchsize: int = 10_000) -> int:
    """Load a staging table, then swap it in so readers never see a partial load."""
    staging = f"{table}_{uuid.uuid4().hex[:12]}"  # two loads at once don't meet
    rows = write_jdbc_replace(df, url, staging, properties, batchsize=batchsize)
    swap_jdbc_table(df.sparkSession, url, staging, table, properties)
    return rows
