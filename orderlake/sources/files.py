"""Parquet and CSV files.

Writes replace their target.  ``replace_parquet`` first materialises the new
table in a folder of its own and commits it by renaming that folder.  Whatever
step a job is stopped at, one complete table exists, and ``open_parquet`` finds it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timestamps import ntz_from_epoch_micros

log = logging.getLogger("orderlake")

READY = ".__ready"  # ends the name of a complete table that is to take another's place


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging copies only)."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within its file system."""
    fs, p = _hadoop_path(spark, source)
    if not fs.rename(p, _hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_parquet(df: DataFrame, path: str, label: str | None = None, *partition_by: str,
                  compression: str | None = None) -> int:
    """Write ``df`` as Parquet, replacing ``path``; return and log the row count.

    ``compression`` names a codec other than the session's.  The count is collected with an ``Observation`` during the write itself,
    so no second pass over the data is needed.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path, compression=compression)
    rows = int(obs.get["rows"])
    log.info("%s: wrote %d rows to %s", label or "parquet", rows, path)
    return rows


def _put_in_place(spark: SparkSession, path: str) -> str | None:
    """Move the finished table beside ``path`` to it; return where the old one went, if any."""
    old = f"{path}.__old-{uuid.uuid4().hex}"
    existed = path_exists(spark, path)
    if existed:
        move_folder(spark, path, old)
    try:
        move_folder(spark, path + READY, path)
    except Exception:
        if existed:
            move_folder(spark, old, path)
        raise
    return old if existed else None


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a replacement of the table at ``path`` that was stopped after its commit.

    If an old table had been moved aside by then, that copy stays beside ``path`` until
    somebody removes it.
    """
    path = path.rstrip("/")
    if path_exists(spark, path + READY):
        log.warning("finishing a stopped replacement of %s", path)
        old = _put_in_place(spark, path)
        if old:
            remove_own_folder(spark, old)
        spark.catalog.refreshByPath(path)


def open_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that :func:`replace_parquet` maintains, also after a stopped replacement."""
    finish_replacement(spark, path)
    return spark.read.parquet(path)


def replace_parquet(
    spark: SparkSession, df: DataFrame, path: str, label: str | None = None, compression: str | None = None
) -> int:
    """Replace the table at ``path`` with ``df`` only once ``df`` is complete.

    ``df`` may read ``path`` itself (an in-place rewrite).  It is written once, to
    a folder beside ``path``.  Renaming that folder to ``path`` plus ``READY`` is the commit.
    The old table is then moved aside, the new one takes its place, and
    the old one is deleted.  A job stopped before the commit leaves the old table as
    it was; one stopped later leaves the new one to be put in place by the next
    :func:`open_parquet`, :func:`finish_replacement` or replacement.  A step that
    fails is undone.  One job at a time may replace a table.
    """
    path = path.rstrip("/")
    own = staging = f"{path}.__staging-{uuid.uuid4().hex}"
    try:
        rows = write_parquet(df, staging, label=f"{label or 'parquet'} (staged)", compression=compression)
        finish_replacement(spark, path)
        move_folder(spark, staging, path + READY)
        own = path + READY
        old = _put_in_place(spark, path)
    except Exception:
        remove_own_folder(spark, own)
        raise
    if old:
        remove_own_folder(spark, old)
    spark.catalog.refreshByPath(path)
    log.info("%s: replaced %s with %d rows", label or "parquet", path, rows)
    return rows


def rewrite_parquet(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]
) -> int:
    """Transform the table at ``path`` and store the result at the same path."""
    return replace_parquet(spark, transform(open_parquet(spark, path)), path, label="rewrite")


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write one headered CSV part file in the frame's order, replacing ``path``.

    Only for report-sized frames: everything goes through one task.  Values
    are written exactly (no trimming); quotes inside a value are doubled.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_nanosecond_parquet(
    spark: SparkSession, path: str, timestamp_columns: list[str] | tuple[str, ...]
) -> DataFrame:
    """Read Parquet whose timestamps are stored in nanoseconds.

    Spark keeps microseconds, and it reads nanosecond columns only as raw
    longs.  Each listed column is read as a long and truncated to whole
    microseconds (floor division, also correct before 1970), then turned into
    a zone-less timestamp.  Other columns are unchanged.
    """
    reader = spark.read.option("spark.sql.legacy.parquet.nanosAsLong", "true")
    prev = spark.conf.get("spark.sql.legacy.parquet.nanosAsLong", "false")
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        raw = reader.parquet(path)
        # Resolve the schema now, while the setting is on.
        raw = raw.select(*raw.columns)
    finally:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", prev)
    exprs = {}
    for c in timestamp_columns:
        if c in raw.columns:
            ns = F.col(c).cast("long")
            # Exact integer floor division; a double division would lose digits.
            micros = (ns - F.pmod(ns, F.lit(1000))).cast("decimal(20,0)") / F.lit(1000)
            exprs[c] = ntz_from_epoch_micros(micros.cast("long"))
    return raw.withColumns(exprs)


def store_bucketed(
    spark: SparkSession, df: DataFrame, table: str, path: str, key: str, buckets: int
) -> DataFrame:
    """Store ``df`` as catalog table ``table`` at ``path``, bucketed and sorted on ``key``.

    Joins on the bare ``key`` column then read the table without shuffling
    it; only the other side is shuffled into the same ``buckets``.  Returns
    the stored table.
    """
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)
