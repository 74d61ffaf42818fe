"""CSV export files on disk (or object storage).

Both ways to read them bind fields to columns by each file's own header and set
records with too many fields apart.

``scan_csv_files`` is for large exports: Spark's CSV reader splits every file among
tasks.  A line break then always ends a record, unless ``quoted_line_breaks`` is set,
which gives each file to one task again.

``read_csv_files`` reads files whole, one row per file, for the parser of landed
file text (:mod:`orderlake.sources.csv_text`).  It suits very many small files and
also tells on which line a bad record starts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.missing import null_if_missing
from orderlake.sources.csv_text import split_fields

RAW_RECORD = "__record"
HEADER_READERS = 16  # headers read at once


def read_csv_files(spark: SparkSession, path: str, dataset: str | None = None) -> DataFrame:
    """The files under ``path`` as ``file_name``, ``dataset``, ``content`` rows.

    ``path`` may be a folder, a glob or a single file; folders are read
    recursively.  ``dataset`` labels every row (for example ``customers``).
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    )
    return files.select("file_name", F.lit(dataset).cast("string").alias("dataset"), "content")


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header's column names.  Blank files have none."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").collect()

    def header(file: str) -> list[str]:
        lines = spark.read.text(file).where(F.trim("value") != "").limit(1)
        found = lines.select(split_fields(F.regexp_replace("value", "\\r$", "")).alias("names")).first()
        return found["names"] if found else []

    files = [r["path"] for r in listed]
    by_header = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if names:
                by_header[tuple(names)].append(file)
    return by_header


def scan_csv_files(
    spark: SparkSession, path: str, columns: Sequence[str], quoted_line_breaks: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Rows and bad records of the CSV files under ``path``, each file split among tasks.

    Returns ``(rows, quarantine)``.  ``rows`` has ``columns``, then the other header
    names, sorted, all as text; missing values and columns that a file lacks are NULL, and short
    records are padded with NULL.  ``quarantine`` holds ``file_name``, ``record`` and ``field_count`` of
    records with more fields than their file's header.

    Only the header of each file is read first, by a small job of its own.  Files with the same
    header are then one scan, so the plan grows with the number of different headers.
    """
    by_header = _headers(spark, path)
    extra = sorted({n for names in by_header for n in names if n} - set(columns))
    rows = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*columns, *extra]))
    bad = spark.createDataFrame([], "file_name string, record string, field_count int")
    found_rows, found_bad = [], []
    for names, files in sorted(by_header.items()):
        # Places, not names, because a header may name a column twice.
        places = [f"c{i}" for i in range(len(names))]
        scan = spark.read.schema(", ".join(f"{p} string" for p in [*places, RAW_RECORD])).options(
            header=True, quote='"', escape='"', multiLine=quoted_line_breaks, columnPruning=False,
            columnNameOfCorruptRecord=RAW_RECORD).csv(files)
        # Spark keeps the text of records that are too short or too long, but not for queries
        # on that text alone.  A record with too many fields never equals its first one.
        fields = F.when(F.col(RAW_RECORD).isNotNull(), F.size(split_fields(F.regexp_replace(RAW_RECORD, "\\r?\\n?$", ""))))
        counted = scan.withColumn("__fields", F.coalesce(fields, F.lit(0)))
        too_many = (F.col("__fields") > len(names)) & ~F.col(places[0]).eqNullSafe(F.col(RAW_RECORD))
        value = {n: null_if_missing(F.col(p)) for p, n in reversed([*zip(places, names)])}
        found_rows.append(counted.where(~too_many).select(
            *[value.get(c, F.lit(None).cast("string")).alias(c) for c in [*columns, *extra]]))
        found_bad.append(counted.where(too_many).select(
            F.col("_metadata.file_path").alias("file_name"), F.col(RAW_RECORD).alias("record"),
            F.col("__fields").alias("field_count")))
    return reduce(DataFrame.union, found_rows or [rows]), reduce(DataFrame.union, found_bad or [bad])
