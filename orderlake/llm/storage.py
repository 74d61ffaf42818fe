"""Intermediate tables of multi-step jobs, kept in the shared run folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    Later steps then depend on files that outlive any executor, and the work
    behind them runs once however often the result is read.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task; memory that one has used is returned before the next.

    Workers stay alive between stages, and what they hold would be missing there.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def stretches(sizes: Iterable[int | None], limit: int) -> Iterator[slice]:
    """Cut rows of the given sizes into stretches of at most ``limit`` together, or one row."""
    first = total = i = 0
    for i, size in enumerate(sizes, 1):
        if i - 1 > first and total + (size or 0) > limit:
            yield slice(first, i - 1)
            first, total = i - 1, 0
        total += size or 0
    if i > first:
        yield slice(first, i)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    An expression named inside a lambda is otherwise evaluated again for
    every element the lambda visits.
    """
    return F.transform(F.array(value), body)[0]
