"""Generic column-level table transforms."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.missing import null_if_missing


def replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace (or add) columns by name, keeping every other column in place."""
    return df.withColumns(dict(exprs)) if exprs else df


def transform_if_present(
    df: DataFrame, columns: list[str] | tuple[str, ...], fn: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``fn`` to each listed column that the table has; skip the others.

    The schema is checked while the plan is built, so optional columns of a
    raw extract can be absent without failing the job.
    """
    present = [c for c in columns if c in df.columns]
    return replace_columns(df, {c: fn(F.col(c)) for c in present})


def fill_from_column(target: Column | str, source: Column | str) -> Column:
    """Fill NULLs of ``target`` from ``source`` in the same row."""
    return F.coalesce(
        F.col(target) if isinstance(target, str) else target,
        F.col(source) if isinstance(source, str) else source,
    )


def null_missing_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Map missing-value tokens to NULL in every string column (or the listed ones)."""
    string_cols = [
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"
    ]
    targets = [c for c in (columns or string_cols) if c in string_cols]
    return replace_columns(df, {c: null_if_missing(F.col(c)) for c in targets})
