"""Parsing CSV export files that are held as text, one file per row.

The landing table stores each export file whole in a ``content`` column.
Files are small (a header and up to a few thousand records), so each one is
split into records inside its own row with JVM regular expressions: there is
no Python worker, no shuffle and no per-file driver work, and the number of
files can grow without limit.

CSV rules (those of the pandas/Python readers the exports were made for):

* fields are comma-separated; a field that *starts* with a double quote is
  quoted and may hold commas, line breaks and doubled quotes (each standing
  for one quote); quotes elsewhere are literal;
* lines end in LF or CRLF; blank lines are skipped;
* the first record is the header and values bind to columns by header name;
* a record with fewer fields than its header is padded with NULL, one with
  more fields is not output but quarantined with its file and start line.

All patterns use possessive quantifiers, so matching is linear and the
regex engine keeps no backtracking stack for long fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.missing import null_if_missing

# A quoted field: quote, text with doubled quotes, closing quote, then any
# literal characters up to the next delimiter.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"[^,\n]*+'
# An unquoted field: must not start with a quote.
_PLAIN = r'[^,\n"][^,\n]*+'
_FIELD = rf"(?:{_QUOTED}|{_PLAIN})?+"
# One record and its line end (or the end of the text).
RECORD_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+(?:\n|\z)"
# One field followed by its delimiter; records get a trailing comma appended.
FIELD_PATTERN = rf"({_QUOTED}|{_PLAIN}|),"
# A quoted field split into its quoted body and trailing literal text.
_UNQUOTE_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def split_fields(record: Column) -> Column:
    """The unquoted fields of one record."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        body = F.regexp_extract(f, _UNQUOTE_PATTERN, 1)
        tail = F.regexp_extract(f, _UNQUOTE_PATTERN, 2)
        return F.when(
            f.startswith('"') & f.rlike(_UNQUOTE_PATTERN),
            F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail),
        ).otherwise(f)

    return F.transform(raw, unquote)


def _newlines(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def spread_files(files: DataFrame) -> DataFrame:
    """Spread files over the cluster's cores when the table has fewer partitions.

    A landing table stored as a few row groups would otherwise be parsed by
    a few tasks.  Large landing tables already have more partitions than
    cores and are left as they are (no shuffle).
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def _once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, computed once per row.

    The per-file arrays below are read several times, some inside lambdas
    that run once per record.  A one-element ``explode`` makes Spark evaluate
    the expression a single time and hand later expressions the stored
    value, instead of inlining the whole-file regex into every use.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _split_files(files: DataFrame, content: str) -> DataFrame:
    """Per file: its other columns, ``header`` fields and raw ``__records``.

    Each match of :data:`RECORD_PATTERN` is a record (or a blank line) with
    its line end, and matches follow each other without gaps, so match
    ``k`` (from 0) starts on line ``1 + k`` plus the line breaks inside
    earlier records.  Only records holding a line break (quoted, and rare)
    enter that sum, so numbering is linear in the file size and needs no
    running array.
    """
    others = [c for c in files.columns if c != content]
    df = _once(files, F.regexp_extract_all(F.col(content), F.lit(RECORD_PATTERN), 0), "__m")
    df = _once(
        df.drop(content),
        F.transform(
            F.col("__m"),
            lambda m, k: F.struct(F.regexp_replace(m, r"\r?\n\z", "").alias("text"), k.alias("k")),
        ),
        "__e",
    ).drop("__m")
    df = _once(
        df,
        F.filter(
            F.transform(F.col("__e"), lambda e: F.struct(e["k"].alias("k"), _newlines(e["text"]).alias("n"))),
            lambda b: b["n"] > 0,
        ),
        "__breaks",
    )
    df = _once(df, F.filter(F.col("__e"), lambda e: e["text"] != ""), "__nonblank").drop("__e")
    records = F.col("__nonblank")
    per_file = df.select(
        *others,
        "__breaks",
        F.try_element_at(records, F.lit(1))["text"].alias("__header_text"),
        F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0))).alias("__rest"),
    ).where(F.col("__header_text").isNotNull())
    numbered = F.transform(
        F.col("__rest"),
        lambda r: F.struct(
            r["text"].alias("text"),
            (
                F.lit(1)
                + r["k"]
                + F.aggregate(
                    F.filter(F.col("__breaks"), lambda b: b["k"] < r["k"]),
                    F.lit(0),
                    lambda acc, b: acc + b["n"],
                )
            ).alias("line_number"),
        ),
    )
    return per_file.select(
        *others, split_fields(F.col("__header_text")).alias("header"), numbered.alias("__records")
    )


def csv_records(files: DataFrame, content: str = "content") -> DataFrame:
    """Split each file into records.

    Returns one row per non-blank record after the header with columns
    ``line_number`` (1-based line where the record starts, the header being
    line 1, lines counted by LF), ``header`` and ``fields`` (arrays of
    unquoted text), plus the other input columns.  A file whose content is
    blank yields no rows.
    """
    others = [c for c in files.columns if c != content]
    per_file = _split_files(files if files.isStreaming else spread_files(files), content)
    exploded = per_file.select(*others, "header", F.explode("__records").alias("__r"))
    return exploded.select(
        *others,
        F.col("__r.line_number").alias("line_number"),
        "header",
        split_fields(F.col("__r.text")).alias("fields"),
    )


def bind_by_header(records: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows with at most as many fields as the header, bound to ``columns`` by name.

    A column the file lacks, or a field past the end of a short record, is
    NULL; missing-value tokens are NULL.  All values stay text.  Columns of the
    file itself that are named in ``keep`` follow as they are.
    """
    ok = records.where(F.size("fields") <= F.size("header"))

    def bound(name: str) -> Column:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return null_if_missing(F.when(idx > 0, F.try_element_at(F.col("fields"), idx)))

    return ok.select(*[bound(c).alias(c) for c in columns], *keep)


def malformed_records(records: DataFrame, file_name: str = "file_name") -> DataFrame:
    """Records with more fields than their file's header."""
    return records.where(F.size("fields") > F.size("header")).select(
        F.col(file_name).alias("file_name"),
        F.col("line_number").cast("int").alias("line_number"),
        F.size("fields").cast("int").alias("field_count"),
    )


def header_names(files: DataFrame, content: str = "content") -> DataFrame:
    """Distinct header names over all files (one small aggregation).

    Only each file's first record is matched, not the whole content.
    """
    first = F.regexp_extract(F.col(content), r"^(?:\r?\n)*+(" + RECORD_PATTERN + ")", 1)
    header = split_fields(F.regexp_replace(first, r"\r?\n\z", ""))
    return (
        files.select(F.explode(header).alias("name"))
        .where(F.length("name") > 0)
        .distinct()
    )
