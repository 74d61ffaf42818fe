"""Timestamp parsing that never depends on the session time zone.

Order timestamps arrive as text in several ISO-8601 shapes.  Values become
``TIMESTAMP_NTZ`` (zone-less) holding the wall-clock time as written: a zone
suffix is dropped, not applied, so ``10:56:33-03:00`` stays ``10:56:33``.
Each row is parsed on its own; there is no format guessing from other rows.

The shape is checked with a regular expression first and the canonical text
is then cast with ``try_cast``, which rejects impossible dates and times
(``2022-02-30``, ``24:00:00``) by returning NULL.  Everything stays inside
Spark's JVM expressions and whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters trimmed from both ends before the lenient parse.
_EDGE_SPACE = " \t\n\x0B\f\r"

# yyyy-MM-dd, then optionally 'T' or a space and HH:mm[:ss[.f{1,9}]], then an
# optional zone: Z, +HH, +HHmm, +HH:mm (or with '-').  Group 1 is the
# date-time without the zone.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
)

# Exactly yyyy-MM-dd HH:mm:ss, nothing around it.
STRICT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# 'yyyy-MM-dd HH:mm:ss.' is 20 characters; six more keep microseconds.
_MICROS_TEXT_LENGTH = 26


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(col: Column | str) -> Column:
    """Parse ISO-8601-like text to ``TIMESTAMP_NTZ``; anything else is NULL.

    Surrounding white space is trimmed.  A bare date means midnight, a
    fraction is truncated to microseconds and a zone suffix is ignored.
    """
    c = _col(col)
    trimmed = F.trim(c, F.lit(_EDGE_SPACE))
    local = F.regexp_extract(trimmed, ISO_TIMESTAMP_PATTERN, 1)
    canonical = F.substring(F.translate(local, "T", " "), 1, _MICROS_TEXT_LENGTH)
    # A value that does not match extracts '', which try_cast turns into NULL.
    general = canonical.try_cast("timestamp_ntz")
    # Most values are exactly yyyy-MM-dd HH:mm:ss; they need no rewriting.
    return F.when(_is_plain(c), c.try_cast("timestamp_ntz")).otherwise(general)


def _is_plain(c: Column) -> Column:
    return (F.length(c) == 19) & c.rlike(STRICT_TIMESTAMP_PATTERN)


def parse_strict_timestamp(col: Column | str) -> Column:
    """Parse only exact ``yyyy-MM-dd HH:mm:ss`` text naming a real instant."""
    c = _col(col)
    return F.when(_is_plain(c), c.try_cast("timestamp_ntz"))


def parse_timestamp_as(col: Column | str, pattern: str) -> Column:
    """Parse text of exactly one form, such as ``dd/MM/yyyy HH:mm``.

    ``pattern`` is made of ``yyyy``, ``MM``, ``dd`` and optionally ``HH``, ``mm`` and
    ``ss``, each once; everything else in it stands for itself.  Text of another
    form, or naming no real date and time, is NULL.
    """
    parts = re.split("(yyyy|MM|dd|HH|mm|ss)", pattern)
    fields = parts[1::2]
    if len(set(fields)) != len(fields) or not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"{pattern!r} must name yyyy, MM and dd, and no field twice")
    shape = "".join(rf"(\d{{{len(p)}}})" if i % 2 else re.escape(p) for i, p in enumerate(parts))
    at = {f: f"${i + 1}" for i, f in enumerate(fields)}
    time = ":".join(at.get(f, "00") for f in ("HH", "mm", "ss"))
    c = _col(col)
    text = F.regexp_replace(c, rf"^{shape}\z", f"{at['yyyy']}-{at['MM']}-{at['dd']} {time}")
    return F.when(c.rlike(rf"^{shape}\z"), text.try_cast("timestamp_ntz"))


_MICROS_PER_DAY = 86_400_000_000


def ntz_from_epoch_micros(col: Column | str) -> Column:
    """Turn microseconds since 1970-01-01 (wall clock) into ``TIMESTAMP_NTZ``.

    Built with interval arithmetic, so no session time zone is involved.
    """
    us = _col(col).cast("long")
    days = ((us - F.pmod(us, F.lit(_MICROS_PER_DAY))).cast("decimal(20,0)") / F.lit(_MICROS_PER_DAY)).cast("long")
    rem_us = (us - days * F.lit(_MICROS_PER_DAY)).cast("decimal(20,0)")
    rem_secs = (rem_us / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rem_secs)
