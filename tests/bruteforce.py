"""A plain-Python restatement of the job's rules, used as a brute-force check.

It parses CSV with the standard ``csv`` module and applies the cleaning,
join and report rules row by row.  It is slow and only meant for small
tables in tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict

from orderlake.functions.missing import MISSING_TOKENS

TOKENS = set(MISSING_TOKENS)
CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
]
TS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status"] + TS
ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?",
    re.ASCII,
)


def missing(v):
    return v is None or v in TOKENS


def value(v):
    return None if missing(v) else v


def parse_iso(v):
    if v is None:
        return None
    m = ISO.fullmatch(v.strip(" \t\n\x0b\f\r"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    micro = int((frac or "").ljust(6, "0")[:6])
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        return None


def records(files):
    """(file_name, start_line, header, fields) per non-blank record after the header."""
    out = []
    for name, content in files:
        reader = csv.reader(io.StringIO(content, newline=""))
        prev, header = 0, None
        for rec in reader:
            start, prev = prev + 1, reader.line_num
            if not rec:
                continue
            if header is None:
                header = rec
                continue
            out.append((name, start, header, rec))
    return out


def ingest(files, columns):
    rows, bad = [], []
    for name, start, header, rec in records(files):
        if len(rec) > len(header):
            bad.append((name, start, len(rec)))
            continue
        pos = {}
        for i, h in enumerate(header):
            pos.setdefault(h, i)
        rows.append(
            tuple(value(rec[pos[c]]) if c in pos and pos[c] < len(rec) else None for c in columns)
        )
    return rows, bad


def clean_customer(r):
    cid, uid, z, city, state = (value(v) for v in r[:5])
    return (cid, uid, z.zfill(5) if z is not None else None,
            city.upper() if city is not None else None,
            state.upper() if state is not None else None) + tuple(value(v) for v in r[5:])


def clean_order(r):
    oid, cid, status = (value(v) for v in r[:3])
    ts = [parse_iso(value(v)) for v in r[3:8]]
    if ts[1] is None:
        ts[1] = ts[0]
    return (oid, cid, status.lower() if status is not None else None, *ts) + tuple(
        value(v) for v in r[8:]
    )


def enrich(orders, customers):
    by_key = defaultdict(list)
    for c in customers:
        by_key[c[0]].append(c)
    out = []
    for o in orders:
        matches = by_key.get(o[1], [])
        if not matches:
            out.append(o[:8] + (None, None, None, None))
        for c in matches:
            out.append(o[:8] + c[1:5])
    return out


def state_report(merged):
    counts = Counter()
    for r in merged:
        counts[r[11]] += 0 if r[8] is None else 1
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
