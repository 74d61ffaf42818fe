"""Personal data in texts: found at anchors, then bounded and validated locally.

One Aho-Corasick pass over a text finds its anchors: at-signs, plus signs,
digits, URL schemes with a user part, and words that announce an account
number.  A parser for each kind then reads outwards from its anchor and
validates what it finds, so the cost lies in the single pass and long stretches
without anchors cost nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlake.llm.storage import trimmed

KINDS = ["email", "ip", "card", "phone", "login", "iban", "account"]  # the order of spans

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([A-Za-z0-9._~%+-]+:[^\s/@:]+)@")
_IBAN = re.compile(r"[^A-Za-z0-9]{0,3}(?=([A-Z]{2})[0-9]{2})")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?))?[ :#=]{1,3}([0-9](?:[ -]?[0-9]){7,16})(?![0-9])", re.IGNORECASE)
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Characters of an IBAN by country code, from the IBAN registry.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

Span = tuple[str, int, int]


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ["@", "+", "://", *"0123456789"]:
        found.add_word(anchor, (len(anchor), "digit" if anchor.isdigit() else anchor))
    for cue in ("iban", "account", "acct"):
        for form in (cue, cue.upper(), cue.capitalize()):
            found.add_word(form, (len(cue), "iban" if cue == "iban" else "account"))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


@cache
def _iban_of(length: int) -> re.Pattern:
    groups, rest = divmod(length - 4, 4)
    tail = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
    return re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}(?![A-Za-z0-9])")


def _iban_end(text: str, start: int, country: str) -> int | None:
    """Where the valid IBAN at ``start`` ends.

    Its country prescribes the length, so capitals that follow are not taken for
    a part of it; for codes outside the registry every length is tried.
    """
    lengths = [_IBAN_LENGTHS[country]] if country in _IBAN_LENGTHS else range(34, 14, -1)
    for length in lengths:
        if m := _iban_of(length).match(text, start):
            plain = m[0].replace(" ", "")
            if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return m.end()
    return None


def find_personal_data(text: str) -> list[Span]:
    """All spans ``(kind, start, end)`` in code points, by kind, then start.

    The spans of one kind never overlap; those of different kinds may.  A
    candidate that fails its check is skipped whole.
    """
    spans: dict[str, list[Span]] = {k: [] for k in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next candidate of a kind may start

    def candidate(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans[kind].append((kind, start, end))

    run_end = -1  # of the digits being read, so that only the first of a run is an anchor
    for last, (length, anchor) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            first, run_end = at != run_end, at + 1
            if first and at >= free["ip"] and (m := _IP.match(text, at)):
                candidate("ip", at, m.end(), all(p.lstrip("0").zfill(3) <= "255" and len(p.lstrip("0")) <= 3
                                                 for p in m[0].split(".")))
            if first and at >= free["card"] and (m := _DIGITS.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                candidate("card", at, m.end(), 16 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                candidate("email", start, m.end(), True)
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                candidate("phone", at, m.end(), 8 <= sum(c in "0123456789" for c in m[0]) <= 15)
        elif anchor == "://":
            if m := _LOGIN.match(text, at):
                candidate("login", *m.span(1), True)
        elif anchor == "iban":
            if last + 1 >= free["iban"] and (m := _IBAN.match(text, last + 1)):
                if end := _iban_end(text, m.end(), m[1]):
                    candidate("iban", m.end(), end, True)
        elif last + 1 >= free["account"] and (m := _ACCOUNT.match(text, last + 1)):
            candidate("account", *m.span(1), True)
    return [s for kind in KINDS for s in spans[kind]]


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets.

    Overlapping spans are replaced once, by the kind of the one that starts
    first (ties: the longest).
    """
    out, done = [], 0
    ordered = sorted(spans, key=lambda s: (s[1], -s[2]))
    for i, (kind, start, end) in enumerate(ordered):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
    return pa.RecordBatch.from_pydict(kept | new)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii``, the spans of each whole text, to every row.

    NULL and empty texts have none.  A same-named column is replaced.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trimmed(batches):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(t.as_py() or "")]
                     for t in batch.column("text")]
            yield _with_columns(batch, {"pii": pa.array(found, arrow)})

    rest = docs.drop("pii")
    return rest.mapInArrow(scan, T.StructType([*rest.schema, T.StructField("pii", T.ArrayType(span))]))


def redact_documents(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text``; other columns and all rows stay.

    ``n_chars``, where present, follows the new text.  NULL texts stay NULL.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trimmed(batches):
            texts = batch.column("text").to_pylist()
            clean = [t and redacted(t, find_personal_data(t)) for t in texts]
            new = {"text": pa.array(clean, batch.schema.field("text").type)}
            if "n_chars" in batch.schema.names:
                sizes = [old if a == b else len(b) for a, b, old in
                         zip(texts, clean, batch.column("n_chars").to_pylist())]
                new["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
            yield _with_columns(batch, new)

    return docs.mapInArrow(scan, docs.schema)
