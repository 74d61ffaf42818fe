"""CSV text parsing against Python's csv module as a brute-force check."""

import csv
import io

import pytest

from orderlake.plans.ingest import parse_landed
from orderlake.sources.csv_text import bind_by_header, csv_records, header_names, malformed_records

# Made-up export files for the test, with quoting, line-end and width oddities.
FILES = {
    "a.csv": 'customer_id,customer_city,customer_state\nc1,"São Paulo, centro",sp\r\nc2,"say ""hi""",rj\n',
    "b.csv": 'customer_state,customer_id,customer_city\r\nmg,c3,"two\nlines"\r\n\r\npr,c4,plain"quote\npr,c5\n',
    "c.csv": "customer_id,customer_city,customer_state,export_note\nc6,x,y,note\nc7,x,y,note,extra\nc8,NA,,n/a",
    "d.csv": "customer_id,customer_city,customer_state\n",
    "e.csv": 'customer_id,customer_city\n"c9","  spaced  "\n"c10",""\n,\n',
}


def brute_force(files):
    out = []
    for name, content in files.items():
        reader = csv.reader(io.StringIO(content, newline=""))
        prev, header = 0, None
        for rec in reader:
            start, prev = prev + 1, reader.line_num
            if not rec:
                continue
            if header is None:
                header = rec
                continue
            out.append((name, start, tuple(header), tuple(rec)))
    return sorted(out)


@pytest.fixture()
def files_df(spark):
    return spark.createDataFrame(
        [(k, "customers", v) for k, v in FILES.items()], "file_name string, dataset string, content string"
    )


def test_records_match_python_csv(files_df):
    got = sorted(
        (r.file_name, r.line_number, tuple(r.header), tuple(r.fields))
        for r in csv_records(files_df).collect()
    )
    assert got == brute_force(FILES)


def test_binding_by_name_padding_and_quarantine(files_df):
    columns = ["customer_id", "customer_city", "customer_state", "export_note"]
    rows = [tuple(r) for r in bind_by_header(csv_records(files_df), columns).collect()]
    assert ("c3", "two\nlines", "mg", None) in rows
    assert ("c5", None, "pr", None) in rows  # short record padded
    assert ("c8", None, None, None) in rows  # missing-value tokens
    assert ("c9", "  spaced  ", None, None) in rows  # spaces kept
    assert ("c10", None, None, None) in rows  # empty quoted field is missing
    assert (None, None, None, None) in rows  # a record of two empty fields
    assert not any(r[0] == "c7" for r in rows)  # too many fields
    bad = [tuple(r) for r in malformed_records(csv_records(files_df)).collect()]
    assert bad == [("c.csv", 3, 5)]


def test_header_only_and_empty_files_give_no_rows(spark):
    df = spark.createDataFrame(
        [("h.csv", "customers", "customer_id,customer_city\r\n"), ("e.csv", "customers", "")],
        "file_name string, dataset string, content string",
    )
    rows, bad = parse_landed(df, "customers", ["customer_id", "customer_city"])
    assert rows.count() == 0 and bad.count() == 0
    assert rows.columns == ["customer_id", "customer_city"]


def test_header_names(files_df):
    names = {r.name for r in header_names(files_df).collect()}
    assert names == {"customer_id", "customer_city", "customer_state", "export_note"}


def test_landing_files_match_python_csv(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.01/landing_files.parquet")
    contents = {r.file_name: r.content for r in files.select("file_name", "content").collect()}
    got = sorted(
        (r.file_name, r.line_number, tuple(r.header), tuple(r.fields))
        for r in csv_records(files.select("file_name", "content")).collect()
    )
    assert got == brute_force(contents)


def test_files_on_disk_match_python_csv(spark, scratch):
    import os

    from orderlake.sources.csv_files import read_csv_files

    for name, content in FILES.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    files = read_csv_files(spark, scratch, "customers")
    got = sorted(
        (os.path.basename(r.file_name), r.line_number, tuple(r.header), tuple(r.fields))
        for r in csv_records(files.select("file_name", "content")).collect()
    )
    assert got == brute_force(FILES)
