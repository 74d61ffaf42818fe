"""Split CSV scans against files read whole."""

import os
from collections import Counter

from orderlake.plans.ingest import landed_files, parse_landed
from orderlake.sources.csv_files import read_csv_files, scan_csv_files

COLUMNS = ["id", "city", "state"]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def write(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_fields_quotes_and_headers(spark, scratch):
    write(scratch, {
        "a.csv": 'id,city,state\r\n1,"São ""Tomé"", x",SP\r\n2,,NA\r\n\r\n3, edge ,RJ\r\n4,short\r\n5,a,b,c,d\r\n',
        "b.csv": 'state,note,id\nMG,"it is, so",6\nBA,he said "no",7',
        "only_header.csv": "id,city\n", "empty.csv": "", "twice.csv": "id,id,city\n8,9,z\n"})
    got, bad = scan_csv_files(spark, scratch, COLUMNS)
    assert got.columns == [*COLUMNS, "note"]
    assert rows(got) == Counter([
        ("1", 'São "Tomé", x', "SP", None), ("2", None, None, None), ("3", " edge ", "RJ", None), ("4", "short", None, None),
        ("6", None, "MG", "it is, so"), ("7", None, "BA", 'he said "no"'), ("8", "z", None, None)])
    assert [(os.path.basename(r[0]), r[1], r[2]) for r in bad.collect()] == [("a.csv", "5,a,b,c,d", 5)]


def test_one_large_file_is_read_by_several_tasks(spark, scratch):
    write(scratch, {"big.csv": "id,city,state\n" + "".join(f"{i},city {i % 7},SP\n" for i in range(60_000))})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        got, _ = scan_csv_files(spark, scratch, COLUMNS)
        assert got.rdd.getNumPartitions() > 4
        assert got.distinct().count() == got.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_same_rows_as_files_read_whole(spark, scratch, data_dir):
    landing = spark.read.parquet(f"{data_dir}/sf0.01/landing_files.parquet")
    for dataset in ("orders", "customers"):
        folder = os.path.join(scratch, dataset)
        os.makedirs(folder)
        texts = landed_files(landing, dataset).collect()
        write(folder, {f"{i}.csv": r["content"] for i, r in enumerate(texts)})
        first = texts[0]["content"].splitlines()[0].split(",")
        got, bad = scan_csv_files(spark, folder, first, quoted_line_breaks=dataset == "customers")
        whole, whole_bad = parse_landed(read_csv_files(spark, folder, dataset), dataset, got.columns)
        assert rows(got) == rows(whole)
        assert bad.count() == whole_bad.count() > 0


def test_empty_folder_gives_no_rows(spark, scratch):
    got, bad = scan_csv_files(spark, scratch, COLUMNS)
    assert got.columns == COLUMNS and got.count() == bad.count() == 0
