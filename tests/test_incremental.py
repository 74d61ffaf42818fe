"""Incremental runs end where one full run over all files ends."""

import datetime as dt
import os

from collections import Counter

from orderlake.plans.incremental import incremental_run, ingest_new_files
from orderlake.plans.pipeline import orders_etl_run
from orderlake.sources.warehouse import ParquetTable

T = dt.datetime
SCHEMA = "file_name string, dataset string, content string, written_at timestamp_ntz"
C_HEAD = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state"
O_HEAD = "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at"
# Made-up landed files for the test.
FILES = [
    ("landing/orders/1.csv", "orders", O_HEAD + "\no1,c1,created,2022-01-01 10:00:00,\no2,c2,created,2022-01-02,\n", T(2024, 1, 1)),
    ("landing/customers/1.csv", "customers", C_HEAD + "\nc1,u1,1151,x,sp\n", T(2024, 1, 2)),
    # c2 arrives after its order; a second record of c1 multiplies o1.
    ("landing/customers/2.csv", "customers", C_HEAD + "\nc2,u2,2,y,rj\nc1,u1,1151,x,SP\n", T(2024, 1, 3)),
    # A header column that no earlier file had.
    ("landing/orders/3.csv", "orders", O_HEAD + ",channel\no9,c2,created,2022-01-05,,web\n", T(2024, 1, 4)),
    ("landing/orders/2.csv", "orders", O_HEAD + "\no3,c2,shipped,2022-01-03 10:00:00,bad,extra\no4,,created,2022-01-04,\n", T(2024, 1, 4)),
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_incremental_runs_equal_full_run(spark, scratch):
    landing = spark.createDataFrame(FILES, SCHEMA)
    state = os.path.join(scratch, "state")
    inc_wh = ParquetTable(os.path.join(scratch, "inc_wh"))
    report = os.path.join(scratch, "inc_report")
    for cut in (T(2024, 1, 1), T(2024, 1, 3), T(2024, 1, 4), T(2024, 1, 4)):
        result = incremental_run(spark, landing.where(landing.written_at <= cut), state, inc_wh, report)
    full_wh = ParquetTable(os.path.join(scratch, "full_wh"))
    full = orders_etl_run(spark, landing, os.path.join(scratch, "full"), full_wh,
                          os.path.join(scratch, "full_report"))
    assert [tuple(r) for r in result.report.collect()] == [tuple(r) for r in full.report.collect()]
    inc_rows = spark.read.parquet(inc_wh.path)
    full_rows = spark.read.parquet(full_wh.path)
    assert inc_rows.schema == full_rows.schema
    assert rows(inc_rows) == rows(full_rows)
    assert result.stage_rows["loaded"] == 5
    ledger = spark.read.parquet(os.path.join(state, "ledger"))
    assert ledger.count() == len(FILES)


def test_stopped_run_is_redone_without_repeats(spark, scratch):
    landing = spark.createDataFrame(FILES, SCHEMA)
    state = os.path.join(scratch, "state")
    # A run that stopped after writing raw records but before its ledger
    # entry: simulated by raw output under a batch id the ledger never names.
    stray = os.path.join(state, "raw", "orders", "batch=stopped")
    spark.createDataFrame([("o1", "c1", "created", None, None, None, None, None, None)],
                          "order_id string, customer_id string, order_status string, "
                          "order_purchase_timestamp string, order_approved_at string, "
                          "order_delivered_carrier_date string, order_delivered_customer_date string, "
                          "order_estimated_delivery_date string, export_note string").write.parquet(stray)
    wh = ParquetTable(os.path.join(scratch, "wh"))
    result = incremental_run(spark, landing, state, wh, os.path.join(scratch, "r"))
    # Five order records land, one has too many fields: four valid rows, and
    # the uncommitted stray batch adds nothing.
    assert result.stage_rows["orders"] == 4


def test_stop_before_update_and_catalog_target(spark, scratch):
    landing = spark.createDataFrame(FILES, SCHEMA)
    state = os.path.join(scratch, "state")
    table = "inc_wh_test"
    incremental_run(spark, landing.where(landing.written_at <= T(2024, 1, 2)), state, table,
                    os.path.join(scratch, "r"))
    # A run that committed its files but stopped before updating the table.
    ingest_new_files(spark, landing.where(landing.written_at <= T(2024, 1, 3)), state)
    result = incremental_run(spark, landing, state, table, os.path.join(scratch, "r"))
    full_wh = ParquetTable(os.path.join(scratch, "full_wh"))
    full = orders_etl_run(spark, landing, os.path.join(scratch, "full"), full_wh,
                          os.path.join(scratch, "full_report"))
    assert [tuple(r) for r in result.report.collect()] == [tuple(r) for r in full.report.collect()]
    full_rows = spark.read.parquet(full_wh.path)
    assert sorted(spark.table(table).columns) == sorted(full_rows.columns)
    assert rows(spark.table(table).select(*full_rows.columns)) == rows(full_rows)
    spark.sql(f"DROP VIEW {table}")


def test_run_without_new_files_writes_no_version(spark, scratch):
    landing = spark.createDataFrame(FILES, SCHEMA)
    state, table = os.path.join(scratch, "state"), ParquetTable(os.path.join(scratch, "wh"))
    files = lambda: sorted((p, f, os.stat(os.path.join(p, f)).st_mtime_ns) for p, _, fs in os.walk(scratch) for f in fs)
    first = incremental_run(spark, landing, state, table, os.path.join(scratch, "r"))
    report, before = first.report.collect(), files()
    second = incremental_run(spark, landing, state, table, os.path.join(scratch, "r"))
    assert os.listdir(os.path.join(state, "versions")) == ["version=1"]
    assert first.stage_rows == second.stage_rows
    assert second.report.collect() == report and files() == before
    # Another place for the outputs still gets them.
    other = ParquetTable(os.path.join(scratch, "other"))
    assert incremental_run(spark, landing, state, other, os.path.join(scratch, "r")).report.collect() == report
    assert rows(spark.read.parquet(other.path)) == rows(spark.read.parquet(table.path))


def test_small_arrival_writes_only_the_batches_it_concerns(spark, scratch):
    days = range(1, 6)
    # Made-up daily files: each day's order and, for day 2 only, a customer that lands on day 5.
    files = [(f"o{d}", "orders", f"{O_HEAD}\no{d},c{d},created,2022-01-0{d},\n", T(2024, 1, d)) for d in days]
    files += [(f"c{d}", "customers", f"{C_HEAD}\nc{d},u{d},1,x,sp\n", T(2024, 1, 5 if d == 2 else d)) for d in days]
    landing, state = spark.createDataFrame(files, SCHEMA), os.path.join(scratch, "state")
    written = []
    for d in days:
        result = incremental_run(spark, landing.where(landing.written_at <= T(2024, 1, d)), state, "daily_wh",
                                 os.path.join(scratch, "r"))
        version = os.path.join(state, "merged", "since=1", f"version={d}")
        written.append(sum(f.startswith("batch=") for f in os.listdir(version)))
    assert written == [1, 1, 1, 1, 2]
    assert [tuple(r) for r in result.report.collect()] == [("SP", 5)]
    assert spark.table("daily_wh").where("customer_id = 'c2' AND customer_unique_id = 'u2'").count() == 1
    spark.sql("DROP VIEW daily_wh")
