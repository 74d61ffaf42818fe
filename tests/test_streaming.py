"""Streaming jobs: restarts, repeated input and late rows leave batch results."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq

from orderlake.operators.cleaning import clean_customers, clean_orders
from orderlake.operators.enrich import enrich_orders
from orderlake.operators.upsert import MERGED_COLUMNS, upsert_order_extracts
from orderlake.plans.ingest import parse_landed
from orderlake.plans.report import state_counts
from orderlake.streaming import jobs

T = dt.datetime
ORDER_COLS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string"
)
# Made-up customers and arriving orders for the test.
CUSTOMERS = [
    ("c1", "u1", "1151", "são paulo", "sp"),
    ("c2", "u1", "2000", "rio", "RJ"),
    ("c2", "u9", "2000", "rio", "rj"),
    (None, "u5", "3000", "x", "mg"),
]
CUSTOMER_COLS = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string"
)
ARRIVALS = [
    [
        ("o1", "c1", "DELIVERED", "2022-01-01 10:00:00", "", None, None, "2022-01-09"),
        ("o2", "c2", "created", "2022-01-02T10:00:00Z", "bad", None, None, None),
    ],
    [
        ("o3", "c9", "created", "2022-01-03", None, None, None, None),
        ("o4", None, "created", "2022-01-04 10:00:00", None, None, None, None),
        ("o1", "c1", "DELIVERED", "2022-01-01 10:00:00", "", None, None, "2022-01-09"),
    ],
    [("o5", "c1", " Shipped", "2022-01-05 10:00:00.5", None, None, None, None)],
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def feed(spark, folder, n, data, schema):
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"slice={n}"))


def source(spark, folder, schema):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def run_arrivals(spark, scratch, arrivals, schema, start):
    src, ck = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    snapshots = []
    for n, data in enumerate(arrivals):
        feed(spark, src, n, data, schema)
        q = start(source(spark, src, schema), ck)
        q.awaitTermination()
        assert q.exception() is None
        snapshots.append(n)
    return snapshots


def all_orders(spark):
    return spark.createDataFrame([r for part in ARRIVALS for r in part], ORDER_COLS)


def test_clean_stream_equals_batch(spark, scratch):
    sink = os.path.join(scratch, "clean")
    run_arrivals(spark, scratch, ARRIVALS, ORDER_COLS,
               lambda s, ck: jobs.start_clean_orders_stream(s, sink, ck))
    assert rows(spark.read.parquet(sink)) == rows(clean_orders(all_orders(spark)))


def test_enrich_stream_equals_batch(spark, scratch):
    sink = os.path.join(scratch, "merged")
    customers = clean_customers(spark.createDataFrame(CUSTOMERS, CUSTOMER_COLS))
    run_arrivals(spark, scratch, ARRIVALS, ORDER_COLS,
               lambda s, ck: jobs.start_enrich_orders_stream(s, customers, sink, ck))
    expected = enrich_orders(clean_orders(all_orders(spark)), customers)
    assert rows(jobs.read_batches(spark, sink)) == rows(expected)


def test_running_counts_never_decrease_and_end_at_batch(spark, scratch):
    customers = clean_customers(spark.createDataFrame(CUSTOMERS, CUSTOMER_COLS))
    for distinct in (False, True):
        sink = os.path.join(scratch, f"counts_{distinct}")
        src, ck = os.path.join(scratch, f"src_{distinct}"), os.path.join(scratch, f"ck_{distinct}")
        previous = {}
        for n, data in enumerate(ARRIVALS):
            feed(spark, src, n, data, ORDER_COLS)
            q = jobs.start_state_counts_stream(
                source(spark, src, ORDER_COLS), customers, sink, f"{sink}_log", ck, distinct=distinct
            )
            q.awaitTermination()
            stored = spark.read.parquet(sink).collect()
            now = {r[0]: r[1] for r in stored}
            assert len(now) == len(stored)  # one row per state
            assert all(now[k] >= v for k, v in previous.items())
            previous = now
        merged = enrich_orders(clean_orders(all_orders(spark)), customers)
        expected = {r[0]: r[1] for r in state_counts(merged, distinct=distinct).collect()}
        assert previous == expected
        # A stream that lost its checkpoint replays the batches and changes nothing.
        q = jobs.start_state_counts_stream(source(spark, src, ORDER_COLS), customers, sink, f"{sink}_log",
                                           f"{ck}_new", distinct=distinct)
        q.awaitTermination()
        assert {r[0]: r[1] for r in spark.read.parquet(sink).collect()} == expected


def test_upsert_stream_keeps_newest_despite_late_and_repeated_rows(spark, scratch):
    cols = ORDER_COLS + ", extracted_at timestamp_ntz, source_file string"
    base = [r for r in ARRIVALS[0]]
    u = lambda status, day, f: ("o1", "c1", status, "2022-01-01 10:00:00", None, None, None, None, T(2022, 1, day), f)
    batches = [
        [u("approved", 2, "e_1.csv"), u("delivered", 8, "e_3.csv")],
        [u("shipped", 5, "e_2.csv")],  # late: older than what was applied
        [u("approved", 2, "e_1.csv"), ("o7", "c2", "created", "2022-02-01", None, None, None, None, T(2022, 2, 2), "e_4.csv")],
    ]
    table = os.path.join(scratch, "orders")
    orders = clean_orders(spark.createDataFrame(base, ORDER_COLS))
    orders.write.parquet(table)
    run_arrivals(spark, scratch, batches, cols,
               lambda s, ck: jobs.start_upsert_stream(s, table, ck))
    got = spark.read.parquet(table).select(*MERGED_COLUMNS)
    updates = clean_orders(spark.createDataFrame([r for b in batches for r in b], cols))
    assert rows(got) == rows(upsert_order_extracts(orders, updates))
    assert {r.order_id: r.order_status for r in got.collect()}["o1"] == "delivered"
    # Every batch writes the whole table, so it is stored compactly.
    parts = [os.path.join(table, f) for f in os.listdir(table) if f.endswith(".parquet")]
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in parts} == {"ZSTD"}


def test_ingest_stream_handles_each_file_once(spark, scratch):
    schema = "file_name string, dataset string, content string, written_at timestamp_ntz"
    header = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state"
    f1 = ("landing/customers/a.csv", "customers", header + "\nc1,u1,1151,x,sp\n", T(2024, 1, 1))
    f2 = ("landing/customers/b.csv", "customers", header + "\nc2,u2,1,y,rj,extra\nc3,u3,2,z\n", T(2024, 1, 2))
    f4 = ("landing/customers/c.csv", "customers", header + ",channel\nc4,u4,3,z,sp,web\n", T(2024, 1, 4))
    f3 = ("landing/orders/o.csv", "orders", "order_id,customer_id\no1,c1\n", T(2024, 1, 3))
    table, quarantine = os.path.join(scratch, "raw"), os.path.join(scratch, "q")
    run_arrivals(
        spark, scratch, [[f1], [f2, f3], [f1, f4]], schema,
        lambda s, ck: jobs.start_ingest_stream(s, "customers", table, quarantine, ck, extra_columns=["unseen"]),
    )
    cols = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
            "customer_state", "channel", "unseen"]
    expected, bad = parse_landed(spark.createDataFrame([f1, f2, f3, f4], schema), "customers", cols)
    assert jobs.read_ingested(spark, table, "customers").columns == cols
    assert rows(jobs.read_ingested(spark, table, "customers")) == rows(expected)
    assert rows(jobs.read_batches(spark, quarantine)) == rows(bad)
