"""Report history, status history, cohorts and join balance on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.status_history import order_status_history
from orderlake.plans import queries as q
from orderlake.plans.cohorts import customer_cohorts
from orderlake.plans.landing_history import state_report_history
from tests import bruteforce as bf


def day(n):
    return dt.date(2024, 1, n)


def at(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def history_by_joining_every_day(files):
    """``files``: (written_at, orders, customers), all cleaned."""
    out = []
    for report_date in sorted({written.date() for written, _, _ in files}):
        landed = [f for f in files if f[0].date() <= report_date]
        merged = bf.enrich([o for f in landed for o in f[1]], [c for f in landed for c in f[2]])
        for state in {r[11] for r in merged}:
            of_state = [r for r in merged if r[11] == state]
            out.append((report_date, state, len(of_state), sum(r[8] is not None for r in of_state)))
    return sorted(out, key=str)


def test_report_history_equals_a_join_for_every_day(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        d = f"{data_dir}/{folder}"
        files = []
        for r in spark.read.parquet(f"{d}/backlog_files.parquet").collect():
            of = lambda dataset, columns: bf.ingest([(r.file_name, r.content)] if r.dataset == dataset else [], columns)[0]
            files.append((r.written_at, [bf.clean_order(o) for o in of("orders", bf.ORDER_COLUMNS)],
                          [bf.clean_customer(c) for c in of("customers", bf.CUSTOMER_COLUMNS)]))
        got = q.state_report_by_landing_date(spark, d)
        assert got.columns == ["report_date", "customer_state", "joined_row_count", "unique_customer_count"]
        assert sorted((tuple(r) for r in got.collect()), key=str) == history_by_joining_every_day(files)


def test_orders_move_to_their_state_when_the_customer_lands(spark):
    orders = spark.createDataFrame(
        [("a", at(2)), ("a", at(2)), ("b", at(3, 23)), (None, at(4)), ("never", at(1))], "customer_id string, written_at timestamp_ntz")
    customers = spark.createDataFrame(
        [("a", "p", "SP", at(4)), ("a", None, "RJ", at(6)), ("b", "p", None, at(1)), (None, "q", "SP", at(5))],
        "customer_id string, customer_unique_id string, customer_state string, written_at timestamp_ntz")
    days = spark.createDataFrame([(day(n),) for n in (1, 2, 4, 5, 6, 8)], "report_date date")
    got = {(r[0].day, r[1]): (r[2], r[3]) for r in state_report_history(orders, customers, days).collect()}
    assert got == {
        (1, None): (1, 0), (2, None): (3, 0), (4, None): (3, 1), (4, "SP"): (2, 2),
        (5, None): (2, 1), (5, "SP"): (3, 3), (6, None): (2, 1), (6, "SP"): (3, 3), (6, "RJ"): (2, 0),
        (8, None): (2, 1), (8, "SP"): (3, 3), (8, "RJ"): (2, 0)}
    none = state_report_history(orders.limit(0), customers, days)
    assert none.count() == 0 and state_report_history(orders, customers, days.limit(0)).count() == 0


def test_status_history_with_ties_late_rows_and_repeats(spark):
    columns = ["customer_id"] + bf.TS
    order = lambda rows, schema: spark.createDataFrame(rows, schema).withColumns({c: F.lit(None).cast("string") for c in columns})
    first = order([("a", "created"), ("a", "approved"), ("b", None), ("c", "x"), ("c", "x")], "order_id string, order_status string")
    later = [("a", "shipped", at(5), "f1"), ("a", "created", at(3), "f1"), ("a", "created", at(4), "f9"),
             ("a", "zzz", at(4), "f2"), ("a", "shipped", at(6), "f0"), ("a", "created", at(7), "f0"), ("a", "done", at(7), "f0"),
             ("b", None, at(2), "f"), ("b", "y", at(3), "f"), ("b", None, at(4), "f"), (None, "n", at(1), "f"), ("d", None, at(1), "f")]
    schema = "order_id string, order_status string, extracted_at timestamp_ntz, source_file string"
    got = order_status_history(first, order(later[::-1] + later[:3], schema))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", 1, "created", None, at(5)), ("a", 2, "shipped", at(5), at(7)), ("a", 3, "done", at(7), None),
        ("b", 1, None, None, at(3)), ("b", 2, "y", at(3), at(4)), ("b", 3, None, at(4), None),
        ("c", 1, "x", None, None), (None, 1, "n", at(1), None), ("d", 1, None, at(1), None)], key=str)


def test_cohorts_count_persons_once(spark):
    rows = [("p", "a", at(5)), ("p", "a2", at(9)), ("p", "a", dt.datetime(2025, 2, 1)), ("p", "a", dt.datetime(2025, 2, 28)),
            ("q", "b", dt.datetime(2023, 12, 31, 23)), ("q", "b", at(1)), ("r", "c", at(31)), (None, "d", at(1)), ("s", "e", None)]
    table = spark.createDataFrame(rows, "customer_unique_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    got = sorted(map(tuple, customer_cohorts(table).collect()))
    assert got == [(dt.date(2023, 12, 1), 0, 1, 1), (dt.date(2023, 12, 1), 1, 1, 1), (day(1), 0, 2, 2), (day(1), 13, 1, 2)]
    assert customer_cohorts(table.limit(0)).count() == 0


def test_join_balance_shows_what_spreading_changes(spark, data_dir):
    got = q.backlog_join_balance(spark, f"{data_dir}/sf0.1").collect()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = {spread: {r["task"]: r["row_count"] for r in got if r["hot_keys_spread"] == spread} for spread in (True, False)}
    assert all(sorted(r) == list(range(tasks)) for r in rows.values())
    assert sum(rows[True].values()) == sum(rows[False].values()) > 0
    most = {r["hot_keys_spread"]: max(x["even_shares"] for x in got if x["hot_keys_spread"] == r["hot_keys_spread"]) for r in got}
    assert most[False] > 0.3 * tasks > most[True]
