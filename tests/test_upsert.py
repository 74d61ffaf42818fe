"""Newest-extract merge: order of arrival, repeats and batch splits never matter."""

import datetime as dt
import random
from collections import Counter

from orderlake.operators.cleaning import clean_orders
from orderlake.operators.upsert import upsert_order_extracts

COLS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string"
)
# Made-up orders and extracts for the test.
BASE = [
    ("o1", "c1", "created", "2022-01-01 10:00:00", None, None, None, "2022-01-10"),
    ("o2", "c2", "created", "2022-01-02 10:00:00", None, None, None, "2022-01-11"),
    ("o3", "c3", "shipped", "2022-01-03 10:00:00", None, None, None, "2022-01-12"),
    ("o3", "c3", "SHIPPED", "2022-01-03 10:00:00", None, None, None, "2022-01-12"),
]
T = dt.datetime
UPDATES = [
    ("o1", "c1", "approved", "2022-01-01 10:00:00", "2022-01-01 11:00:00", None, None, "2022-01-10", T(2022, 1, 2), "f_01.csv"),
    ("o1", "c1", "delivered", "2022-01-01 10:00:00", "2022-01-01 11:00:00", "2022-01-03", "2022-01-05", "2022-01-10", T(2022, 1, 6), "f_02.csv"),
    # Late row: older extraction time, must not win.
    ("o1", "c1", "shipped", "2022-01-01 10:00:00", "2022-01-01 11:00:00", "2022-01-03", None, "2022-01-10", T(2022, 1, 4), "f_03.csv"),
    # Same extraction time: the greater file name wins.
    ("o2", "c2", "canceled", "2022-01-02 10:00:00", None, None, None, "2022-01-11", T(2022, 1, 3), "f_01.csv"),
    ("o2", "c2", "unavailable", "2022-01-02 10:00:00", None, None, None, "2022-01-11", T(2022, 1, 3), "f_02.csv"),
    # An order that only the extracts know.
    ("o9", None, "created", "2022-02-01 10:00:00", None, None, None, None, T(2022, 2, 2), "f_04.csv"),
]
UPDATE_COLS = COLS + ", extracted_at timestamp_ntz, source_file string"


def merged(spark, base, updates):
    return upsert_order_extracts(
        clean_orders(spark.createDataFrame(base, COLS)),
        clean_orders(spark.createDataFrame(updates, UPDATE_COLS)),
    )


def test_newest_extract_wins(spark):
    rows = {r.order_id: r for r in merged(spark, BASE, UPDATES).collect()}
    assert set(rows) == {"o1", "o2", "o3", "o9"}
    assert rows["o1"].order_status == "delivered"
    assert rows["o1"].extracted_at == T(2022, 1, 6)
    assert rows["o2"].order_status == "unavailable"
    assert rows["o3"].order_status == "shipped" and rows["o3"].extracted_at is None
    assert rows["o9"].customer_id is None
    assert merged(spark, BASE, UPDATES).columns[-1] == "extracted_at"


def test_order_repeats_and_batches_do_not_matter(spark):
    once = Counter(tuple(r) for r in merged(spark, BASE, UPDATES).collect())
    shuffled = UPDATES[:]
    random.Random(3).shuffle(shuffled)
    again = Counter(tuple(r) for r in merged(spark, BASE, shuffled + UPDATES[:2]).collect())
    assert once == again
    # Apply in two batches: merge the first batch, then feed the result back.
    first = upsert_order_extracts(
        clean_orders(spark.createDataFrame(BASE, COLS)),
        clean_orders(spark.createDataFrame(shuffled[:3], UPDATE_COLS)),
    )
    step = first.drop("extracted_at")
    second = upsert_order_extracts(
        step, clean_orders(spark.createDataFrame(shuffled[3:], UPDATE_COLS))
    )
    winners = {r.order_id: r.extracted_at for r in second.collect() if r.extracted_at}
    full = {r.order_id: r.extracted_at for r in merged(spark, BASE, UPDATES).collect() if r.extracted_at}
    # Orders of the second batch win with its newest extract; the base keeps no extraction time.
    late = {}
    for r in spark.createDataFrame(shuffled[3:], UPDATE_COLS).collect():
        late[r.order_id] = max(r.extracted_at, late.get(r.order_id, r.extracted_at))
    assert winners == late
    assert all(full[order_id] >= ts for order_id, ts in winners.items())


def test_merging_into_a_merged_table_is_idempotent_and_keeps_newer_rows(spark):
    from orderlake.operators.upsert import merge_extracts

    base = clean_orders(spark.createDataFrame(BASE, COLS))
    updates = clean_orders(spark.createDataFrame(UPDATES, UPDATE_COLS))
    once = merge_extracts(base, updates).cache()
    twice = merge_extracts(once, updates)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())
    # An older extract arriving later does not replace the stored newer one.
    late = clean_orders(spark.createDataFrame([UPDATES[0]], UPDATE_COLS))
    status = {r.order_id: r.order_status for r in merge_extracts(once, late).collect()}
    assert status["o1"] == "delivered"
    # Merging batch by batch into the stored table equals one merge of all.
    step = base
    for i in range(len(UPDATES)):
        step = merge_extracts(step, clean_orders(spark.createDataFrame([UPDATES[i]], UPDATE_COLS)))
    assert Counter(tuple(r) for r in step.collect()) == Counter(tuple(r) for r in once.collect())
    once.unpersist()
