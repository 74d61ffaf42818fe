"""Cleaning and joining on small hand-written rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean_customers, clean_orders
from orderlake.operators.enrich import duplicate_customer_ids, enrich_orders, orphan_orders
from orderlake.operators.joins import HotKeyPolicy
from orderlake.plans.report import state_counts, state_report

# Made-up customer and order rows for the test, with deliberately odd values.
CUSTOMERS = [
    ("c1", "u1", "1151", "são paulo", "sp"),
    ("c2", "u1", "01151", "São Paulo", "SP"),
    ("c3", "u2", "20040", "rio de janeiro", "rj"),
    ("c4", "", "123456", "", "mg"),
    ("c5", "u3", "", " curitiba ", "pr"),
    ("c6", "u4", "7", "manaus", "am"),
]
CUSTOMER_SCHEMA = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string"
)
ORDERS = [
    ("o1", "c1", "DELIVERED", "2017-10-02 10:56:33", "2017-10-02 11:07:15"),
    ("o2", "c2", "Shipped", "2017-10-15 00:30:00", ""),
    ("o3", "c3", "delivered", "2018-01-01 08:00:00", "garbage"),
    ("o4", "c4", "", "2018-02-30 00:00:00", ""),
    ("o5", "c5", "CANCELED", "2018-03-01 09:00:00", "2018-03-01 10:00:00"),
    ("o6", "c9", "created", "2018-04-01 12:00:00", ""),
    ("o7", None, "created", "2018-05-01 12:00:00", ""),
]
ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp string, order_approved_at string"
)
NO_SKEW = HotKeyPolicy(enabled=False)
D = dt.datetime


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDER_SCHEMA)


def test_clean_customers_rules(customers):
    rows = {r.customer_id: r for r in clean_customers(customers).collect()}
    assert rows["c1"].customer_zip_code_prefix == "01151"
    assert rows["c1"].customer_city == "SÃO PAULO"
    assert rows["c4"].customer_unique_id is None
    assert rows["c4"].customer_zip_code_prefix == "123456"
    assert rows["c4"].customer_city is None
    assert rows["c5"].customer_zip_code_prefix is None
    assert rows["c5"].customer_city == " CURITIBA "
    assert rows["c6"].customer_zip_code_prefix == "00007"


def test_cleaning_keeps_rows_columns_and_is_idempotent_for_customers(customers):
    once = clean_customers(customers)
    twice = clean_customers(once)
    assert once.columns == customers.columns
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == customers.count()


def test_merged_values_for_edge_rows(orders, customers):
    merged = enrich_orders(clean_orders(orders), clean_customers(customers), policy=NO_SKEW)
    got = {
        r.order_id: (
            r.order_status,
            r.order_approved_at,
            r.customer_unique_id,
            r.customer_zip_code_prefix,
            r.customer_city,
            r.customer_state,
        )
        for r in merged.collect()
    }
    assert got == {
        "o1": ("delivered", D(2017, 10, 2, 11, 7, 15), "u1", "01151", "SÃO PAULO", "SP"),
        "o2": ("shipped", D(2017, 10, 15, 0, 30), "u1", "01151", "SÃO PAULO", "SP"),
        "o3": ("delivered", D(2018, 1, 1, 8), "u2", "20040", "RIO DE JANEIRO", "RJ"),
        "o4": (None, None, None, "123456", None, "MG"),
        "o5": ("canceled", D(2018, 3, 1, 10), "u3", None, " CURITIBA ", "PR"),
        "o6": ("created", D(2018, 4, 1, 12), None, None, None, None),
        "o7": ("created", D(2018, 5, 1, 12), None, None, None, None),
    }
    assert merged.columns == orders.columns + [
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ]


def test_report_over_edge_rows(orders, customers):
    merged = enrich_orders(clean_orders(orders), clean_customers(customers), policy=NO_SKEW)
    rows = [tuple(r) for r in state_report(merged).collect()]
    assert rows == [("SP", 2), ("PR", 1), ("RJ", 1), ("MG", 0), (None, 0)]
    distinct = dict(tuple(r) for r in state_counts(merged, distinct=True).collect())
    assert distinct == {"SP": 1, "PR": 1, "RJ": 1, "MG": 0, None: 0}


def test_null_keys_match_only_when_null_safe(spark, orders, customers):
    extra = spark.createDataFrame([(None, "u9", "1", "x", "to")], CUSTOMER_SCHEMA)
    cust = clean_customers(customers.unionByName(extra))
    safe = {r.order_id: r.customer_state for r in enrich_orders(clean_orders(orders), cust, policy=NO_SKEW).collect()}
    plain = {
        r.order_id: r.customer_state
        for r in enrich_orders(clean_orders(orders), cust, null_safe=False, policy=NO_SKEW).collect()
    }
    assert safe["o7"] == "TO"
    assert plain["o7"] is None
    orphans = {tuple(r) for r in orphan_orders(clean_orders(orders), cust, policy=NO_SKEW).collect()}
    assert orphans == {("o6", "c9")}


def test_duplicate_customer_rows_multiply_orders(spark, orders, customers):
    cust = customers.unionByName(spark.createDataFrame([CUSTOMERS[0]], CUSTOMER_SCHEMA))
    merged = enrich_orders(clean_orders(orders), clean_customers(cust), policy=NO_SKEW)
    assert merged.where(F.col("order_id") == "o1").count() == 2
    assert merged.count() == len(ORDERS) + 1


def test_name_clash_gets_suffixes(spark):
    o = spark.createDataFrame([("o1", "c1", "a")], "order_id string, customer_id string, note string")
    c = spark.createDataFrame([("c1", "b")], "customer_id string, note string")
    merged = enrich_orders(o, c, policy=NO_SKEW)
    assert merged.columns == ["order_id", "customer_id", "note_x", "note_y"]
    assert tuple(merged.first()) == ("o1", "c1", "a", "b")


def test_approval_without_purchase_is_an_error(spark):
    df = spark.createDataFrame([("o1", "2017-01-01")], "order_id string, order_approved_at string")
    with pytest.raises(ValueError, match="order_purchase_timestamp"):
        clean_orders(df)


def test_optional_columns_may_be_absent(spark):
    df = spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string")
    assert clean_orders(df).collect()[0].asDict() == {"order_id": "o1", "customer_id": "c1"}


def test_duplicate_customer_ids_counts_versions(spark, customers):
    extra = spark.createDataFrame(
        [CUSTOMERS[0], ("c1", "u1", "01151", "SÃO PAULO", "SP"), ("c3", "u2", "20040", "RIO", "rj")],
        CUSTOMER_SCHEMA,
    )
    got = {tuple(r) for r in duplicate_customer_ids(customers.unionByName(extra)).collect()}
    # c1: three rows that all clean to the same values; c3: two distinct versions.
    assert got == {("c1", 3, 1), ("c3", 2, 2)}
