"""Open orders, persons' pasts, places and late arrivals on small made-up tables."""

import datetime as dt
import itertools
import random

import pytest

from orderlake.operators.order_times import order_times
from orderlake.operators.places import complete_places
from orderlake.plans.lateness import fit_of_scores, late_delivery_risk, learn_days_under_way, score_orders
from orderlake.plans.open_orders import daily_open_orders
from orderlake.plans.person_history import order_history_features

T, D = dt.datetime, dt.date
ORDERS = ("order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
          "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
          "order_estimated_delivery_date timestamp_ntz")


def test_open_orders_between_purchase_and_delivery(spark):
    rows = [
        ("a", "delivered", T(2022, 1, 1, 23), T(2022, 1, 3), T(2022, 1, 5), None),
        ("a", "delivered", T(2022, 1, 2), T(2022, 1, 3), T(2022, 1, 5), None),  # a repeat with a later purchase
        ("b", " created ", T(2022, 1, 2), None, None, None),
        ("c", "canceled", T(2022, 1, 6), None, None, None),
        ("d", "shipped", None, T(2021, 12, 1), None, None),  # under way since before the first date
        (None, "created", T(2020, 1, 1), None, None, None),
        ("e", None, T(2022, 1, 4), T(2022, 1, 3), None, None),
    ]
    got = daily_open_orders(spark.createDataFrame(rows, ORDERS)).orderBy("order_date").collect()
    assert [tuple(r) for r in got] == [
        (D(2022, 1, 1), 1, 1), (D(2022, 1, 2), 2, 1), (D(2022, 1, 3), 1, 2),
        (D(2022, 1, 4), 1, 2), (D(2022, 1, 5), 1, 1), (D(2022, 1, 6), 1, 1)]
    assert daily_open_orders(spark.createDataFrame([], ORDERS)).count() == 0


def test_person_history_matches_a_search_over_all_pairs(spark):
    rng = random.Random(5)
    moment = lambda: rng.choice([None, *[T(2022, 1, 1 + d, h) for d, h in itertools.product(range(4), (0, 5, 5, 23))]])
    rows = [(f"p{rng.randrange(3)}", f"o{i}", moment(), moment(), moment()) for i in range(120)]
    table = spark.createDataFrame(
        rows + rows[:20], "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    ).selectExpr("*", "CAST(NULL AS timestamp_ntz) AS order_delivered_carrier_date")
    expected = set()
    for person, order, at, _, _ in rows:
        if at is None:
            continue
        past = [r for r in rows if r[0] == person and r[2] is not None and r[2] < at]
        known = [r for r in past if r[3] is not None and r[3] < at]
        late = [r for r in known if r[4] is not None and r[3].date() > r[4].date()]
        since = (at.date() - max(r[2] for r in past).date()).days if past else None
        expected.add((person, order, at, len(past), since, len(known), len(late)))
    got = [tuple(r) for r in order_history_features(table).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_places_come_from_the_postal_code(spark):
    schema = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
              "customer_city string, customer_state string")
    rows = [
        ("1", "u", "01151", "B", "SP"), ("2", "u", "01151", " A ", None), ("3", "u", "01151", "  ", "SP"),
        ("4", "u", "-0042", "X", "RJ"), ("5", "u", "-0042", None, None), ("6", "u", None, None, "RJ"),
        ("7", "u", "00001\n", None, None), ("8", "u", "00001", "Y", None),
    ]
    got = {r[0]: tuple(r)[3:] for r in complete_places(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "1": ("B", "SP", False, False), "2": ("A", "SP", False, True), "3": ("A", "SP", True, False),
        "4": ("X", "RJ", False, False), "5": (None, None, False, False), "6": (None, "RJ", False, False),
        "7": (None, None, False, False), "8": ("Y", None, False, False)}
    assert complete_places(spark.createDataFrame([], schema)).count() == 0


@pytest.fixture()
def deliveries(spark):
    """Made-up orders that take 1 to 20 days, with 0 to 24 days promised at hand-over."""
    rng, rows = random.Random(1), []
    for i in range(4000):
        sent = T(2022, 1, 1) + dt.timedelta(days=rng.randrange(700), hours=rng.randrange(24))
        rows.append((f"o{i}", "delivered", sent, sent, sent + dt.timedelta(days=rng.randint(1, 20)),
                     sent + dt.timedelta(days=rng.randrange(25))))
    return spark.createDataFrame(rows, ORDERS)


def test_late_orders_score_higher(spark, deliveries, scratch):
    cutoff = T(2023, 3, 1)
    scores = late_delivery_risk(spark, deliveries, cutoff, scratch)
    fit = fit_of_scores(scores)
    assert fit["orders"] == scores.count() == deliveries.where(deliveries.order_delivered_carrier_date >= cutoff).count()
    assert fit["ranked_right"] > 0.8 and abs(fit["late_share"] - fit["mean_probability"]) < 0.05
    rows = [(r.late_probability, r.was_late) for r in scores.collect()]
    pairs = [(a > b) + (a == b) / 2 for a, late in rows if late for b, other in rows if not other]
    assert fit["ranked_right"] == pytest.approx(sum(pairs) / len(pairs))


def test_nothing_after_hand_over_changes_a_risk(spark, deliveries):
    cutoff = T(2023, 3, 1)
    model = learn_days_under_way(order_times(deliveries, "order_id"), cutoff)
    risks = lambda records: {r[0]: r[1] for r in score_orders(order_times(records, "order_id"), model, cutoff).collect()}
    later = deliveries.selectExpr(
        "order_id", "'canceled' AS order_status", "order_purchase_timestamp", "order_delivered_carrier_date",
        "CAST(NULL AS timestamp_ntz) AS order_delivered_customer_date", "order_estimated_delivery_date")
    assert risks(deliveries) == risks(later)


def test_risk_without_past_deliveries(spark):
    orders = order_times(spark.createDataFrame(
        [("a", "shipped", None, T(2023, 8, 1), None, T(2023, 8, 9)), ("b", "shipped", None, T(2023, 8, 1), None, None)],
        ORDERS), "order_id")
    model = learn_days_under_way(orders, T(2023, 7, 1))
    assert [tuple(r) for r in score_orders(orders, model, T(2023, 7, 1)).collect()] == [("a", 0.5, None)]
