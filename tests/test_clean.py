"""Silver cleaners on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporia.operators import clean

CUSTOMER_SCHEMA = ("customer_id bigint, name string, email string, country string, age int, "
                   "signup_date date, marketing_opt_in string")
ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_time timestamp, payment_method string, country string, "
                "device string, source string, subtotal_usd double, total_usd double, discount_pct double")
ITEM_SCHEMA = "order_id bigint, product_id bigint, quantity double, unit_price_usd double, line_total_usd double"
EVENT_SCHEMA = ("event_id bigint, session_id bigint, product_id bigint, timestamp timestamp, event_type string, "
                "payment string, qty double, cart_size double, amount_usd double, discount_pct double")


def test_customer_text_rules_and_null_ids(spark):
    d = dt.date(2024, 1, 2)
    rows = [
        (1, " Ann ", " A@X.test ", None, 30, d, " true"),
        (2, "Bo", "b@x.test", " ", 40, d, "no"),
        (3, "Cy", "c@x.test", " US", None, d, "FALSE "),
        (None, "Nobody", None, "US", 20, d, "yes"),
        (3, "Cy", "c@x.test", " US", None, d, "FALSE "),
    ]
    out = clean.clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()
    by_id = {r.customer_id: r for r in out}
    assert len(out) == 4
    assert by_id[1].full_name == "Ann" and by_id[1].email == "a@x.test" and by_id[1].marketing_opt_in == "true"
    assert by_id[1].country == "Unknown"
    assert by_id[2].country == ""
    assert by_id[3].country == "US" and by_id[3].marketing_opt_in == "FALSE"
    assert by_id[None].full_name == "Nobody"


def test_conflicting_versions_survive_and_repeats_collapse(spark):
    d = dt.date(2024, 1, 2)
    rows = [(7, "A", " A@x.test", "US", 30, d, "true"), (7, "A", "a@x.test", "US", 30, d, "true"),
            (7, "A", "b@x.test", "US", 30, d, "true")]
    out = clean.clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()
    assert sorted(r.email for r in out) == ["a@x.test", "b@x.test"]


def test_numeric_casts_truncate_and_round_half_up(spark):
    items = spark.createDataFrame([(1, 5, 2.7, 1.005, 12.345), (None, 5, 1.0, 1.0, 1.0), (2, 6, -2.7, None, 0.0)],
                                  ITEM_SCHEMA)
    out = {r.order_id: r for r in clean.clean_order_items(items).collect()}
    assert set(out) == {1, 2}
    assert out[1].quantity == 2 and out[1].unit_price_usd == Decimal("1.01") and out[1].line_total_usd == Decimal("12.35")
    assert out[2].quantity == -2 and out[2].unit_price_usd is None


def test_order_percent_becomes_fraction(spark):
    t = dt.datetime(2024, 3, 1, 10, 0)
    orders = spark.createDataFrame([(1, 2, t, " Card", " Spain ", "Mobile ", "PAID", 100.0, 87.5, 12.5),
                                    (3, 2, t, None, None, None, None, None, None, 33.3)], ORDER_SCHEMA)
    out = {r.order_id: r for r in clean.clean_orders(orders).collect()}
    assert out[1].discount_percentage == Decimal("0.1250")
    assert (out[1].payment_method, out[1].purchase_country, out[1].device_type, out[1].acquisition_channel) == (
        "card", "spain", "mobile", "paid")
    assert out[3].discount_percentage == Decimal("0.3330") and out[3].payment_method is None


def test_events_normalised_and_doubling_changes_nothing(spark):
    t = dt.datetime(2024, 5, 1, 12, 0)
    rows = [(1, 10, 100, t, " Page_View", None, None, None, None, None),
            (2, 10, None, t, "checkout ", " Card", None, 2.0, 19.999, 2.5),
            (None, 10, None, t, "search", None, None, None, None, None)]
    raw = spark.createDataFrame(rows, EVENT_SCHEMA)
    once = clean.clean_events(raw)
    twice = clean.clean_events(raw.unionByName(raw))
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.event_id: r for r in once.collect()}
    assert got[1].event_type == "page_view"
    assert got[2].payment_method == "card" and got[2].amount_usd == Decimal("20.00")
    assert got[2].discount_percentage == Decimal("0.0250") and got[2].cart_size == 2


def test_first_order_caps_a_later_signup(spark):
    customers = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5)), (2, None), (3, dt.date(2024, 1, 1)), (4, dt.date(2024, 1, 1))],
        "customer_id bigint, signup_date date")
    orders = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2, 23, 0)), (1, dt.datetime(2024, 2, 1)), (2, dt.datetime(2024, 1, 3)),
         (3, None), (9, dt.datetime(2024, 1, 1))],
        "customer_id bigint, ordered_at timestamp")
    out = {r.customer_id: r for r in clean.customer_first_order(customers, orders).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].signup_date == dt.date(2024, 1, 2) and out[1].first_order_date == dt.date(2024, 1, 2)
    assert out[2].signup_date is None
    assert out[3].first_order_date is None and out[3].signup_date == dt.date(2024, 1, 1)
