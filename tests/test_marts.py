"""Star-schema rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporia.operators import marts

ORDERS = ("order_id bigint, customer_id bigint, ordered_at timestamp, amount_before_discount_usd decimal(10,2), "
          "amount_after_discount_usd decimal(10,2), discount_percentage decimal(5,4)")
ITEMS = "order_id bigint, product_id bigint, quantity int, unit_price_usd decimal(10,2), line_total_usd decimal(10,2)"
REVIEWS = "review_id bigint, order_id bigint, product_id bigint, review_rating int, review_text string, reviewed_at timestamp"
SESSIONS = ("session_id bigint, customer_id bigint, session_started_at timestamp, device_type string, "
            "traffic_source string, session_country string")
EVENTS = ("event_id bigint, session_id bigint, product_id bigint, event_at timestamp, event_type string, "
          "payment_method string, quantity int, cart_size int, amount_usd decimal(10,2), discount_percentage decimal(5,4)")
CUSTOMERS = ("customer_id bigint, full_name string, marketing_opt_in string, email string, signup_date date, "
             "country string, age int")

T0 = dt.datetime(2024, 1, 2, 9, 0)
M = Decimal


def _order_frames(spark):
    orders = spark.createDataFrame([(1, 10, T0, M("25.00"), M("25.00"), M("0")), (2, 11, T0, M("5.00"), M("5.00"), M("0"))],
                                   ORDERS)
    items = spark.createDataFrame([(1, 100, 2, M("10.00"), M("20.00")), (1, 200, 1, M("5.00"), M("5.00"))], ITEMS)
    reviews = spark.createDataFrame([(1, 1, 100, 5, "ok", T0), (2, 1, 200, 3, "meh", T0)], REVIEWS)
    return orders, items, reviews


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def test_review_fan_out_and_product_match(spark):
    orders, items, reviews = _order_frames(spark)
    customers = _customers(spark, [(10, "A", "t", "a@x", dt.date(2024, 1, 1), "US", 30),
                                   (11, "B", "t", "b@x", dt.date(2024, 1, 1), "US", 30)])
    channels = spark.createDataFrame([], "customer_id bigint, channel_type string")
    fan = marts.facts_orders(orders, items, reviews)
    assert fan.where("order_id = 1").count() == 4
    matched = marts.facts_orders_product_match(orders, items, reviews)
    assert matched.where("order_id = 1").count() == 2
    no_items = matched.where("order_id = 2").collect()
    assert len(no_items) == 1 and no_items[0].product_id is None and no_items[0].calculated_line_total_usd is None
    v_fan = {r.customer_id: r for r in marts.dim_customers(customers, fan, channels).collect()}
    v_match = {r.customer_id: r for r in marts.dim_customers(customers, matched, channels).collect()}
    assert v_fan[10].lifetime_value == M("50.00") and v_match[10].lifetime_value == M("25.00")
    assert v_match[11].total_orders == 1 and v_match[11].lifetime_value == M("0.00")
    assert v_match[11].customer_segment == "One-Time"


def test_latest_review_wins_per_line(spark):
    orders, items, _ = _order_frames(spark)
    reviews = spark.createDataFrame([
        (1, 1, 100, 2, "old", T0), (5, 1, 100, 4, "new", T0 + dt.timedelta(days=1)),
        (6, 1, 100, 1, "untimed", None), (7, 1, 200, 5, "tie", T0), (7, 1, 200, 4, "tie lower", T0),
        (3, 1, 200, 1, "tie smaller id", T0)], REVIEWS)
    got = {r.product_id: r.review_rating for r in marts.facts_orders_product_match(orders, items, reviews).collect()
           if r.order_id == 1}
    assert got == {100: 4, 200: 4}


def test_age_bands_segments_and_signup_periods(spark):
    ages = [14, 15, 24, 25, 39, 40, 49, 50, None]
    customers = _customers(spark, [(i, "x", "t", None, dt.date(2024, 1, 2), "US", a) for i, a in enumerate(ages)])
    facts = spark.createDataFrame([], "customer_id bigint, order_id bigint, ordered_at timestamp, "
                                      "calculated_line_total_usd decimal(10,2)")
    channels = spark.createDataFrame([], "customer_id bigint, channel_type string")
    out = sorted(marts.dim_customers(customers, facts, channels).collect(), key=lambda r: r.customer_id)
    assert [r.age_group for r in out] == ["<15", "15-14", "15-14", "24-39", "24-39", "40-49", "40-49", "50+", "others"]
    assert all(r.customer_segment == "Prospect" and r.signup_order_period == "No order" for r in out)

    rows, fact_rows = [], []
    for cid, n in enumerate([1, 2, 4, 5]):
        rows.append((cid, "x", "t", None, dt.date(2024, 1, 2), "US", 30))
        fact_rows += [(cid, cid * 10 + k, dt.datetime(2024, 1, 2, 9) + dt.timedelta(days=k), M("1.00")) for k in range(n)]
    facts = spark.createDataFrame(fact_rows, "customer_id bigint, order_id bigint, ordered_at timestamp, "
                                             "calculated_line_total_usd decimal(10,2)")
    seg = {r.customer_id: r.customer_segment for r in marts.dim_customers(_customers(spark, rows), facts, channels).collect()}
    assert seg == {0: "One-Time", 1: "Repeat", 2: "Repeat", 3: "VIP"}


def test_signup_timing_compares_midnight(spark):
    channels = spark.createDataFrame([], "customer_id bigint, channel_type string")
    customers = _customers(spark, [(1, "x", "t", None, dt.date(2024, 1, 2), "US", 30),
                                   (2, "x", "t", None, dt.date(2024, 1, 2), "US", 30),
                                   (3, "x", "t", None, dt.date(2024, 1, 5), "US", 30)])
    facts = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 2, 9), M("1.00")), (2, 2, dt.datetime(2024, 1, 2, 0), M("1.00")),
         (3, 3, dt.datetime(2024, 1, 2, 8), M("1.00"))],
        "customer_id bigint, order_id bigint, ordered_at timestamp, calculated_line_total_usd decimal(10,2)")
    out = {r.customer_id: r for r in marts.dim_customers(customers, facts, channels).collect()}
    assert out[1].signup_order_period == "signedup_before_order"
    assert out[2].signup_order_period == "No order"
    assert out[3].signup_order_period == "signedup_after_last_order" and out[3].days_to_first_purchase == -3


def test_rating_tiers_and_the_gap(spark):
    products = spark.createDataFrame([(p, "n", "c", M("1.00"), M("1.00"), M("0.00")) for p in (1, 2, 3, 4, 5)],
                                     "product_id bigint, product_name string, product_category string, "
                                     "price_usd decimal(10,2), cost_usd decimal(10,2), margin_usd decimal(10,2)")
    ratings = [(1, 4), (1, 5), (2, 3), (3, 2), (3, 3)] + [(5, 5)] * 25 + [(5, 4)] * 26
    reviews = spark.createDataFrame([(i, 0, p, r, "", T0) for i, (p, r) in enumerate(ratings)], REVIEWS)
    out = {r.product_id: r for r in marts.dim_products(products, reviews).collect()}
    assert [out[p].rating_tier for p in (1, 2, 3, 4, 5)] == ["great", "good", "poor", "no review", "no review"]
    assert out[4].average_review_rating == 0.0
    assert abs(out[5].average_review_rating - 229 / 51) < 1e-12
    closed = {r.product_id: r.rating_tier for r in marts.dim_products(products, reviews, close_gap=True).collect()}
    assert closed[5] == "good"


def test_first_touch_skips_untagged_and_breaks_ties(spark):
    t = dt.datetime(2024, 1, 1, 10)
    sessions = spark.createDataFrame([
        (9, 1, None, "d", None, "x"), (8, 1, t, "d", "organic", "x"), (7, 1, t, "d", "email", "x"),
        (5, None, t, "d", "google", "x"), (4, None, t, "d", "tiktok", "x")], SESSIONS)
    out = {r.customer_id: r for r in marts.dim_channels(sessions).collect()}
    assert out[1].acquisition_session_id == 7 and out[1].channel_type == "Email Marketing"
    assert out[1].channel_key == "0c83f57c786a0b4a39efab23731c7ebc"
    assert out[None].acquisition_session_id == 4 and out[None].channel_type == "Paid Social"


def test_calendar_window(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2024, 1, 6, 15))], "order_id bigint, ordered_at timestamp")
    out = marts.dim_date(orders, as_of="2024-01-07", horizon_days=2).orderBy("date_id").collect()
    assert [r.date_id for r in out] == [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8)]
    assert [r.day_of_week_number for r in out] == [7, 1, 2]
    assert [r.is_weekend for r in out] == ["Weekend", "Weekend", "Weekday"]
    assert out[0].month_name == "January" and out[1].day_of_week_name == "Sunday"
    assert marts.dim_date(orders, as_of="2023-01-01", horizon_days=1).count() == 0


def test_session_funnel_counts_and_duration(spark):
    base = dt.datetime(2024, 1, 1)
    sessions = spark.createDataFrame([(1, 5, base, "d", "s", "c"), (2, 6, base, "d", "s", "c"),
                                      (1, 5, base, "d", "other", "c")], SESSIONS)
    events = spark.createDataFrame([
        (1, 1, None, base + dt.timedelta(milliseconds=900), "page_view", None, None, None, None, None),
        (2, 1, None, base + dt.timedelta(milliseconds=2100), "checkout", None, None, None, None, None),
        (3, 99, None, base, "page_view", None, None, None, None, None)], EVENTS)
    out = {r.session_id: r for r in marts.facts_user_session(sessions, events).collect()}
    assert set(out) == {1, 2}
    # Session 1 has two recorded versions, so each event is counted once per version.
    assert out[1].total_interactions == 4 and out[1].page_views == 2 and out[1].converted_to_checkout == 1
    assert out[1].session_duration_seconds == 1
    assert out[2].total_interactions == 0 and out[2].converted_to_checkout == 0
    assert out[2].session_started_at is None and out[2].session_duration_seconds is None
