"""Session paths, shared attribution and segment moves on hand-built rows."""

from __future__ import annotations

import datetime as dt

from emporia.operators import paths


def at(day: int, second: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, 9, 0, second)


def test_session_paths(spark):
    """Ties follow the event id, copies count once, and a missing type is a step of its own."""
    events = spark.createDataFrame([
        (2, 1, at(1), "search", 1), (1, 1, at(1), "page_view", 1), (1, 1, at(1), "page_view", 2), (3, 1, at(1, 3), None, 1),
        (4, 2, at(1), "page_view", 1), (5, None, at(1), "search", 1), (6, 2, None, "search", 1)],
        "event_id bigint, session_id bigint, event_at timestamp, event_type string, quantity int")
    assert {tuple(r) for r in paths.clickstream_path_transitions(events).collect()} == {
        ("(start)", "page_view", 2, 2, None), ("page_view", "search", 1, 1, 0.0), ("search", "(unknown)", 1, 1, 3.0),
        ("(unknown)", "(end)", 1, 1, None), ("page_view", "(end)", 1, 1, None)}


def test_orders_share_their_credit_among_earlier_sessions(spark):
    """Sessions at the time of the order or later, of nobody or without a source get nothing."""
    orders = spark.createDataFrame([(1, 7, at(3, 5), 90.0), (2, 7, at(1), 5.0), (3, None, at(9), None), (4, 7, None, 1.0)],
                                   "order_id bigint, customer_id bigint, ordered_at timestamp, amount_after_discount_usd double")
    sessions = spark.createDataFrame([
        (7, at(1), "google"), (7, at(2), "google"), (7, at(3, 4), "email"), (7, at(3, 5), "email"), (7, at(4), "bing"),
        (7, at(1), None), (None, at(1), "google"), (7, None, "google")],
        "customer_id bigint, session_started_at timestamp, traffic_source string")
    got = {r[0]: (r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in paths.multi_touch_attribution(orders, sessions).collect()}
    assert got == {"google": ("Paid Search", 1, round(2 / 3, 9), 60.0), "email": ("Email Marketing", 1, round(1 / 3, 9), 30.0),
                   None: ("Unattributed", 3, 3.0, 6.0)}


def test_segment_moves(spark):
    """Versions of an order count once, at the earliest time; orders of unknown customers do not count."""
    customers = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "customer_id bigint")
    orders = spark.createDataFrame([
        (1, 10, at(1)), (1, 10, at(1, month=3)), (1, 11, at(2, month=3)), (2, 20, at(5, month=3)), (9, 90, at(1, month=2)), (3, 30, None)],
        "customer_id bigint, order_id bigint, ordered_at timestamp")
    assert {tuple(r) for r in paths.segment_migration_monthly(customers, orders).collect()} == {
        ("2024-01", "Prospect", "One-Time", 1), ("2024-01", "Prospect", "Prospect", 2),
        ("2024-03", "One-Time", "Repeat", 1), ("2024-03", "Prospect", "One-Time", 1), ("2024-03", "Prospect", "Prospect", 1)}


def test_purchase_funnel(spark):
    """Limits count as reached in time, any fitting cart addition will do, and a removal up to the checkout undoes it."""
    def minute(m: int) -> dt.datetime:
        return at(1) + dt.timedelta(minutes=m)

    rows = [
        # Session 1: both steps take exactly 30 minutes. Session 2: the view is a minute too old.
        (1, 7, 0, "page_view"), (1, 7, 30, "add_to_cart"), (1, None, 60, "checkout"),
        (2, 7, 0, "page_view"), (2, 7, 31, "add_to_cart"), (2, None, 32, "checkout"),
        # Session 3: removed at the moment of the checkout. Session 4: removed, but added again.
        (3, 7, 0, "page_view"), (3, 7, 1, "add_to_cart"), (3, 7, 5, "remove_from_cart"), (3, 8, 5, "checkout"),
        (4, 7, 0, "page_view"), (4, 7, 1, "add_to_cart"), (4, 7, 2, "remove_from_cart"), (4, 7, 3, "add_to_cart"), (4, 9, 3, "checkout"),
        # Never viewed, or in no session.
        (5, 8, 0, "add_to_cart"), (None, 8, 0, "page_view"), (5, None, 0, "page_view")]
    events = spark.createDataFrame([(s, p, minute(m), t) for s, p, m, t in rows * 2],
                                   "session_id bigint, product_id bigint, event_at timestamp, event_type string")
    assert [tuple(r) for r in paths.product_purchase_funnel(events).collect()] == [(7, 4, 3, 2, 0.75, 0.5)]
    assert paths.product_purchase_funnel(events.limit(0)).count() == 0
