"""Streaming jobs on small hand-made files, including restarts from their checkpoints."""

from __future__ import annotations

import datetime as dt
import tempfile

from emporia.sources.tables import Lakehouse
from emporia.streaming.events import (
    read_event_stream, stream_cart_abandonment_alerts, stream_events_dedup, stream_hourly_event_counts,
)

RAW = ("event_id bigint, session_id bigint, product_id bigint, timestamp timestamp, event_type string, "
       "payment string, qty double, cart_size double, amount_usd double, discount_pct double")
T = dt.datetime(2024, 3, 1, 10, 0)


def _event(eid, sid, minutes, kind, amount=None):
    ts = None if minutes is None else T + dt.timedelta(minutes=minutes)
    return (eid, sid, None, ts, kind, None, None, None, amount, None)


def _add_file(spark, folder, index, rows):
    spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(f"{folder}/batch-{index:04d}")


def _stream(spark, folder):
    return read_event_stream(spark, f"{folder}/*", RAW, files_per_batch=1)


def test_dedup_survives_a_restart_without_repeats(spark):
    lake = Lakehouse.for_run(spark, "test")
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    _add_file(spark, src, 0, [_event(1, 1, 0, " Page_View"), _event(1, 1, 0, "page_view"), _event(2, 1, None, "search"),
                              _event(None, 1, 0, "search")])
    first = stream_events_dedup(lake, _stream(spark, src))
    assert sorted(r.event_id for r in first.collect()) == [1, 2]
    _add_file(spark, src, 1, [_event(1, 1, 0, "page_view", 9.0), _event(2, 1, None, "search"), _event(3, 2, 5, "checkout")])
    second = stream_events_dedup(lake, _stream(spark, src))
    assert sorted(r.event_id for r in second.collect()) == [1, 2, 3]


def test_hourly_counts_include_very_late_rows(spark):
    lake = Lakehouse.for_run(spark, "test")
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    _add_file(spark, src, 0, [_event(1, 1, 0, "page_view"), _event(2, 1, 61, "page_view")])
    _add_file(spark, src, 1, [_event(3, 1, 60 * 24 * 30, "page_view")])
    # Thirty days late, and a repeat of event 1 with a different amount.
    _add_file(spark, src, 2, [_event(4, 1, 5, "page_view"), _event(1, 1, 0, "page_view", 2.0)])
    got = {(r.window_start, r.event_type): r.events for r in stream_hourly_event_counts(lake, _stream(spark, src)).collect()}
    assert got == {(T, "page_view"): 2, (T + dt.timedelta(hours=1), "page_view"): 1,
                   (T + dt.timedelta(days=30), "page_view"): 1}


def test_cart_alerts_follow_late_checkouts(spark):
    lake = Lakehouse.for_run(spark, "test")
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    _add_file(spark, src, 0, [_event(1, 1, 0, "add_to_cart"), _event(2, 2, 0, "add_to_cart"), _event(3, 2, 10, "checkout"),
                              _event(4, 3, 0, "add_to_cart"), _event(5, 3, 31, "checkout")])
    first = {r.session_id: r for r in stream_cart_abandonment_alerts(lake, _stream(spark, src)).collect()}
    assert set(first) == {1, 3}
    # A late checkout converts session 1; a later cart addition reopens session 2.
    _add_file(spark, src, 1, [_event(6, 1, 30, "checkout"), _event(7, 2, 20, "add_to_cart"), _event(7, 2, 20, "add_to_cart")])
    second = {r.session_id: r for r in stream_cart_abandonment_alerts(lake, _stream(spark, src)).collect()}
    assert set(second) == {2, 3}
    assert second[2].cart_adds == 2 and second[2].last_cart_at == T + dt.timedelta(minutes=20)


def test_hourly_counts_resume_and_bounded_option(spark):
    lake = Lakehouse.for_run(spark, "test")
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    _add_file(spark, src, 0, [_event(1, 1, 0, "page_view"), _event(2, 1, 1, "Page_View ")])
    first = {r.events for r in stream_hourly_event_counts(lake, _stream(spark, src)).collect()}
    assert first == {2}
    # A restart from the checkpoint reads only the new file and keeps counting distinct ids.
    _add_file(spark, src, 1, [_event(2, 1, 1, "page_view"), _event(3, 1, 2, "page_view")])
    again = {(r.window_start, r.event_type): r.events for r in stream_hourly_event_counts(lake, _stream(spark, src)).collect()}
    assert again == {(T, "page_view"): 3}

    bounded_lake = Lakehouse.for_run(spark, "test")
    bounded = stream_hourly_event_counts(bounded_lake, _stream(spark, src), lateness="10 days")
    assert {(r.window_start, r.event_type): r.events for r in bounded.collect()} == {(T, "page_view"): 3}


def test_sales_velocity_joins_streams_in_any_order_and_after_a_restart(spark):
    from decimal import Decimal

    from emporia.streaming.sales import stream_sales_velocity

    lake = Lakehouse.for_run(spark, "test")
    heads, lines = tempfile.mkdtemp(prefix="src-", dir="/tmp"), tempfile.mkdtemp(prefix="src-", dir="/tmp")
    order = ("order_id bigint, customer_id bigint, order_time timestamp, payment_method string, country string, device string, "
             "source string, subtotal_usd double, total_usd double, discount_pct double")
    line = "order_id bigint, product_id bigint, quantity double, unit_price_usd double, line_total_usd double"
    head = lambda i, minutes, paid=" Card": (i, 1, None if minutes is None else T + dt.timedelta(minutes=minutes), paid, None, None, None, 1.0, 1.0, 0.0)

    def land(number, orders, items):
        for folder, schema, rows in ((heads, order, orders), (lines, line, items)):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/batch-{number}")
        read = lambda folder, schema: read_event_stream(spark, f"{folder}/*", schema, files_per_batch=1)
        return {r.window_start: tuple(r)[1:] for r in stream_sales_velocity(lake, read(heads, order), read(lines, line)).collect()}

    first = land(0, [head(1, 0), head(1, 0, "card"), head(3, None)], [(2, 7, 2.0, 1.5, None), (3, 7, 1.0, 1.0, None)])
    assert first == {}
    # Order 1 has two versions in two hours; its line comes later and twice, and so does order 2.
    second = land(1, [head(2, 5), head(1, 61), head(9, 5)], [(1, 7, 1.0, 2.0, 2.0), (1, 7, 1.0, 2.0, 2.0), (1, 8, None, 2.0, None)])
    assert second == {T: (2, 3, Decimal("5.00")), T + dt.timedelta(hours=1): (1, 1, Decimal("2.00"))}
    assert land(2, [head(1, 0)], [(1, 7, 1.0, 2.0, 2.0)]) == second
