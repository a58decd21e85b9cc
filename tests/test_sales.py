"""Sales reports on hand-built orders: two versions of an order, NULLs, a refund and an untimed order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

import pytest

from emporia.operators import sales

JAN1, JAN8, FEB3 = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 2, 3)


def noon(day: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([
        (1, 7, noon(JAN1), "US", "card", M(10), M(8)), (1, 7, noon(JAN1, 13), "US", "card", M(10), M(6)),
        (2, 8, noon(JAN1), "US", None, None, None), (3, 7, noon(JAN8), None, "card", M(5), M(-1)),
        (4, None, noon(FEB3), None, "card", M(4), M(4)), (5, 7, None, "US", "card", M(3), M(3)),
        (6, 7, noon(FEB3), "US", "card", M(2), M(2))],
        "order_id bigint, customer_id bigint, ordered_at timestamp, purchase_country string, payment_method string, "
        "amount_before_discount_usd decimal(10,2), amount_after_discount_usd decimal(10,2)")


def rows(df, *columns: str) -> set[tuple]:
    return set(map(tuple, df.select(*columns).collect()))


def test_daily_revenue(orders):
    assert rows(sales.daily_revenue(orders), "order_date", "orders", "customers", "gross_usd", "net_usd") == {
        (JAN1, 2, 2, M(20), M(14)), (JAN8, 1, 1, M(5), M(-1)), (FEB3, 2, 1, M(6), M(6))}


def test_revenue_by_weekday(orders):
    report = sales.revenue_by_weekday(orders)
    assert rows(report, "day_of_week_number", "is_weekend", "order_days", "orders", "net_usd") == {
        (2, "Weekday", 2, 3, M(13)), (7, "Weekend", 1, 2, M(6))}
    assert dict(rows(report, "day_of_week_number", "avg_order_usd")) == pytest.approx({2: 13 / 3, 7: 3.0})


def test_payment_method_mix(orders):
    assert rows(sales.payment_method_mix(orders), "purchase_country", "payment_method", "orders", "net_usd", "share") == {
        ("US", "card", 3, M(19), 0.75), ("US", None, 1, None, 0.25), (None, "card", 2, M(3), 1.0)}


def test_new_vs_returning_daily(orders):
    assert rows(sales.new_vs_returning_daily(orders), "order_date", "new_customers", "returning_customers", "orders") == {
        (JAN1, 2, 0, 2), (JAN8, 0, 1, 1), (FEB3, 0, 1, 1)}


def test_customer_cohort_retention(orders):
    assert rows(sales.customer_cohort_retention(orders), "cohort_month", "month_offset", "cohort_size", "active_customers",
                "retention") == {("2024-01", 0, 2, 2, 1.0), ("2024-01", 1, 2, 1, 0.5)}
