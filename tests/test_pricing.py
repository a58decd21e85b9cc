"""Price intervals on hand-built sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporia.operators import pricing


def day(d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, d, hour)


def price_tables(spark, rows):
    """Price history, matched and conflicting sales of (product, time, price) rows."""
    orders = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows)], "order_id bigint, ordered_at timestamp")
    items = spark.createDataFrame([(i, r[0], r[2] and Decimal(r[2])) for i, r in enumerate(rows)],
                                  "order_id bigint, product_id bigint, unit_price_usd decimal(10,2)")
    sales = pricing.priced_sales(orders, items)
    moments = pricing.price_moments(sales)
    history = pricing.product_price_history(moments).orderBy("product_id", "valid_from").collect()
    return [(r[0], int(r[1]), *r[2:]) for r in history], *[t.collect() for t in pricing.match_sales(sales, moments)]


def test_prices_return_and_runs_cross_days(spark):
    rows = [(1, day(1), 5), (1, day(1, 9), 5), (1, day(2), 5), (1, day(3, 1), 6), (1, day(3, 2), 5), (1, day(5), 5),
            (1, day(4), 5), (1, day(4), 6), (1, day(6), None), (1, None, 5), (None, day(1), 5), (2, day(3), 9)]
    history, matched, conflicts = price_tables(spark, rows)
    assert history == [(1, 5, day(1), day(3, 1), 3, 0), (1, 6, day(3, 1), day(3, 2), 1, 0), (1, 5, day(3, 2), None, 2, 2),
                       (2, 9, day(3), None, 1, 0)]
    assert sorted(r.order_id for r in conflicts) == [6, 7]
    prices = {(r[0], r[2]): r for r in history}
    assert len(matched) == 7
    for sale in matched:
        _, price, since, until, *_ = prices[sale.product_id, sale.valid_from]
        assert sale.unit_price_usd == price and since <= sale.ordered_at and (until is None or sale.ordered_at < until)


def test_conflicts_before_the_first_price_belong_to_no_interval(spark):
    history, matched, conflicts = price_tables(spark, [(1, day(1), 5), (1, day(1), 6), (1, day(2), 5), (3, day(1), 1), (3, day(1), 2)])
    assert history == [(1, 5, day(2), None, 1, 0)]
    assert len(matched) == 1 and len(conflicts) == 4
    assert price_tables(spark, [(1, None, 5)]) == ([], [], [])
