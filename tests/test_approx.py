"""Sketch-based reports against exact answers, within the tolerances they promise."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from emporia.functions import utc_date
from emporia.operators.approx import approx_daily_visitors, approx_order_value_quantiles, approx_top_viewed_products
from emporia.plans.layers import Silver


def test_daily_visitors_within_five_percent(spark, sf001):
    s = Silver(spark, sf001)
    got = {r.visit_date: r.visitors for r in approx_daily_visitors(s.sessions).collect()}
    exact = {r.d: r.n for r in s.sessions.where(F.col("customer_id").isNotNull() & F.col("session_started_at").isNotNull())
             .groupBy(utc_date("session_started_at").alias("d")).agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_quantiles_land_near_their_rank(spark, sf001):
    s = Silver(spark, sf001)
    rows = approx_order_value_quantiles(s.orders).collect()
    values = {}
    for r in s.orders.where(F.col("amount_after_discount_usd").isNotNull()).select(
            "purchase_country", F.col("amount_after_discount_usd").cast("double").alias("v")).collect():
        values.setdefault(r.purchase_country, []).append(r.v)
    assert {r.purchase_country for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.purchase_country])
        n = len(vs)
        assert r.orders_n == n
        for q, got in ((0.5, r.p50_usd), (0.9, r.p90_usd), (0.99, r.p99_usd)):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_hitters_respect_both_thresholds(spark, sf001):
    s = Silver(spark, sf001)
    views = s.events.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    total = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r for r in approx_top_viewed_products(s.events).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total for p in got)
    assert all(abs(r.est_views - exact[p]) <= 0.001 * total and abs(r.share - r.est_views / total) < 1e-12
               for p, r in got.items())
