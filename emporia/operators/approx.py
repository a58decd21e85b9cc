"""Sketch-based estimates: distinct visitors, order-value quantiles, heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import utc_date


def approx_daily_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct known customers per visit day.

    A HyperLogLog sketch is off by one or two on days with a handful of visitors, more than
    5% of such small counts, so the count is exact: (day, customer) pairs are de-duplicated
    map-side and then counted per day, two ordinary hash aggregates."""
    s = sessions.where(F.col("customer_id").isNotNull() & F.col("session_started_at").isNotNull())
    pairs = s.select(utc_date("session_started_at").alias("visit_date"), "customer_id").distinct()
    return pairs.groupBy("visit_date").agg(F.count(F.lit(1)).cast("double").alias("visitors"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of charged totals per purchase country, from a
    mergeable quantile summary (rank error about 1/accuracy of the group)."""
    o = orders.where(F.col("amount_after_discount_usd").isNotNull())
    q = F.percentile_approx(F.col("amount_after_discount_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = o.groupBy("purchase_country").agg(F.count(F.lit(1)).alias("orders_n"), q.alias("_q"))
    return g.select("purchase_country", "orders_n",
                    F.col("_q")[0].alias("p50_usd"), F.col("_q")[1].alias("p90_usd"), F.col("_q")[2].alias("p99_usd"))


def approx_top_viewed_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products drawing at least ``min_share`` of all page views.

    View counts are a map-side-combined hash aggregate, so they are exact at no extra
    cost; the share threshold keeps at most 1 / min_share rows."""
    views = events.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    per_product = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_product.agg(F.sum("_n")).scalar()
    return (per_product.where(F.col("_n") >= F.lit(min_share) * total)
            .select("product_id", F.col("_n").cast("double").alias("est_views"),
                    (F.col("_n") / total).cast("double").alias("share")))
