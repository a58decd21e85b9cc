"""Gold layer: the order and session facts and the channel, customer, product and date dimensions.

Where a join is followed by an aggregation, these functions
aggregate each side down to the join key first (reviews per product, events per
session, lines per order), which keeps the join inputs small and lets Spark combine
rows map-side before any shuffle. Results are identical to join-then-aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import (
    age_group, calendar_columns, channel_type, customer_segment, line_total, rating_tier,
    signup_order_period, utc_date,
)

FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "ordered_at", "quantity", "unit_price_usd",
    "calculated_line_total_usd", "amount_before_discount_usd", "amount_after_discount_usd",
    "discount_percentage", "review_rating",
]

_ORDER_COLUMNS = ["order_id", "customer_id", "ordered_at", "amount_before_discount_usd",
                  "amount_after_discount_usd", "discount_percentage"]


def _order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order row with every line of that order; an order without lines keeps one row."""
    lines = items.select("order_id", "product_id", "quantity", "unit_price_usd",
                         line_total("quantity", "unit_price_usd").alias("calculated_line_total_usd"))
    return orders.select(*_ORDER_COLUMNS).join(lines, "order_id", "left")


def facts_orders(orders: DataFrame, items: DataFrame, reviews: DataFrame, review_match: str = "order") -> DataFrame:
    """Order ledger: orders x lines x reviews of the order.

    With ``review_match="order"`` reviews match on the order only, so an order with k lines
    and r reviews gives k*r rows; that fan-out is the defined behaviour. With
    ``review_match="product"`` each line gets only the latest review of its product on its
    order (:func:`facts_orders_product_match`).
    """
    if review_match == "product":
        return facts_orders_product_match(orders, items, reviews)
    if review_match != "order":
        raise ValueError(f"review_match must be 'order' or 'product', not {review_match!r}")
    ratings = reviews.select("order_id", "review_rating")
    return _order_lines(orders, items).join(ratings, "order_id", "left").select(*FACT_ORDER_COLUMNS)


def latest_review_per_line(reviews: DataFrame) -> DataFrame:
    """The review kept for each (order, product): latest reviewed_at (NULL earliest), then the
    larger review_id, then the lower rating. A top-1 window, which Spark limits per
    partition before the shuffle."""
    w = Window.partitionBy("order_id", "product_id").orderBy(
        F.col("reviewed_at").desc_nulls_last(), F.col("review_id").desc(),
        F.col("review_rating").asc_nulls_last())
    return (reviews.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id", "reviewed_at", "review_id", "review_rating")
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select("order_id", "product_id", "review_rating"))


def facts_orders_product_match(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order ledger where each line carries only the latest review of its product on its order."""
    chosen = latest_review_per_line(reviews)
    return (_order_lines(orders, items)
            .join(chosen, ["order_id", "product_id"], "left")
            .select(*FACT_ORDER_COLUMNS))


def facts_user_session(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Session funnel, one row per distinct (session_id, customer_id).

    Events are first reduced to one row per session; each event then counts once per
    matching session row, exactly as a join followed by a count would. Events of unknown
    sessions drop out in the join.
    """
    per_session = (events.where(F.col("session_id").isNotNull())
                   .groupBy("session_id")
                   .agg(F.min("event_at").alias("first_at"),
                        F.max("event_at").alias("last_at"),
                        F.count("event_id").alias("n_events"),
                        F.count_if(F.col("event_type") == "page_view").alias("n_views"),
                        F.count_if(F.col("event_type") == "add_to_cart").alias("n_carts"),
                        F.max(F.when(F.col("event_type") == "checkout", 1).otherwise(0)).alias("chk")))
    session_rows = sessions.groupBy("session_id", "customer_id").agg(F.count(F.lit(1)).alias("copies"))
    joined = session_rows.join(per_session, "session_id", "left")
    copies = F.col("copies")
    return joined.select(
        "session_id", "customer_id",
        F.col("first_at").alias("session_started_at"),
        F.col("last_at").alias("session_ended_at"),
        (F.coalesce(F.col("n_events"), F.lit(0)) * copies).cast("bigint").alias("total_interactions"),
        (F.coalesce(F.col("n_views"), F.lit(0)) * copies).cast("bigint").alias("page_views"),
        (F.coalesce(F.col("n_carts"), F.lit(0)) * copies).cast("bigint").alias("cart_additions"),
        F.coalesce(F.col("chk"), F.lit(0)).cast("int").alias("converted_to_checkout"),
        F.timestamp_diff("SECOND", F.col("first_at"), F.col("last_at")).cast("bigint")
        .alias("session_duration_seconds"),
    )


def dim_channels(sessions: DataFrame) -> DataFrame:
    """First-touch attribution: each customer's earliest session that has a traffic source.

    Sessions without a source are removed before ranking. NULL start times rank first,
    ties go to the smaller session id, then the smaller source. All anonymous sessions
    form one group.
    """
    w = Window.partitionBy("customer_id").orderBy(
        F.col("session_started_at").asc_nulls_first(), F.col("session_id").asc(),
        F.col("traffic_source").asc())
    first_touch = (sessions.where(F.col("traffic_source").isNotNull())
                   .select("customer_id", "session_id", "session_started_at", "traffic_source")
                   .withColumn("_rank", F.row_number().over(w))
                   .where(F.col("_rank") == 1))
    return first_touch.select(
        F.md5(F.col("traffic_source")).alias("channel_key"),
        "customer_id",
        F.col("session_id").alias("acquisition_session_id"),
        F.col("traffic_source").alias("channel_name"),
        channel_type("traffic_source").alias("channel_type"),
        F.col("session_started_at").alias("acquired_at"),
    )


def customer_order_metrics(order_facts: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last order time and the sum of line totals.

    Lines are summed per order first, so the distinct count becomes a plain count and
    both steps are hash aggregates with map-side combining (the shared guest account
    holds many orders)."""
    per_order = (order_facts.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id")
                 .agg(F.min("ordered_at").alias("first_at"), F.max("ordered_at").alias("last_at"),
                      F.sum("calculated_line_total_usd").alias("order_value")))
    return per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.min("first_at").alias("first_order_date"),
        F.max("last_at").alias("most_recent_order_date"),
        F.sum("order_value").cast("decimal(20,2)").alias("lifetime_value"),
    )


def dim_customers(customers: DataFrame, order_facts: DataFrame, channels: DataFrame,
                  age_labels: tuple[str, ...] | None = None) -> DataFrame:
    """Customer profile: one row per cleaned customer row."""
    metrics = customer_order_metrics(order_facts)
    chan = channels.where(F.col("customer_id").isNotNull()).select("customer_id", "channel_type")
    joined = (customers.join(metrics, "customer_id", "left").join(chan, "customer_id", "left"))
    n = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    age = age_group("age") if age_labels is None else age_group("age", age_labels)
    return joined.select(
        "customer_id", "full_name", age.alias("age_group"), "email", "country", "signup_date",
        n.alias("total_orders"),
        F.coalesce(F.col("lifetime_value"), F.lit(0).cast("decimal(20,2)")).alias("lifetime_value"),
        "first_order_date", "most_recent_order_date",
        F.datediff(utc_date("first_order_date"), F.col("signup_date")).alias("days_to_first_purchase"),
        customer_segment(n).alias("customer_segment"),
        signup_order_period("signup_date", "first_order_date", "most_recent_order_date")
        .alias("signup_order_period"),
        "channel_type",
    )


def product_mean_ratings(reviews: DataFrame) -> DataFrame:
    """Unrounded mean of the non-NULL ratings per product, out-of-range values included."""
    return (reviews.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.avg("review_rating").alias("mean_rating")))


def dim_products(products: DataFrame, reviews: DataFrame, close_gap: bool = False) -> DataFrame:
    """Catalogue with mean rating and tier; reviews are aggregated before the join."""
    joined = products.join(product_mean_ratings(reviews), "product_id", "left")
    return joined.select(
        "product_id", "product_name", "product_category",
        F.col("price_usd").alias("unit_price"),
        rating_tier("mean_rating", close_gap=close_gap).alias("rating_tier"),
        F.coalesce(F.col("mean_rating"), F.lit(0.0)).cast("double").alias("average_review_rating"),
    )


def date_spine(start: Column, end_exclusive: Column, source: DataFrame) -> DataFrame:
    """One row per date from ``start`` inclusive to ``end_exclusive`` exclusive, computed from
    a one-row aggregate of ``source``; empty when start is not earlier than the end."""
    bounds = source.select(start.alias("_start"), end_exclusive.alias("_end"))
    return (bounds.where(F.col("_start") < F.col("_end"))
            .select(F.explode(F.sequence(F.col("_start"), F.date_sub(F.col("_end"), 1))).alias("date_id")))


def dim_date(orders: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = 365) -> DataFrame:
    """Daily calendar from the first order day to ``horizon_days`` past ``as_of`` (default today)."""
    end = (F.current_date() if as_of is None else F.lit(str(as_of)).cast("date"))
    first_day = orders.agg(F.min(utc_date("ordered_at")).alias("first_day"))
    days = date_spine(F.col("first_day"), F.date_add(end, horizon_days), first_day)
    return days.select("date_id", *calendar_columns("date_id"))
