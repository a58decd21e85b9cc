"""Web funnel reports over sessions, events and the session fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import utc_date


def daily_session_funnel(session_facts: DataFrame) -> DataFrame:
    """Per session day: sessions, viewing, carting and converted sessions, rate and mean duration."""
    s = session_facts.where(F.col("session_started_at").isNotNull())
    g = s.groupBy(utc_date("session_started_at").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("page_views") > 0).alias("viewing_sessions"),
        F.count_if(F.col("cart_additions") > 0).alias("carting_sessions"),
        F.count_if(F.col("converted_to_checkout") == 1).alias("converted_sessions"),
        F.avg("session_duration_seconds").cast("double").alias("avg_duration_seconds"))
    return g.select("session_date", "sessions", F.col("viewing_sessions").cast("bigint"),
                    F.col("carting_sessions").cast("bigint"), F.col("converted_sessions").cast("bigint"),
                    (F.col("converted_sessions") / F.col("sessions")).cast("double").alias("conversion_rate"),
                    "avg_duration_seconds")


def cart_abandonment_daily(session_facts: DataFrame) -> DataFrame:
    """Per session day: sessions that added to cart, those never reaching checkout, and the rate."""
    s = session_facts.where(F.col("session_started_at").isNotNull())
    g = s.groupBy(utc_date("session_started_at").alias("session_date")).agg(
        F.count_if(F.col("cart_additions") > 0).cast("bigint").alias("carting_sessions"),
        F.count_if((F.col("cart_additions") > 0) & (F.col("converted_to_checkout") == 0))
        .cast("bigint").alias("abandoned_sessions"))
    rate = F.when(F.col("carting_sessions") > 0,
                  F.col("abandoned_sessions") / F.col("carting_sessions")).cast("double")
    return g.withColumn("abandonment_rate", rate)


def converted_session_ids(events: DataFrame) -> DataFrame:
    """Session ids with at least one checkout event."""
    return (events.where((F.col("event_type") == "checkout") & F.col("session_id").isNotNull())
            .select("session_id").distinct())


def funnel_by_device_source(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Checkout conversion by (device type, traffic source); NULL is its own group."""
    conv = converted_session_ids(events).withColumn("_converted", F.lit(1))
    groups = sessions.select("device_type", "traffic_source", "session_id").distinct()
    j = groups.join(conv, "session_id", "left")
    g = j.groupBy("device_type", "traffic_source").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("_converted") == 1, F.col("session_id"))).alias("converted_sessions"))
    return g.withColumn("conversion_rate", (F.col("converted_sessions") / F.col("sessions")).cast("double"))


def product_engagement(events: DataFrame) -> DataFrame:
    """Per product: views, cart additions and removals, distinct sessions and view-to-cart ratio.

    Events are first reduced to distinct (product, session) pairs with their counts, so the
    hot product's events are combined map-side and its distinct-session count is a
    plain count over already-distinct pairs."""
    e = events.where(F.col("product_id").isNotNull())
    per_pair = e.groupBy("product_id", "session_id").agg(
        F.count_if(F.col("event_type") == "page_view").alias("_v"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("_a"),
        F.count_if(F.col("event_type") == "remove_from_cart").alias("_r"))
    g = per_pair.groupBy("product_id").agg(
        F.sum("_v").cast("bigint").alias("views"),
        F.sum("_a").cast("bigint").alias("cart_adds"),
        F.sum("_r").cast("bigint").alias("cart_removes"),
        F.count("session_id").cast("bigint").alias("sessions"))
    return g.withColumn("view_to_cart",
                        F.when(F.col("views") > 0, F.col("cart_adds") / F.col("views")).cast("double"))


def customer_journey_summary(sessions: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: sessions, converted sessions, orders, first visit, first order and the
    sessions that started before the first order."""
    s = sessions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "session_id", "session_started_at")
    o = orders.where(F.col("customer_id").isNotNull())
    per_order = o.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.min("ordered_at").alias("first_order_at"))
    conv = converted_session_ids(events).withColumn("_converted", F.lit(True))
    # One row per (customer, session): its earliest start and whether it converted.
    cs = (s.groupBy("customer_id", "session_id").agg(F.min("session_started_at").alias("_start"))
          .join(conv, "session_id", "left"))
    # A session counts as before the first order when any of its versions started earlier.
    before = (s.join(per_order.select("customer_id", "first_order_at"), "customer_id")
              .where(F.col("session_started_at") < F.col("first_order_at"))
              .select("customer_id", "session_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_before")))
    per_session = cs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_converted")).alias("converted_sessions"),
        F.min("_start").alias("first_session_at"))
    ids = s.select("customer_id").unionByName(o.select("customer_id")).distinct()
    j = (ids.join(per_session, "customer_id", "left").join(per_order, "customer_id", "left")
         .join(before, "customer_id", "left"))
    return j.select(
        "customer_id",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("converted_sessions"), F.lit(0)).cast("bigint").alias("converted_sessions"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "first_session_at", "first_order_at",
        F.when(F.col("first_order_at").isNull(), F.lit(None).cast("bigint"))
        .otherwise(F.coalesce(F.col("_before"), F.lit(0))).cast("bigint").alias("sessions_before_first_order"))
