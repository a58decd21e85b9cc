"""Silver layer: typed, normalised and de-duplicated copies of the raw entities.

Each cleaner is a projection followed by a whole-row ``distinct()``. Deduplication
compares whole cleaned rows, NULLs equal, so exact repeats collapse while two
differing versions of one key both survive (the quality checks report them).
``distinct`` plans as a partial aggregate before the shuffle and a final one after,
so repeated rows are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import norm, percent_to_fraction, to_money, trim_spaces, truncate_to_int, utc_date


def clean_customers(raw: DataFrame) -> DataFrame:
    """stg_customers. No key filter: rows with a NULL customer_id stay."""
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        trim_spaces("name").alias("full_name"),
        trim_spaces("marketing_opt_in").cast("string").alias("marketing_opt_in"),
        F.lower(trim_spaces("email")).alias("email"),
        F.col("signup_date").cast("date").alias("signup_date"),
        F.coalesce(trim_spaces("country"), F.lit("Unknown")).alias("country"),
        F.col("age").cast("int").alias("age"),
    ).distinct()


def clean_orders_rows(raw: DataFrame) -> DataFrame:
    """Row-wise part of the order cleaner (no deduplication), shared with the sales stream."""
    return raw.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("order_time").cast("timestamp").alias("ordered_at"),
        norm("payment_method").alias("payment_method"),
        norm("country").alias("purchase_country"),
        norm("device").alias("device_type"),
        norm("source").alias("acquisition_channel"),
        to_money("subtotal_usd").alias("amount_before_discount_usd"),
        to_money("total_usd").alias("amount_after_discount_usd"),
        percent_to_fraction("discount_pct").alias("discount_percentage"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """stg_orders: drop NULL order ids, normalise text, money to cents, percent to a fraction."""
    return clean_orders_rows(raw).distinct()


def clean_order_items_rows(raw: DataFrame) -> DataFrame:
    """Row-wise part of the order-line cleaner (no deduplication), shared with the sales stream."""
    return raw.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        truncate_to_int("quantity").alias("quantity"),
        to_money("unit_price_usd").alias("unit_price_usd"),
        to_money("line_total_usd").alias("line_total_usd"),
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """stg_order_items: lines that become identical after cleaning collapse (the table has no key)."""
    return clean_order_items_rows(raw).distinct()


def clean_products(raw: DataFrame) -> DataFrame:
    """stg_products: text trimmed with its case kept; the stored margin is cast, not recomputed."""
    return raw.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").cast("bigint").alias("product_id"),
        trim_spaces("category").alias("product_category"),
        trim_spaces("name").alias("product_name"),
        to_money("price_usd").alias("price_usd"),
        to_money("cost_usd").alias("cost_usd"),
        to_money("margin_usd").alias("margin_usd"),
    ).distinct()


def clean_reviews(raw: DataFrame) -> DataFrame:
    """stg_reviews: ratings kept as given, out-of-range values included."""
    return raw.where(F.col("review_id").isNotNull()).select(
        F.col("review_id").cast("bigint").alias("review_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("rating").cast("int").alias("review_rating"),
        trim_spaces("review_text").alias("review_text"),
        F.col("review_time").cast("timestamp").alias("reviewed_at"),
    ).distinct()


def clean_sessions(raw: DataFrame) -> DataFrame:
    """stg_sessions: device, source and country normalised; anonymous sessions kept."""
    return raw.where(F.col("session_id").isNotNull()).select(
        F.col("session_id").cast("bigint").alias("session_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("start_time").cast("timestamp").alias("session_started_at"),
        norm("device").alias("device_type"),
        norm("source").alias("traffic_source"),
        norm("country").alias("session_country"),
    ).distinct()


def clean_events_rows(raw: DataFrame, *more: str) -> DataFrame:
    """Row-wise part of the event cleaner (no deduplication), shared with the streaming jobs; columns ``more`` stay as they are."""
    return raw.where(F.col("event_id").isNotNull()).select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("session_id").cast("bigint").alias("session_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("timestamp").cast("timestamp").alias("event_at"),
        norm("event_type").alias("event_type"),
        norm("payment").alias("payment_method"),
        truncate_to_int("qty").alias("quantity"),
        truncate_to_int("cart_size").alias("cart_size"),
        to_money("amount_usd").alias("amount_usd"),
        percent_to_fraction("discount_pct").alias("discount_percentage"),
        *more,
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """stg_events: full build. Orphan sessions and late rows are kept."""
    return clean_events_rows(raw).distinct()


def first_order_dates(orders: DataFrame) -> DataFrame:
    """Earliest UTC order date per non-NULL customer id (NULL times ignored)."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min(utc_date("ordered_at")).alias("first_order_date")))


def customer_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """generated_customer_first_order: each buyer's first order date, with a later signup
    date pulled back to it. Orders are aggregated before the join, so the join input is
    one row per customer."""
    first = first_order_dates(orders)
    f = F.col("first_order_date")
    s = F.col("signup_date")
    return customers.join(first, "customer_id", "inner").select(
        "customer_id",
        F.when(s > f, f).otherwise(s).alias("signup_date"),
        f.alias("first_order_date"),
    )


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "reviews": clean_reviews,
    "sessions": clean_sessions,
    "events": clean_events,
}

# Silver table written for each entity.
SILVER_TABLES = {
    "customers": "stg_customers",
    "products": "stg_products",
    "orders": "stg_orders",
    "order_items": "stg_order_items",
    "reviews": "stg_reviews",
    "sessions": "stg_sessions",
    "events": "stg_events",
}
