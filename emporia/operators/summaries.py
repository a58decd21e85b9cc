"""Roll-ups of the gold dimensions: customer segments, acquisition channels, rating tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_segment_summary(customers: DataFrame) -> DataFrame:
    """Customers, buyers, lifetime value and mean order count per (segment, age band)."""
    return customers.groupBy("customer_segment", "age_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_orders") > 0).cast("bigint").alias("buyers"),
        F.sum("lifetime_value").cast("decimal(30,2)").alias("lifetime_value_usd"),
        F.avg("total_orders").cast("double").alias("avg_orders"))


def channel_revenue(customers: DataFrame) -> DataFrame:
    """Customers, buyers and lifetime value per first-touch channel group."""
    g = customers.groupBy(F.coalesce(F.col("channel_type"), F.lit("Unattributed")).alias("channel_type")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_orders") > 0).cast("bigint").alias("buyers"),
        F.sum("lifetime_value").cast("decimal(30,2)").alias("lifetime_value_usd"))
    return g.withColumn("avg_lifetime_value", (F.col("lifetime_value_usd") / F.col("customers")).cast("double"))


def product_tier_revenue(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Products, ledger lines and revenue per rating tier. Ledger lines are summed per product
    before joining the tiers."""
    tiers = products.select("product_id", "rating_tier").distinct()
    per_product = (ledger.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("calculated_line_total_usd").alias("_rev")))
    j = tiers.join(per_product, "product_id", "left")
    return j.groupBy("rating_tier").agg(
        F.count_distinct("product_id").alias("products"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(20,2)").alias("revenue_usd"))


def channel_conversion_funnel(channels: DataFrame, session_facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per first-touch channel group: customers with web sessions, their sessions, sessions that
    reached checkout, the conversion rate, and how many of those customers placed orders.

    Customers without an attributed session fall in 'Unattributed'. Sessions and orders are
    counted per customer before the channel join, so the join sees one row per customer."""
    chan = (channels.where(F.col("customer_id").isNotNull())
            .select("customer_id", "channel_type"))
    per_customer = (session_facts.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", "session_id")
                    .agg(F.max("converted_to_checkout").alias("_conv"))
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_sessions"), F.sum("_conv").alias("_converted")))
    buyers = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count_distinct("order_id").alias("_orders")))
    j = (per_customer.join(chan, "customer_id", "left").join(buyers, "customer_id", "left")
         .withColumn("channel_type", F.coalesce(F.col("channel_type"), F.lit("Unattributed"))))
    g = j.groupBy("channel_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_sessions").cast("bigint").alias("sessions"),
        F.sum("_converted").cast("bigint").alias("converted_sessions"),
        F.count_if(F.col("_orders") > 0).cast("bigint").alias("buying_customers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"))
    return g.withColumn("conversion_rate", (F.col("converted_sessions") / F.col("sessions")).cast("double"))
