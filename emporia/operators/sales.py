"""Sales reports over the cleaned orders and the order ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import utc_date
from emporia.functions.calendar import day_of_week_name, day_of_week_number, is_weekend
from emporia.operators.ranking import count_strictly_below
from emporia.session import ensure_checkpoint_dir

MONEY_SUM = "decimal(20,2)"


def _timed_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("ordered_at").isNotNull()).withColumn("order_date", utc_date("ordered_at"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per order day: distinct orders and buyers, gross and net revenue (each order version adds)."""
    return (_timed_orders(orders).groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount_before_discount_usd").cast(MONEY_SUM).alias("gross_usd"),
        F.sum("amount_after_discount_usd").cast(MONEY_SUM).alias("net_usd")))


def revenue_by_weekday(orders: DataFrame) -> DataFrame:
    """Orders and net revenue per day of week, named as in the calendar dimension."""
    per_day = _timed_orders(orders).select(
        "order_date", "order_id", "amount_after_discount_usd",
        day_of_week_number("order_date").alias("day_of_week_number"),
        day_of_week_name("order_date").alias("day_of_week_name"),
        is_weekend("order_date").alias("is_weekend"))
    g = per_day.groupBy("day_of_week_number", "day_of_week_name", "is_weekend").agg(
        F.count_distinct("order_date").alias("order_days"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount_after_discount_usd").cast(MONEY_SUM).alias("net_usd"))
    return g.withColumn("avg_order_usd", (F.col("net_usd") / F.col("orders")).cast("double"))


def product_categories(products: DataFrame) -> DataFrame:
    """One category per product: the smallest non-NULL category among its catalogue rows."""
    return products.groupBy("product_id").agg(F.min("product_category").alias("category"))


def _categorised_lines(ledger: DataFrame, products: DataFrame) -> DataFrame:
    lines = ledger.where(F.col("product_id").isNotNull())
    return (lines.join(product_categories(products), "product_id", "left")
            .withColumn("category", F.coalesce(F.col("category"), F.lit("Unknown"))))


def monthly_category_revenue(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per (month, category). Lines are summed per (month, product)
    before the catalogue join, so the join sees one row per product and month."""
    per_product = (ledger.where(F.col("ordered_at").isNotNull() & F.col("product_id").isNotNull())
                   .groupBy(F.date_format("ordered_at", "yyyy-MM").alias("month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                        F.sum("calculated_line_total_usd").alias("revenue")))
    cats = _categorised_lines(per_product, products)
    return cats.groupBy("month", "category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue_usd"))


def top_products_per_category(ledger: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue within each category (ties: smaller product id).
    The rank filter lets Spark keep only ``k`` rows per category in each task before the
    shuffle, so a large category never lands whole in one task."""
    per_product = (ledger.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.sum("calculated_line_total_usd").alias("revenue"), F.sum("quantity").alias("units")))
    cats = _categorised_lines(per_product, products).select(
        "category", "product_id",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"))
    w = Window.partitionBy("category").orderBy(F.col("revenue_usd").desc(), F.col("product_id").asc())
    return (cats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "revenue_usd", "units"))


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Orders and net revenue per (country, payment method) and the method's share of the country."""
    per_group = orders.groupBy("purchase_country", "payment_method").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount_after_discount_usd").cast(MONEY_SUM).alias("net_usd"))
    per_country = orders.groupBy(F.col("purchase_country").alias("_country")).agg(
        F.count_distinct("order_id").alias("_country_orders"))
    j = per_group.join(per_country, per_group["purchase_country"].eqNullSafe(per_country["_country"]))
    return j.select("purchase_country", "payment_method", "orders", "net_usd",
                    (F.col("orders") / F.col("_country_orders")).cast("double").alias("share"))


def _buyer_orders(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
            .withColumn("order_date", utc_date("ordered_at")))


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Per order day: buyers ordering for the first time, returning buyers and distinct orders."""
    o = _buyer_orders(orders)
    first = o.groupBy("customer_id").agg(F.min("order_date").alias("first_day"))
    buyer_days = o.select("order_date", "customer_id").distinct().join(first, "customer_id")
    buyers = buyer_days.groupBy("order_date").agg(
        F.count_if(F.col("first_day") == F.col("order_date")).alias("new_customers"),
        F.count_if(F.col("first_day") < F.col("order_date")).alias("returning_customers"))
    day_orders = o.groupBy("order_date").agg(F.count_distinct("order_id").alias("orders"))
    return buyers.join(day_orders, "order_date").select(
        "order_date", F.col("new_customers").cast("bigint"), F.col("returning_customers").cast("bigint"),
        "orders")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Acquisition cohorts by first order month and the share active in each later month."""
    o = _buyer_orders(orders).withColumn("_month", F.year("ordered_at") * 12 + F.month("ordered_at") - 1)
    active = o.select("customer_id", "_month").distinct()
    cohort = active.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    j = active.join(cohort, "customer_id")
    sizes = cohort.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_offset = (j.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).cast("int").alias("month_offset"))
                  .agg(F.count(F.lit(1)).alias("active_customers")))
    cohort_month = F.format_string("%04d-%02d", F.floor(F.col("_cohort") / 12).cast("int"),
                                   (F.col("_cohort") % 12 + 1).cast("int"))
    return per_offset.join(sizes, "_cohort").select(
        cohort_month.alias("cohort_month"), "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


_MICROS_PER_DAY = 86_400_000_000


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Mean and longest gap between consecutive distinct order times of each repeat buyer.

    A customer's timeline is cut into UTC hours: gaps inside an hour come from a window
    over (customer, hour), gaps between hours from a window over the customer's hourly
    summaries. So even an account holding a large share of all orders (the shared guest
    checkout) is sorted in hour-sized pieces, never as one group."""
    t = (orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
         .select("customer_id", F.unix_micros("ordered_at").alias("_us")).distinct()
         .withColumn("_hour", F.floor(F.col("_us") / 3_600_000_000)))
    inner = Window.partitionBy("customer_id", "_hour").orderBy("_us")
    gaps = t.withColumn("_gap", F.col("_us") - F.lag("_us").over(inner))
    hours = gaps.groupBy("customer_id", "_hour").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.max("_gap").alias("_inner_gap"), F.count(F.lit(1)).alias("_k"))
    across = Window.partitionBy("customer_id").orderBy("_hour")
    hours = hours.withColumn("_cross_gap", F.col("_first") - F.lag("_last").over(across))
    per_customer = hours.groupBy("customer_id").agg(
        F.sum("_k").alias("order_times"), F.min("_first").alias("_t1"), F.max("_last").alias("_tk"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("_max_gap"))
    return per_customer.where(F.col("order_times") >= 2).select(
        "customer_id", F.col("order_times").cast("bigint"),
        ((F.col("_tk") - F.col("_t1")) / F.lit(_MICROS_PER_DAY) / (F.col("order_times") - 1))
        .cast("double").alias("mean_gap_days"),
        (F.col("_max_gap") / F.lit(_MICROS_PER_DAY)).cast("double").alias("max_gap_days"))


def _score(metric: DataFrame, column: str, worse_is_larger: bool, n: int, name: str) -> DataFrame:
    """Quintile score 1 + floor(5 * worse / n), where worse counts customers with a strictly
    worse value (equal values share a score)."""
    keyed = metric.select("customer_id", (-F.col(column) if worse_is_larger else F.col(column)).alias("_v"))
    below = count_strictly_below(keyed, "_v")
    return keyed.join(below, "_v").select(
        "customer_id", (1 + F.floor(5 * F.col("below") / F.lit(n))).cast("int").alias(name))


def rfm_scores(orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every buying customer."""
    ensure_checkpoint_dir(orders.sparkSession)
    o = _buyer_orders(orders)
    per_order = o.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("_last"), F.sum("amount_after_discount_usd").alias("_value"))
    m = per_order.groupBy("customer_id").agg(
        F.datediff(F.lit(str(as_of)).cast("date") if as_of else F.current_date(), F.max("_last")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast(MONEY_SUM).alias("monetary_usd"))
    m = m.checkpoint()
    n = max(m.count(), 1)  # no customers: the joins below are empty and nothing is divided
    r = _score(m, "recency_days", True, n, "r_score")
    f = _score(m, "frequency", False, n, "f_score")
    mo = _score(m, "monetary_usd", False, n, "m_score")
    out = m.join(r, "customer_id").join(f, "customer_id").join(mo, "customer_id")
    return out.select(
        "customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"), "monetary_usd",
        "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_segment"))


def category_gross_margin(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods and gross margin per product category.

    A product's unit cost is the highest ``cost_usd`` of its catalogue rows (rows of one product
    may disagree; the highest gives a conservative margin) and its category the smallest
    non-NULL one, or 'Unknown'. Lines are summed
    per product before the catalogue join. Lines of products without a known cost add
    revenue but no cost and are counted in ``uncosted_lines``."""
    per_product = (ledger.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
                        F.sum("calculated_line_total_usd").alias("_revenue")))
    catalogue = products.groupBy("product_id").agg(
        F.min("product_category").alias("category"), F.max("cost_usd").alias("_unit_cost"))
    j = (per_product.join(catalogue, "product_id", "left")
         .withColumn("category", F.coalesce(F.col("category"), F.lit("Unknown"))))
    cost = (F.col("_units").cast("decimal(20,0)") * F.col("_unit_cost")).cast(MONEY_SUM)
    g = j.groupBy("category").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"),
        F.coalesce(F.sum(cost), F.lit(0)).cast(MONEY_SUM).alias("cost_usd"),
        F.sum(F.when(F.col("_unit_cost").isNull(), F.col("_lines")).otherwise(0)).cast("bigint")
        .alias("uncosted_lines"))
    margin = (F.col("revenue_usd") - F.col("cost_usd")).cast(MONEY_SUM)
    return g.select("category", "lines", "revenue_usd", "cost_usd", margin.alias("gross_margin_usd"),
                    F.when(F.col("revenue_usd") != 0, margin / F.col("revenue_usd")).cast("double")
                    .alias("margin_rate"), "uncosted_lines")
