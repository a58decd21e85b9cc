"""What products really sold for over time.

A sale is an order line with the time of its order. Sales of a product at the same moment for
different prices are conflicts: they are set aside and shape no price. The others form runs of equal
price, and each run is valid until the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def priced_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, product_id, ordered_at, unit_price_usd) of every order line; differing versions of an order each count."""
    return (orders.where("ordered_at IS NOT NULL").select("order_id", "ordered_at")
            .join(items.where("product_id IS NOT NULL AND unit_price_usd IS NOT NULL"), "order_id")
            .select("order_id", "product_id", "ordered_at", "unit_price_usd"))


def price_moments(sales: DataFrame) -> DataFrame:
    """One row per product and moment of sale: its price, NULL in a conflict, its sales, and when its run of equal prices began.

    Runs are found within each day first. What a day takes over from earlier ones follows from one row per
    product and day, so the sales of a popular product spread over as many tasks as it has days."""
    moment = ["product_id", "ordered_at"]
    low, high = F.min("unit_price_usd"), F.max("unit_price_usd")
    moments = sales.groupBy(*moment).agg(F.when(low == high, low).alias("price"), F.count("*").alias("sales")).withColumn(
        "day", F.to_date("ordered_at"))
    day = Window.partitionBy("product_id", "day").orderBy("ordered_at")
    before = F.last("price", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1))
    moments = moments.withColumn("before", before)
    changed = F.when(F.col("price") != F.col("before"), F.col("ordered_at"))
    priced = F.when(F.col("price").isNotNull(), F.col("ordered_at"))
    days = moments.groupBy("product_id", "day").agg(
        F.min_by("price", priced).alias("first"), F.min(priced).alias("first_at"),
        F.max_by("price", priced).alias("last"), F.max(changed).alias("changed_at"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("old_price", F.last("last", ignorenulls=True).over(earlier))
    opened = F.when(~F.col("first").eqNullSafe(F.col("old_price")), F.col("first_at"))
    days = days.withColumn("opened", opened).withColumn(
        "old_run", F.last(F.coalesce("changed_at", "opened"), ignorenulls=True).over(earlier))
    run = F.coalesce(F.max(changed).over(day), F.when(F.col("ordered_at") >= F.col("opened"), F.col("opened")), "old_run")
    return (moments.join(days.select("product_id", "day", "opened", "old_run"), ["product_id", "day"])
            .select(*moment, "price", "sales", run.alias("valid_from")))


def product_price_history(moments: DataFrame) -> DataFrame:
    """One row per run of equal prices, from its first sale until the next run; conflicts within that time are counted."""
    runs = moments.where("valid_from IS NOT NULL").groupBy("product_id", "valid_from").agg(
        F.max("price").alias("unit_price_usd"), F.sum(F.when(F.col("price").isNotNull(), F.col("sales"))).alias("sales"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("sales"))), F.lit(0)).alias("conflicting_sales"))
    until = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return runs.select("product_id", "unit_price_usd", "valid_from", until.alias("valid_to"), "sales", "conflicting_sales")


def match_sales(sales: DataFrame, moments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every sale with the start of the price interval that holds it, and the conflicting sales, which have none."""
    matched = sales.join(moments.select("product_id", "ordered_at", "valid_from", F.col("price").isNull().alias("conflict")),
                         ["product_id", "ordered_at"]).select(*sales.columns, "valid_from", "conflict")
    return matched.where("NOT conflict").drop("conflict"), matched.where("conflict").drop("conflict", "valid_from")
