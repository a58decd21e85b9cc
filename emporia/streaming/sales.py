"""Sales velocity from two streams: orders and their lines, which may arrive in any order and any time apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.clean import clean_order_items_rows, clean_orders_rows
from emporia.sources.tables import Lakehouse

MONITOR = "monitor"


def stream_sales_velocity(lakehouse: Lakehouse, orders: DataFrame, order_items: DataFrame, name: str = "sales_velocity") -> DataFrame:
    """Orders, units and revenue per UTC hour of the order time, over all orders and lines that have arrived.

    Rows equal after cleaning count once, however late the repeat, and each version of an order pairs with every line of
    its id. As nothing may come too late, both streams stay in the state store, which spills to disk. A micro-batch
    adds its new pairs, summed per hour and order, as one partition of the table ``<name>_pairs``; repeated
    after a failure, it replaces that partition. The hourly table is written from these sums when the streams are drained."""
    head = clean_orders_rows(orders).where(F.col("ordered_at").isNotNull()).dropDuplicates()
    lines = clean_order_items_rows(order_items).dropDuplicates().withColumnRenamed("order_id", "line_order_id")
    pairs = head.join(lines, F.col("order_id") == F.col("line_order_id")).select(
        F.date_trunc("hour", "ordered_at").alias("window_start"), "order_id", F.col("quantity").cast("bigint").alias("units"),
        (F.col("quantity") * F.col("unit_price_usd")).cast("decimal(30,2)").alias("revenue_usd"))
    steps = f"{name}_pairs"

    def add(batch: DataFrame, number: int) -> None:
        sums = batch.groupBy("window_start", "order_id").agg(
            F.sum("units").alias("units"), F.sum("revenue_usd").cast("decimal(30,2)").alias("revenue_usd")).withColumn("batch", F.lit(number).cast("bigint"))
        if lakehouse.exists(MONITOR, steps):
            lakehouse.replace_partitions(sums, MONITOR, steps, "batch")
        else:
            lakehouse.write(sums, MONITOR, steps, partition_by="batch")

    query = (pairs.writeStream.outputMode("append").foreachBatch(add)
             .option("checkpointLocation", f"{lakehouse.root}/_checkpoints/streams/{name}").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    # A version of an order in another hour counts there too, so orders are told apart within each hour.
    per_order = lakehouse.read(MONITOR, steps).groupBy("window_start", "order_id").agg(F.sum("units").alias("units"), F.sum("revenue_usd").alias("revenue_usd"))
    hourly = per_order.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                                                   F.sum("revenue_usd").cast("decimal(30,2)").alias("revenue_usd"))
    return lakehouse.write(hourly, MONITOR, name)
