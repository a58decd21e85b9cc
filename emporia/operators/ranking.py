"""Exact ranks over a whole table without funnelling it through one task.

A global ``ORDER BY`` window runs in a single task. Instead, the distinct values are
counted, range-partitioned, and a prefix sum runs inside each range; the per-range
totals (one row per partition, a bounded list) give each range its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import ensure_checkpoint_dir


def count_strictly_below(values: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """For each distinct non-NULL value ``v`` of ``column``: (v, below), where ``below`` is the
    number of rows of ``values`` whose value is strictly smaller than ``v``."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    # Pin the range assignment so both passes below see the same partitions.
    ranged = (hist.repartitionByRange(n_parts, column)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    totals = sorted((r["_part"], r["_total"]) for r in
                    ranged.groupBy("_part").agg(F.sum("_n").alias("_total")).collect())
    offsets, running = [], 0
    for part, total in totals:
        offsets.append((part, running))
        running += total
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    w = Window.partitionBy("_part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (local.join(F.broadcast(offset_df), "_part")
            .select(column, (F.col("_offset") + F.col("_local")).cast("bigint").alias("below")))
