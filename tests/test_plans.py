"""Plan shape: built-in expressions only, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporia.operators import clean
from emporia.plans.layers import Silver
from emporia.session import apply_session_settings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return Silver(spark, sf001)


def test_key_filter_and_columns_reach_the_scan(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "raw_orders.parquet"))
    plan = _plan(clean.clean_orders(raw).select("order_id", "ordered_at"))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    # min() ignores repeats, so the optimizer drops the whole-row distinct and prunes the scan.
    narrow = _plan(clean.first_order_dates(clean.clean_orders(raw)))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_time:timestamp>" in narrow


def test_tasks_group_pieces_of_a_shuffle_below_64_mb(spark):
    """About 44 MB of hashes are grouped by several tasks, even where as few tasks as possible are wanted."""
    apply_session_settings(spark)
    key = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(key, "false")
    try:
        tasks = spark.range(4_000_000).select(F.xxhash64("id")).distinct().rdd.getNumPartitions()
    finally:
        spark.conf.unset(key)
    assert tasks > 1
