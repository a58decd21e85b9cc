"""The seven raw landing entities of the shop, as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landing entity names, in load order.
ENTITIES = ("customers", "products", "orders", "order_items", "reviews", "sessions", "events")

# Key column of each raw entity (order lines have none).
RAW_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "reviews": "review_id",
    "sessions": "session_id",
    "events": "event_id",
}


def raw_table_path(raw_dir: str, entity: str) -> str:
    return f"{raw_dir.rstrip('/')}/raw_{entity}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    """Read ``raw_<entity>`` from a folder of Parquet tables."""
    return spark.read.parquet(raw_table_path(raw_dir, entity))


def read_all_raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {entity: read_raw(spark, raw_dir, entity) for entity in ENTITIES}
