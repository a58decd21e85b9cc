"""Silver and gold layer builds over raw Parquet tables or a lakehouse."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import clean, marts
from emporia.operators.incremental import incremental_load_events
from emporia.sources.raw import ENTITIES, read_raw
from emporia.sources.tables import Lakehouse

GOLD_TABLES = ("facts_orders", "facts_user_session", "dim_channels", "dim_products", "dim_date",
               "dim_customers")
SILVER_TABLE_NAMES = tuple(clean.SILVER_TABLES[e] for e in ENTITIES) + ("generated_customer_first_order",)

DEFAULT_AS_OF = dt.date(2025, 1, 1)


class Silver:
    """Lazily cleaned silver DataFrames computed from raw tables (nothing is written)."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self._cache: dict[str, DataFrame] = {}

    def raw(self, entity: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, entity)

    def __getattr__(self, entity: str) -> DataFrame:
        if entity.startswith("_") or entity not in clean.CLEANERS:
            raise AttributeError(entity)
        if entity not in self._cache:
            self._cache[entity] = clean.CLEANERS[entity](self.raw(entity))
        return self._cache[entity]

    def first_orders(self) -> DataFrame:
        return clean.customer_first_order(self.customers, self.orders)


def _write_all(lakehouse: Lakehouse, frames: dict[str, DataFrame], namespace: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently; Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(lakehouse.write, df, namespace, name) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def build_silver(lakehouse: Lakehouse, bronze: dict[str, DataFrame],
                 incremental_events: bool = False) -> dict[str, DataFrame]:
    """Write the eight silver tables from bronze DataFrames and return them as read back.

    The seven cleaners are independent and run concurrently; the first-order table is then
    built from the two written tables it depends on. With ``incremental_events`` the event
    table is not rebuilt: new events are merged into it by the high-water rule, rewriting
    only the event days they touch (the first run builds it in full)."""
    entities = [e for e in ENTITIES if not (incremental_events and e == "events")]
    written = _write_all(lakehouse, {clean.SILVER_TABLES[e]: clean.CLEANERS[e](bronze[e]) for e in entities},
                         "silver")
    if incremental_events:
        written["stg_events"] = incremental_load_events(lakehouse, bronze["events"])
    written["generated_customer_first_order"] = lakehouse.write(
        clean.customer_first_order(written["stg_customers"], written["stg_orders"]),
        "silver", "generated_customer_first_order")
    return {name: written[name] for name in SILVER_TABLE_NAMES}


def build_gold(lakehouse: Lakehouse, silver: dict[str, DataFrame],
               as_of: dt.date | str | None = None, horizon_days: int = 365) -> dict[str, DataFrame]:
    """Write the six gold tables from silver. Five are independent and run concurrently;
    dim_customers then reads the written facts and channels."""
    gold = _write_all(lakehouse, {
        "facts_orders": marts.facts_orders(silver["stg_orders"], silver["stg_order_items"], silver["stg_reviews"]),
        "facts_user_session": marts.facts_user_session(silver["stg_sessions"], silver["stg_events"]),
        "dim_channels": marts.dim_channels(silver["stg_sessions"]),
        "dim_products": marts.dim_products(silver["stg_products"], silver["stg_reviews"]),
        "dim_date": marts.dim_date(silver["stg_orders"], as_of=as_of, horizon_days=horizon_days),
    }, "gold")
    gold["dim_customers"] = lakehouse.write(
        marts.dim_customers(silver["stg_customers"], gold["facts_orders"], gold["dim_channels"]),
        "gold", "dim_customers")
    return {name: gold[name] for name in GOLD_TABLES}
