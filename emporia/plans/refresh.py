"""The whole refresh: landing files to bronze, silver, gold and the quality report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.incremental import merge_deliveries
from emporia.operators.quality import quality_report
from emporia.plans.layers import SILVER_TABLE_NAMES, build_gold, build_silver
from emporia.sources.landing import BRONZE, LOAD, bronze_tables, ingest_tables
from emporia.sources.raw import ENTITIES
from emporia.sources.tables import Lakehouse


def table_counts(layer: str, tables: dict[str, DataFrame]) -> DataFrame:
    """(layer, table_name, rows) for each table, all counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_build_all(lakehouse: Lakehouse, bronze: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the eight silver tables; returns (table_name, rows)."""
    return table_counts("silver", build_silver(lakehouse, bronze)).drop("layer")


def gold_build_all(lakehouse: Lakehouse, silver: dict[str, DataFrame],
                   as_of: dt.date | str | None = None, horizon_days: int = 365) -> DataFrame:
    """Rebuild the six gold tables from silver; returns (table_name, rows)."""
    return table_counts("gold", build_gold(lakehouse, silver, as_of, horizon_days)).drop("layer")


def end_to_end_refresh(lakehouse: Lakehouse, landing_dir: str, as_of: dt.date | str | None = None,
                       horizon_days: int = 365, incremental_events: bool = False) -> DataFrame:
    """Ingest new landing files, rebuild silver and gold, write the quality report.

    ``as_of`` is today's date unless given. When an entity fails to load, the others still do;
    the refresh then stops with the failed ones' names and leaves silver and gold as they were.

    Returns (layer, table_name, rows) for the 21 tables. A rerun with no new files loads
    nothing into bronze and rebuilds identical silver and gold tables. With
    ``incremental_events`` the silver event table is merged, not rebuilt (see
    :func:`emporia.plans.layers.build_silver`)."""
    failed = ingest_tables(lakehouse, landing_dir).where("status = 'failed'").collect()
    if failed:
        raise RuntimeError("; ".join(f"{r.table_name} did not load: {r.error}" for r in failed))
    bronze = bronze_tables(lakehouse, ENTITIES)
    silver = build_silver(lakehouse, bronze, incremental_events=incremental_events)
    gold = build_gold(lakehouse, silver, as_of, horizon_days)
    lakehouse.write(quality_report({**silver, **gold}, as_of=as_of and f"{as_of} 00:00:00"), "quality", "quality_report")
    return (table_counts(BRONZE, bronze).unionByName(table_counts("silver", silver))
            .unionByName(table_counts("gold", gold)))


def refresh_delivered_events(lakehouse: Lakehouse, deliveries: DataFrame, as_of: dt.date | str | None = None,
                             horizon_days: int = 365) -> DataFrame:
    """Merge newly landed events into a built lake, day of landing by day of landing, and refresh what depends on them.

    ``deliveries`` holds raw events with their time of arrival, ``landed_at``. They are added to the bronze event
    table, merged into the silver one by the high-water rule, and the gold tables and the quality report follow.
    Returns the record of every run (see :func:`emporia.operators.incremental.merge_deliveries`), also kept
    as table ``event_refreshes``. Repeating a refresh changes no table but that one."""
    load = F.concat(F.lit("delivery "), F.to_date("landed_at").cast("string"))
    lakehouse.replace_partitions(deliveries.withColumn(LOAD, load), BRONZE, "events", LOAD)
    records = lakehouse.write(merge_deliveries(lakehouse, deliveries), "monitor", "event_refreshes")
    silver = {name: lakehouse.read("silver", name) for name in SILVER_TABLE_NAMES}
    gold = build_gold(lakehouse, silver, as_of, horizon_days)
    lakehouse.write(quality_report({**silver, **gold}, as_of=as_of and f"{as_of} 00:00:00"), "quality", "quality_report")
    return records
