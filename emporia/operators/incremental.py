"""Incremental maintenance of the silver event table.

An incremental run keeps only source rows strictly newer than the latest event time
already loaded (the high-water mark), cleans them and merges them into the table by
event id. Rows that are late, tied with the mark or untimed are skipped for good;
:func:`events_lost_by_high_water` lists them.
"""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators.clean import clean_events, clean_events_rows
from emporia.sources.tables import Lakehouse


def high_water_mark(target: DataFrame, target_ts: str) -> Column:
    """The target's latest time as a scalar subquery (NULL for an empty target)."""
    return target.agg(F.max(target_ts)).scalar()


def filter_after_high_water(source: DataFrame, target: DataFrame | None,
                            source_ts: str = "timestamp", target_ts: str = "event_at") -> DataFrame:
    """Source rows strictly newer than the target's latest time; with no mark (no target or an
    empty one) every row is kept, untimed rows included."""
    if target is None:
        return source
    mark = high_water_mark(target, target_ts)
    return source.where(mark.isNull() | (F.col(source_ts) > mark))


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str = "event_id") -> DataFrame:
    """Replace every target row whose key occurs in the batch by all batch rows of that key and
    insert the other batch rows. Repeating the same batch changes nothing."""
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(batch_keys, key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def events_lost_by_high_water(target: DataFrame, batch: DataFrame,
                              source_ts: str = "timestamp", target_ts: str = "event_at") -> DataFrame:
    """Batch event ids that an incremental run skips for good: absent from the target and with
    no batch row newer than the mark. Reason: no_time, late or tied."""
    mark = high_water_mark(target, target_ts)
    per_id = (batch.where(F.col("event_id").isNotNull()).groupBy("event_id")
              .agg(F.max(source_ts).alias("event_at")))
    known = target.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    lost = per_id.join(known, "event_id", "left_anti").where(
        mark.isNotNull() & (F.col("event_at").isNull() | (F.col("event_at") <= mark)))
    reason = (F.when(F.col("event_at").isNull(), "no_time")
              .when(F.col("event_at") < mark, "late").otherwise("tied"))
    return lost.select("event_id", reason.alias("reason"), "event_at")


EVENT_DAY = "event_date"
#: How Spark names the partition of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
RUNS = "event_runs"
RUN_SCHEMA = "at bigint, table_name string, mark bigint, done boolean"


def _with_event_day(events: DataFrame) -> DataFrame:
    return events.withColumn(EVENT_DAY, F.to_date("event_at"))


def partition_by_event_day(lakehouse: Lakehouse, layer: str = "silver", name: str = "stg_events") -> DataFrame:
    """The stored event table, partitioned by day. A table from a full build is converted once, by way of a copy;
    should that break off, the silver build restores the table from bronze."""
    if lakehouse.partitions(layer, name) is None:
        copy = lakehouse.write(_with_event_day(lakehouse.read(layer, name)), "staging", name, EVENT_DAY)
        lakehouse.write(copy, layer, name, EVENT_DAY)
    return lakehouse.read(layer, name)


def _record_run(lakehouse: Lakehouse, name: str, mark: int | None, done: bool) -> None:
    row = lakehouse.spark.createDataFrame([(time.time_ns(), name, mark, done)], RUN_SCHEMA)
    lakehouse.append(row.coalesce(1), "monitor", RUNS)


def start_run(lakehouse: Lakehouse, layer: str = "silver", name: str = "stg_events") -> int | None:
    """The high-water mark for a new run, in microseconds, written down before the table changes.

    A run that broke off may have replaced only some days, and with them the table's latest time. The next run
    then takes up its mark, so it merges the same rows again, which mends the other days."""
    if lakehouse.exists("monitor", RUNS):
        last = lakehouse.read("monitor", RUNS).where(F.col("table_name") == name).orderBy(F.col("at").desc()).limit(1).collect()
        if last and not last[0].done:
            return last[0].mark
    mark = latest_event_time(lakehouse, layer, name)
    _record_run(lakehouse, name, mark, done=False)
    return mark


def upsert_event_days(lakehouse: Lakehouse, batch: DataFrame, layer: str = "silver",
                      name: str = "stg_events", key: str = "event_id") -> DataFrame:
    """Merge cleaned events into the day-partitioned event table by key, rewriting only the days
    that hold a batch row or a replaced row.

    A replaced row may sit on an earlier day than its replacement, so the touched days are
    found with a semi-join of the table's keys against the batch keys; the list of touched
    days is bounded by the calendar. Repeating a merge that broke off completes it. Returns (merged_rows, merged_usd, replaced_rows, replaced_usd), one row:
    what came in and what it replaced, so that totals are kept without reading the table again."""
    target = partition_by_event_day(lakehouse, layer, name)
    # The batch is read several times; keep it so it is cleaned once.
    batch = _with_event_day(batch.select(*[c for c in target.columns if c != EVENT_DAY])).persist()
    try:
        keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
        usd = F.sum("amount_usd") if "amount_usd" in target.columns else F.lit(None)
        per_day = lambda rows, kind: rows.groupBy(EVENT_DAY).agg(F.count(F.lit(1)).alias("rows"), usd.cast("decimal(30,2)").alias("usd")).withColumn("kind", F.lit(kind))
        found = per_day(batch, "merged").unionByName(per_day(target.join(keys, key, "left_semi"), "replaced")).collect()
        days = sorted({r[EVENT_DAY] for r in found if r[EVENT_DAY]}) + [None] * any(r[EVENT_DAY] is None for r in found)
        if found:
            touched = F.col(EVENT_DAY).isin(days[:-1] if days[-1] is None else days)
            touched = F.coalesce(touched, F.lit(days[-1] is None))
            content = target.where(touched).join(keys, key, "left_anti").unionByName(batch)
            before = {r[0]: r[1] for r in target.where(touched).groupBy(EVENT_DAY).count().collect()}
            merged, replaced = ({r[EVENT_DAY]: r.rows for r in found if r.kind == kind} for kind in ("merged", "replaced"))
            lakehouse.replace_partitions(content, layer, name, EVENT_DAY,
                                         [d and str(d) for d in days if d not in merged and before[d] == replaced[d]])
        total = lambda kind: (sum(r.rows for r in found if r.kind == kind), sum((r.usd or 0 for r in found if r.kind == kind), Decimal(0)))
        return lakehouse.spark.createDataFrame([(*total("merged"), *total("replaced"))],
                                               "merged_rows bigint, merged_usd decimal(30,2), replaced_rows bigint, replaced_usd decimal(30,2)")
    finally:
        batch.unpersist()


def latest_event_time(lakehouse: Lakehouse, layer: str = "silver", name: str = "stg_events") -> int | None:
    """Latest event time of the day-partitioned table in microseconds, read from its latest day only."""
    days = [d for d in lakehouse.partitions(layer, name) or [] if d != NO_DAY]
    latest = lakehouse.read(layer, name).where(F.col(EVENT_DAY) == F.lit(max(days, default="1970-01-01")).cast("date"))
    return latest.agg(F.unix_micros(F.max("event_at"))).first()[0]


def incremental_load_events(lakehouse: Lakehouse, source: DataFrame,
                            layer: str = "silver", name: str = "stg_events") -> DataFrame:
    """One incremental run: read the mark from the stored table, clean the newer source rows and
    merge them in by event id. The table is kept partitioned by event day, so a run rewrites
    only the days it touches; a table first built in full is converted on its first run.
    Returns the table with the cleaned event columns."""
    if not lakehouse.exists(layer, name):
        return lakehouse.write(_with_event_day(clean_events(source)), layer, name, EVENT_DAY).drop(EVENT_DAY)
    partition_by_event_day(lakehouse, layer, name)
    mark = start_run(lakehouse, layer, name)
    upsert_event_days(lakehouse, clean_events(newer_than(source, mark)), layer, name)
    _record_run(lakehouse, name, mark, done=True)
    return lakehouse.read(layer, name).drop(EVENT_DAY)


def newer_than(source: DataFrame, mark: int | None, source_ts: str = "timestamp") -> DataFrame:
    """Source rows strictly newer than the mark (microseconds); all of them without one."""
    return source if mark is None else source.where(F.col(source_ts) > F.timestamp_micros(F.lit(mark)))


REFRESH_SCHEMA = ("delivery_date date, high_water bigint, delivered_rows bigint, skipped_rows bigint, merged_rows bigint, "
                  "replaced_rows bigint, table_rows bigint, table_amount_usd decimal(30,2)")


def merge_deliveries(lakehouse: Lakehouse, deliveries: DataFrame, landed: str = "landed_at", layer: str = "silver",
                     name: str = "stg_events") -> DataFrame:
    """One incremental run for every date on which ``deliveries`` landed, oldest first, with a record of each.

    A record has the high-water mark before the run; the rows delivered, skipped because they are not newer,
    merged in and replaced; and the table's rows and amounts afterwards. Events that are sent again lie all over
    the table, so each run by itself could rewrite all of it. What every run loads and replaces follows from
    the deliveries and the table's keys; the rows that are left after the last one are then merged in once."""
    table = partition_by_event_day(lakehouse, layer, name)
    count, amount = F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(30,2)").alias("usd")
    rows, usd = table.agg(count, amount).first()
    dated = deliveries.withColumn("_run", F.to_date(landed))
    latest = F.max(F.when(F.col("event_id").isNotNull(), F.unix_micros("timestamp"))).alias("latest")
    runs = dated.groupBy("_run").agg(count, latest).orderBy("_run").collect()
    if not runs:
        return lakehouse.spark.createDataFrame([], REFRESH_SCHEMA.replace("high_water bigint", "high_water timestamp"))
    first = mark = start_run(lakehouse, layer, name)
    marks = []
    for run in runs:
        marks.append((run["_run"], mark))
        mark = max((m for m in (mark, run.latest) if m is not None), default=None)
    newer = (dated.join(F.broadcast(lakehouse.spark.createDataFrame(marks, "_run date, _mark bigint")), "_run")
             .where(F.col("_mark").isNull() | (F.unix_micros("timestamp") > F.col("_mark"))))
    loaded = {r[0]: r[1] for r in newer.groupBy("_run").count().collect()}
    batch = clean_events_rows(newer, "_run").distinct().persist()
    try:
        order = Window.partitionBy("event_id").orderBy("_run")
        versions = (batch.groupBy("event_id", "_run").agg(count, amount)
                    .withColumn("_next", F.lead("_run").over(order)).withColumn("_first", F.row_number().over(order) == 1).persist())
        total = [F.sum("rows").alias("rows"), F.sum("usd").cast("decimal(30,2)").alias("usd")]
        merged = {r[0]: (r.rows, r.usd) for r in versions.groupBy("_run").agg(*total).collect()}
        replaced = table.join(versions.where("_first").select("event_id", "_run"), "event_id").groupBy("_run").agg(count, amount)
        replaced = replaced.unionByName(versions.where("_next IS NOT NULL").groupBy(F.col("_next").alias("_run")).agg(*total))
        replaced = {r[0]: (r.rows, r.usd) for r in replaced.groupBy("_run").agg(*total).collect()}
        current = batch.join(versions.where("_next IS NULL").select("event_id", "_run"), ["event_id", "_run"], "left_semi")
        upsert_event_days(lakehouse, current.drop("_run"), layer, name)
        versions.unpersist()
    finally:
        batch.unpersist()
    _record_run(lakehouse, name, first, done=True)
    records = []
    for run, (date, mark) in zip(runs, marks, strict=True):
        (new, new_usd), (old, old_usd) = merged.get(date, (0, 0)), replaced.get(date, (0, 0))
        rows, usd = rows + new - old, usd + new_usd - old_usd
        records.append((date, mark, run.rows, run.rows - loaded.get(date, 0), new, old, rows, usd))
    return lakehouse.spark.createDataFrame(records, REFRESH_SCHEMA).withColumn("high_water", F.timestamp_micros("high_water"))
