"""High-water filtering, key upserts and the audit of skipped events."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporia.operators.clean import clean_events
from emporia.operators.incremental import (
    EVENT_DAY, events_lost_by_high_water, filter_after_high_water, incremental_load_events, merge_deliveries, partition_by_event_day,
    upsert_by_key, upsert_event_days,
)
from emporia.sources.tables import Lakehouse

T = dt.datetime(2024, 1, 1, 10, 0)
SOURCE = "event_id bigint, timestamp timestamp"
TARGET = "event_id bigint, event_at timestamp, v string"


def test_strictly_newer_rows_only(spark):
    target = spark.createDataFrame([(1, T)], "event_id bigint, event_at timestamp")
    source = spark.createDataFrame([(2, T - dt.timedelta(minutes=1)), (3, T), (4, T + dt.timedelta(minutes=1)), (5, None)],
                                   SOURCE)
    assert [r.event_id for r in filter_after_high_water(source, target).collect()] == [4]
    empty = spark.createDataFrame([], "event_id bigint, event_at timestamp")
    assert filter_after_high_water(source, empty).count() == 4


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, T, "a"), (2, T, "old")], TARGET)
    batch = spark.createDataFrame([(2, T, "new"), (2, T, "newer"), (3, T, "c")], TARGET)
    once = upsert_by_key(target, batch)
    assert sorted((r.event_id, r.v) for r in once.collect()) == [(1, "a"), (2, "new"), (2, "newer"), (3, "c")]
    twice = upsert_by_key(once, batch)
    assert sorted(twice.collect()) == sorted(once.collect())
    assert sorted(upsert_by_key(target, batch.limit(0)).collect()) == sorted(target.collect())


def test_lost_events_have_a_reason(spark):
    target = spark.createDataFrame([(1, T), (9, T - dt.timedelta(days=1))], "event_id bigint, event_at timestamp")
    batch = spark.createDataFrame([
        (2, T - dt.timedelta(hours=1)), (3, T), (4, None), (5, T + dt.timedelta(hours=1)), (5, T - dt.timedelta(hours=5)),
        (9, T - dt.timedelta(hours=2)), (6, None), (6, T - dt.timedelta(hours=3)), (None, None)], SOURCE)
    got = {r.event_id: (r.reason, r.event_at) for r in events_lost_by_high_water(target, batch).collect()}
    assert got == {2: ("late", T - dt.timedelta(hours=1)), 3: ("tied", T), 4: ("no_time", None),
                   6: ("late", T - dt.timedelta(hours=3))}


def _files(lake, table="ev"):
    return {f.split(f"/{table}/")[1] for f in lake.read("silver", table).inputFiles()}


def test_day_partitioned_upsert_rewrites_only_touched_days(spark):
    lake = Lakehouse.for_run(spark, "test")
    day = dt.timedelta(days=1)
    lake.write(spark.createDataFrame([(1, T, "a"), (2, T + day, "b"), (3, None, "c"), (4, T + 2 * day, "d")], TARGET), "silver", "ev")
    partition_by_event_day(lake, "silver", "ev")
    before = _files(lake)
    # Key 2 moves to a later day (its old day becomes empty), key 3 gets a time, key 5 is new.
    batch = spark.createDataFrame([(2, T + 3 * day, "b2"), (3, T, "c2"), (5, T + 3 * day, "e")], TARGET)
    done = upsert_event_days(lake, batch, "silver", "ev").first()
    assert (done.merged_rows, done.replaced_rows) == (3, 2)
    want = sorted([(1, T, "a"), (4, T + 2 * day, "d"), (2, T + 3 * day, "b2"), (3, T, "c2"), (5, T + 3 * day, "e")])
    rows = lambda: sorted(tuple(r) for r in lake.read("silver", "ev").drop(EVENT_DAY).collect())
    assert rows() == want
    assert {f.split("/")[0] for f in before & _files(lake)} == {f"{EVENT_DAY}={(T + 2 * day).date()}"}
    upsert_event_days(lake, batch, "silver", "ev")
    assert rows() == want
    assert upsert_event_days(lake, batch.limit(0), "silver", "ev").first().merged_rows == 0 and rows() == want


def _raw(spark, rows):
    """Raw deliveries: (event_id, timestamp, amount, landed_at)."""
    none = lambda kind: F.lit(None).cast(kind)
    return spark.createDataFrame(rows, "event_id bigint, timestamp timestamp, amount_usd double, landed_at timestamp").select(
        "event_id", none("bigint").alias("session_id"), none("bigint").alias("product_id"), "timestamp", F.lit("checkout").alias("event_type"),
        none("string").alias("payment"), none("double").alias("qty"), none("double").alias("cart_size"), "amount_usd",
        none("double").alias("discount_pct"), "landed_at")


def test_an_interrupted_run_is_completed_by_the_next_one(spark, monkeypatch):
    lake = Lakehouse.for_run(spark, "test")
    day = dt.timedelta(days=1)
    incremental_load_events(lake, _raw(spark, [(i, T + i * day, 1.0, T) for i in range(3)]))
    later = _raw(spark, [(0, T + 4 * day, 2.0, T), (7, T + 5 * day, 2.0, T)])

    def breaks_off(self, df, layer, table, column, emptied):
        # Only the latest day is written, then the job is lost.
        monkeypatch.undo()
        Lakehouse.replace_partitions(self, df.where(df[column] == df.agg({column: "max"}).first()[0]), layer, table, column)
        raise RuntimeError("lost")

    monkeypatch.setattr(Lakehouse, "replace_partitions", breaks_off)
    with pytest.raises(RuntimeError, match="lost"):
        incremental_load_events(lake, later)
    rows = incremental_load_events(lake, later).select("event_id", "event_at").collect()
    assert sorted(map(tuple, rows)) == [(0, T + 4 * day), (1, T + day), (2, T + 2 * day), (7, T + 5 * day)]


def test_deliveries_merge_day_by_day_with_a_record_each(spark):
    lake = Lakehouse.for_run(spark, "test")
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    first = _raw(spark, [(1, T, 1.0, T), (2, T, None, T)])
    lake.write(clean_events(first), "silver", "stg_events")
    deliveries = _raw(spark, [
        (3, T + hour, 2.0, T + day), (3, T + hour, 2.0, T + day), (4, T, 9.0, T + day), (5, None, 9.0, T + day), (None, T + 2 * hour, 9.0, T + day),
        (1, T + 3 * hour, 5.0, T + 2 * day), (3, T + 3 * hour, None, T + 2 * day), (6, T + hour, 9.0, T + 2 * day)])
    got = [tuple(r) for r in merge_deliveries(lake, deliveries).orderBy("delivery_date").collect()]
    d = Decimal
    assert got == [((T + day).date(), T, 5, 2, 1, 0, 3, d("3.00")), ((T + 2 * day).date(), T + hour, 3, 1, 2, 2, 3, d("5.00"))]
    again = [tuple(r)[4:] for r in merge_deliveries(lake, deliveries).collect()]
    assert again == [(0, 0, 3, d("5.00"))] * 2
    assert sorted((r.event_id, r.amount_usd) for r in lake.read("silver", "stg_events").collect()) == [(1, d("5.00")), (2, None), (3, None)]


def test_deliveries_of_several_days_rewrite_the_table_once(spark, monkeypatch):
    lake, day = Lakehouse.for_run(spark, "test"), dt.timedelta(days=1)
    lake.write(clean_events(_raw(spark, [(i, T - i * day, 1.0, T) for i in range(3)])), "silver", "stg_events")
    writes, replace = [], Lakehouse.replace_partitions
    monkeypatch.setattr(Lakehouse, "replace_partitions", lambda *a: (writes.append(a[3]), replace(*a)))
    deliveries = _raw(spark, [(i, T + n * day, float(n), T + n * day) for n in (1, 2, 3) for i in (1, n + 10)])
    records = merge_deliveries(lake, deliveries).orderBy("delivery_date").collect()
    assert [(r.merged_rows, r.replaced_rows, r.table_rows, r.table_amount_usd) for r in records] == [
        (2, 1, 4, Decimal(4)), (2, 1, 5, Decimal(7)), (2, 1, 6, Decimal(11))]
    assert writes == ["stg_events"]
    rows = lake.read("silver", "stg_events").select("event_id", F.col("amount_usd").cast("int")).collect()
    assert sorted(map(tuple, rows)) == [(0, 1), (1, 3), (2, 1), (11, 1), (12, 2), (13, 3)]


def test_incremental_load_into_missing_empty_and_plain_tables(spark):
    source = _raw(spark, [(6, T + dt.timedelta(days=4), None, T), (7, T, None, T), (8, None, None, T)])
    lake = Lakehouse.for_run(spark, "test")
    assert [r.event_id for r in incremental_load_events(lake, source.where("event_id = 7")).collect()] == [7]
    assert sorted(r.event_id for r in incremental_load_events(lake, source).collect()) == [6, 7]
    empty = Lakehouse.for_run(spark, "test")
    empty.write(clean_events(source.limit(0)), "silver", "stg_events")
    assert sorted(r.event_id for r in incremental_load_events(empty, source).collect()) == [6, 7, 8]
