"""Bronze file streams: reruns, new files, rewritten files, reloads and a failed entity."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from emporia.sources.landing import bronze_table, ingest_csv_stream, ingest_tables, read_options, reload_table, write_landing_csv
from emporia.sources.tables import Lakehouse


def _place(spark, rows, schema, folder, name):
    staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    write_landing_csv(spark.createDataFrame(rows, schema).coalesce(1), f"{staging}/out")
    part = glob.glob(f"{staging}/out/part-*.csv")[0]
    shutil.copyfile(part, os.path.join(folder, name))


def test_checkpointed_stream_loads_each_file_once(spark):
    landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    lh = Lakehouse.for_run(spark, "test")
    schema = "order_id bigint, note string"
    _place(spark, [(1, " a "), (2, None)], schema, landing, "orders.csv")
    _place(spark, [(5, "x")], schema, landing, "order_items.csv")
    assert ingest_csv_stream(lh, landing, "orders").count() == 2
    assert ingest_csv_stream(lh, landing, "orders").count() == 2
    _place(spark, [(3, "")], schema, landing, "orders.2.csv")
    table = ingest_csv_stream(lh, landing, "orders")
    assert table.count() == 3
    notes = {r.order_id: r.note for r in table.collect()}
    assert notes == {1: " a ", 2: None, 3: ""}
    # A file rewritten in place is not read again by the running stream ...
    _place(spark, [(1, " a "), (2, None), (4, "late")], schema, landing, "orders.csv")
    assert ingest_csv_stream(lh, landing, "orders").count() == 3
    # ... but a reload reads every current file once.
    assert reload_table(lh, landing, "orders").count() == 4
    assert reload_table(lh, landing, "orders").count() == 4


def test_missing_entity_fails_alone(spark):
    landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    lh = Lakehouse.for_run(spark, "test")
    _place(spark, [(1, 2)], "customer_id bigint, age int", landing, "customers.csv")
    report = {r.table_name: r for r in ingest_tables(lh, landing, ("customers", "products")).collect()}
    assert report["customers"].status == "loaded" and report["customers"].rows == 1 and report["customers"].error is None
    assert report["products"].status == "failed" and report["products"].rows is None and report["products"].error


def test_refresh_twice_without_new_files_gives_the_same_counts(spark, sf0001):
    from emporia.plans.refresh import end_to_end_refresh
    from emporia.sources.raw import ENTITIES, read_raw

    landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    for entity in ENTITIES:
        staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
        write_landing_csv(read_raw(spark, sf0001, entity).coalesce(1), f"{staging}/out")
        shutil.copyfile(glob.glob(f"{staging}/out/part-*.csv")[0], os.path.join(landing, f"{entity}.csv"))
    lake = Lakehouse.for_run(spark, "test")
    first = sorted(tuple(r) for r in end_to_end_refresh(lake, landing).collect())
    second = sorted(tuple(r) for r in end_to_end_refresh(lake, landing).collect())
    assert len(first) == 21 and first == second
    bronze = {name: rows for layer, name, rows in first if layer == "bronze"}
    assert bronze == {e: read_raw(spark, sf0001, e).count() for e in ENTITIES}
    assert lake.read("quality", "quality_report").count() == 42


def test_incremental_refresh_merges_only_newer_events(spark, sf0001):
    from emporia.operators.clean import clean_events
    from emporia.plans.refresh import end_to_end_refresh
    from emporia.sources.raw import ENTITIES, read_raw

    landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    for entity in ENTITIES:
        staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
        write_landing_csv(read_raw(spark, sf0001, entity).coalesce(1), f"{staging}/out")
        shutil.copyfile(glob.glob(f"{staging}/out/part-*.csv")[0], os.path.join(landing, f"{entity}.csv"))
    lake = Lakehouse.for_run(spark, "test")
    first = {(l, n): r for l, n, r in end_to_end_refresh(lake, landing, incremental_events=True).collect()}
    raw = read_raw(spark, sf0001, "events")
    assert first[("silver", "stg_events")] == clean_events(raw).count()

    # A second landing file: shifted copies a year later (new) and a year earlier (late).
    newer = raw.where(F.col("event_id").isNotNull()).withColumn("event_id", F.col("event_id") + 10**12).withColumn(
        "timestamp", F.col("timestamp") + F.expr("INTERVAL 400 DAYS"))
    late = raw.where(F.col("event_id").isNotNull()).withColumn("event_id", F.col("event_id") + 2 * 10**12).withColumn(
        "timestamp", F.col("timestamp") - F.expr("INTERVAL 400 DAYS"))
    staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    write_landing_csv(newer.unionByName(late).coalesce(1), f"{staging}/out")
    shutil.copyfile(glob.glob(f"{staging}/out/part-*.csv")[0], os.path.join(landing, "events.2.csv"))
    second = {(l, n): r for l, n, r in end_to_end_refresh(lake, landing, incremental_events=True).collect()}
    added = clean_events(newer.where(F.col("timestamp").isNotNull())).count()
    assert second[("silver", "stg_events")] == first[("silver", "stg_events")] + added
    assert second[("bronze", "events")] == first[("bronze", "events")] + newer.count() + late.count()


def test_later_files_bring_columns_orders_and_wider_types(spark):
    later = [("order_id bigint, quantity double", [(3_000_000_000, 2.5)], [(3_000_000_000, 2.5)]),
             ("quantity int, order_id int", [(7, 1)], [(1, 7)]),
             ("note string, order_id int", [("new", 3)], [(3, None, "new")])]
    for schema, rows, loaded in later:
        lh = Lakehouse.for_run(spark, "test")
        landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
        _place(spark, [(1, 2), (2, None)], "order_id int, quantity int", landing, "orders.csv")
        assert ingest_csv_stream(lh, landing, "orders").count() == 2
        _place(spark, rows, schema, landing, "orders_4.csv")
        width = len(loaded[0])
        want = sorted([(1, 2, None)[:width], (2, None, None)[:width], *loaded])
        assert sorted(map(tuple, ingest_csv_stream(lh, landing, "orders").collect())) == want
        assert sorted(map(tuple, ingest_csv_stream(lh, landing, "orders").collect())) == want
        # A catalog that forgot the table still reads all columns and types.
        _place(spark, [(9, 9)], "order_id int, quantity int", landing, "orders_5.csv")
        assert ingest_csv_stream(lh, landing, "orders").count() == len(want) + 1


def test_files_that_cannot_be_loaded_fail_their_entity_and_add_no_rows(spark):
    """The broken lines are made up for the test."""
    for name, lines in {"text in a column of numbers": "order_id,quantity\n3,many\n", "a value too many": "order_id,quantity\n3,4,5\n"}.items():
        lh = Lakehouse.for_run(spark, "test")
        landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
        _place(spark, [(1, 2), (2, 3)], "order_id int, quantity int", landing, "orders.csv")
        assert ingest_csv_stream(lh, landing, "orders").count() == 2
        with open(os.path.join(landing, "orders_4.csv"), "w") as f:
            f.write(lines)
        report = ingest_tables(lh, landing, ("orders",)).first()
        assert report.status == "failed" and report.error, name
        assert sorted(map(tuple, bronze_table(lh, "orders").collect())) == [(1, 2), (2, 3)]


def test_files_with_any_suffix_load(spark):
    lh = Lakehouse.for_run(spark, "test")
    landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    for name in ("orders.csv", "orders_4.csv", "orders.5.csv", "order_items.csv"):
        _place(spark, [(1, 2)], "order_id int, quantity int", landing, name)
    assert ingest_csv_stream(lh, landing, "orders").count() == 3


def test_refresh_names_entities_that_did_not_load(spark):
    import pytest

    from emporia.plans.refresh import end_to_end_refresh

    landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    _place(spark, [(1, 2)], "customer_id bigint, age int", landing, "customers.csv")
    with pytest.raises(RuntimeError, match="products did not load"):
        end_to_end_refresh(Lakehouse.for_run(spark, "test"), landing)


def test_large_files_without_free_text_are_split_among_tasks(spark):
    landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    rows = [(i, "page_view") for i in range(20_000)]
    for entity in ("events", "reviews"):
        _place(spark, rows, "event_id int, event_type string", landing, f"{entity}.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = lambda entity: spark.read.schema("event_id int, event_type string").options(**read_options(entity)).csv(f"{landing}/{entity}.csv")
        tasks = lambda entity: read(entity).select(F.spark_partition_id()).distinct().count()
        assert tasks("events") > 1 and tasks("reviews") == 1
        assert sorted(map(tuple, read("events").collect())) == rows
        assert ingest_csv_stream(Lakehouse.for_run(spark, "test"), landing, "events").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_breaks_load_in_texts_and_fail_elsewhere(spark):
    """The texts are made up for the test."""
    lh = Lakehouse.for_run(spark, "test")
    landing = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    for entity in ("orders", "reviews"):
        _place(spark, [(1, "plain", 5), (2, "two\nlines", 6)], "id int, note string, n int", landing, f"{entity}.csv")
    report = {r.table_name: r.status for r in ingest_tables(lh, landing, ("orders", "reviews")).collect()}
    assert report == {"orders": "failed", "reviews": "loaded"}
    assert sorted(map(tuple, bronze_table(lh, "reviews").collect())) == [(1, "plain", 5), (2, "two\nlines", 6)]
