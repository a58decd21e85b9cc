"""Laws the layers obey: repeats change nothing, partitioning changes nothing."""

from __future__ import annotations

from collections import Counter

import pytest

from emporia.operators import clean, marts
from emporia.sources.raw import ENTITIES, read_raw


@pytest.mark.parametrize("entity", ENTITIES)
def test_doubling_raw_rows_leaves_silver_unchanged(spark, odd_dir, entity):
    raw = read_raw(spark, odd_dir, entity)
    cleaner = clean.CLEANERS[entity]
    once = Counter(tuple(r) for r in cleaner(raw).collect())
    twice = Counter(tuple(r) for r in cleaner(raw.unionByName(raw).repartition(5)).collect())
    assert once == twice


def test_gold_does_not_depend_on_shuffle_partitions(spark, odd_dir):
    def build():
        raw = {e: read_raw(spark, odd_dir, e) for e in ("customers", "orders", "order_items", "reviews", "sessions",
                                                         "events")}
        s = {e: clean.CLEANERS[e](df) for e, df in raw.items()}
        facts = marts.facts_orders_product_match(s["orders"], s["order_items"], s["reviews"])
        customers = marts.dim_customers(s["customers"], facts, marts.dim_channels(s["sessions"]))
        sessions = marts.facts_user_session(s["sessions"], s["events"])
        return Counter(tuple(r) for r in customers.collect()), Counter(tuple(r) for r in sessions.collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = build()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = build()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
