"""Lakehouse tables: replacement, reading by name in new sessions, partitions."""

from __future__ import annotations

import pytest

from emporia.sources.tables import Lakehouse, materialize_table


def test_replacing_a_table_keeps_one_copy_and_every_session_reads_it_by_name(spark):
    lake = Lakehouse.for_run(spark, "test")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id bigint, v string")
    materialize_table(lake, df, "bronze", "products")
    back = materialize_table(lake, df, "bronze", "products")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert spark.newSession().table(lake.name("bronze", "products")).count() == 3
    assert not lake.exists("bronze", "missing")
    with pytest.raises(FileNotFoundError):
        lake.read("bronze", "missing")


def test_a_catalog_without_memory_finds_the_tables_again(spark):
    lake = Lakehouse.for_run(spark, "test")
    lake.write(spark.createDataFrame([(1, "x"), (2, None)], "id bigint, p string"), "silver", "t", partition_by="p")
    lake.write(spark.createDataFrame([(1,)], "id bigint"), "gold", "u")
    for name in (lake.name("silver", "t"), lake.name("gold", "u")):
        spark.sql(f"DROP TABLE {name}")
    names = lake.attach({"silver": ("t", "missing"), "gold": ("u",)})
    assert names == [lake.name("silver", "t"), lake.name("gold", "u")]
    assert sorted(map(tuple, spark.table(names[0]).collect())) == [(1, "x"), (2, None)]


def test_only_named_partitions_are_replaced(spark):
    lake = Lakehouse.for_run(spark, "test")
    lake.write(spark.createDataFrame([(1, "x"), (2, "y"), (3, None), (5, "it's")], "id bigint, p string"), "silver", "t", partition_by="p")
    for _ in range(2):
        lake.replace_partitions(spark.createDataFrame([(4, "y")], "id bigint, p string"), "silver", "t", "p", ["w", "it's", None])
        assert sorted(tuple(r) for r in lake.read("silver", "t").collect()) == [(1, "x"), (4, "y")]


def test_a_folder_of_other_files_is_not_overwritten_and_lakes_do_not_mix(spark, tmp_path):
    lake = Lakehouse.for_run(spark, "test")
    spark.createDataFrame([(1,)], "id bigint").write.csv(lake.path("silver", "t"))
    with pytest.raises(Exception, match="(?i)exist|empty|infer"):
        lake.write(spark.createDataFrame([(2,)], "id bigint"), "silver", "t")
    with pytest.raises(ValueError, match="prefix"):
        Lakehouse(spark, str(tmp_path), prefix=lake.prefix).exists("silver", "t")
