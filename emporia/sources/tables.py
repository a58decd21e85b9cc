"""Lakehouse tables: Spark tables in one database per layer, their Parquet files below one folder.

``Lakehouse(spark, "s3a://bucket/lake")`` writes ``silver.stg_orders`` to
``s3a://bucket/lake/silver/stg_orders``. Any session of the catalog reads it by that name. Where the
catalog forgets tables when an application ends, as Spark's own in-memory one does, a table is
entered again from its folder when it is first asked for; :meth:`Lakehouse.attach` enters a list of them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporia.session import apply_session_settings, new_work_root

#: Inserts into a partitioned table replace only the partitions they bring, whatever the session's setting.
DYNAMIC = ("partitionOverwriteMode", "dynamic")
NO_FILES = ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND")


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lakehouse:
    """Tables grouped in layers (bronze, silver, gold, ...), each a database of the session's catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        """``prefix`` goes before the databases' names, so that several lakes can share a catalog."""
        self.spark, self.root, self.prefix = spark, root.rstrip("/"), prefix

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> Lakehouse:
        """A lake of its own for one job run, below the shared checkpoint folder."""
        apply_session_settings(spark)
        root = new_work_root(spark, label)
        return cls(spark, root, prefix="".join(c if c.isalnum() else "_" for c in root.rsplit("/", 1)[1]) + "_")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def name(self, layer: str, table: str) -> str:
        """The name by which Spark reads the table; its database is created when it is missing."""
        database = f"{self.prefix}{layer}"
        folder = f"{self.root}/{layer}"
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quoted(folder)}")
        elif not self.spark.catalog.getDatabase(database).locationUri.rstrip("/").endswith(folder.split(":", 1)[-1].lstrip("/")):
            raise ValueError(f"database {database} belongs to another folder than {folder}; give this lake a prefix")
        return f"`{database}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        name = self.name(layer, table)
        if self.spark.catalog.tableExists(name):
            return True
        try:
            schema = self.spark.read.parquet(self.path(layer, table)).schema
        except AnalysisException as error:
            # Only a folder without files means that there is no table; other errors must not pass for one.
            if error.getCondition() not in NO_FILES:
                raise
            return False
        if schema.fields:
            self.spark.catalog.createTable(name, path=self.path(layer, table), source="parquet", **dict([DYNAMIC]))
            self._find_partitions(name)
        return bool(schema.fields)

    def attach(self, tables: dict[str, tuple[str, ...]]) -> list[str]:
        """Enter stored tables, given as layer and names, into the catalog; returns the names of those there are."""
        return [self.name(layer, t) for layer, names in tables.items() for t in names if self.exists(layer, t)]

    def _find_partitions(self, name: str) -> None:
        if any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            self.spark.catalog.recoverPartitions(name)

    def read(self, layer: str, table: str) -> DataFrame:
        if not self.exists(layer, table):
            raise FileNotFoundError(f"table {layer}.{table} does not exist under {self.root}")
        # Streams write in sessions of their own; this one may remember files that they have replaced.
        self.spark.catalog.refreshTable(self.name(layer, table))
        return self.spark.table(self.name(layer, table))

    def define(self, layer: str, table: str, schema: StructType, partition_by: str) -> None:
        """Enter a table with this schema; files that are there already stay and are read by it."""
        name = self.name(layer, table)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS ({DYNAMIC[0]} {quoted(DYNAMIC[1])}) "
                       f"PARTITIONED BY (`{partition_by}`) LOCATION {quoted(self.path(layer, table))}")
        self._find_partitions(name)

    def write(self, df: DataFrame, layer: str, table: str, partition_by: str | None = None) -> DataFrame:
        """Replace the table with ``df`` and return it as read back. A folder with other files is never overwritten."""
        mode = "overwrite" if self.exists(layer, table) else "errorifexists"
        if partition_by:
            # A table's own overwrite would keep partitions that ``df`` lacks, so the files are replaced first.
            (df.hint("rebalance", partition_by).write.mode(mode).option("partitionOverwriteMode", "static")
             .partitionBy(partition_by).parquet(self.path(layer, table)))
            self.define(layer, table, df.schema, partition_by)
        else:
            df.write.format("parquet").mode(mode).option("path", self.path(layer, table)).saveAsTable(self.name(layer, table))
        return self.read(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        (df.write.format("parquet").mode("append").option("path", self.path(layer, table)).saveAsTable(self.name(layer, table)))

    def partitions(self, layer: str, table: str) -> list[str] | None:
        """Partition values of a table with one partition column, NULL's among them; None for a table without."""
        name = self.name(layer, table)
        if not self.exists(layer, table) or not any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            return None
        return [r.partition.split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()]

    def replace_partitions(self, df: DataFrame, layer: str, table: str, column: str, emptied: list[str | None] | None = None) -> None:
        """Replace the partitions that ``df`` has rows of, and clear those in ``emptied``; all others stay as they are.

        Repeating it gives the same table, so an interrupted replacement is mended by running it again."""
        name = self.name(layer, table)
        columns = self.spark.table(name).columns
        df.select(*columns).hint("rebalance", column).write.mode("overwrite").insertInto(name)
        rest = ", ".join(f"NULL AS `{c}`" for c in columns if c != column)
        for value in emptied or []:
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {'NULL' if value is None else quoted(value)}) SELECT {rest} WHERE false")


def materialize_table(lakehouse: Lakehouse, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace ``layer.name`` with a query result and read it back for the next step."""
    return lakehouse.write(df, layer, name)
