"""Bronze ingestion: landing CSV files loaded into append-only bronze tables.

Each entity's files sit in one shared flat landing folder and are picked out by a
file-name glob. A stream of file names finds those not yet loaded (``availableNow``), and its
checkpoint remembers them, so a rerun appends only new files. Later files may bring new
columns, another column order or wider types.

A bronze table is partitioned by load. A load is named by a generation and the number of its
micro-batch; a reload starts a new generation with its own checkpoint, whose first batch replaces the table.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from emporia.sources.raw import ENTITIES
from emporia.sources.tables import Lakehouse

# CSV dialect of the landing files: a header row, NULL written as \N (distinct from the
# empty string, which is written quoted as ""), spaces kept, quotes doubled, timestamps to the
# microsecond.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# With these options a value that does not fit its column fails the load; none is dropped or misplaced.
STRICT = {"mode": "FAILFAST", "enforceSchema": "false"}

# Entities whose texts may contain line breaks. Their files are read whole, by one task each; those of
# the others are split among tasks, and a line break inside a value fails the entity.
TEXT_ENTITIES = ("customers", "products", "reviews")

BRONZE = "bronze"
#: Partition column of bronze tables: the load that a row came with.
LOAD = "_load"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def entity_glob(entity: str) -> str:
    """File names of one entity: all that begin with its name, which begins no other entity's."""
    return f"{entity}*.csv"


def read_options(entity: str) -> dict[str, str]:
    """The landing dialect for reading an entity's files."""
    return {**CSV_OPTIONS, **STRICT, "multiLine": str(entity in TEXT_ENTITIES).lower()}


def write_landing_csv(df: DataFrame, folder: str, rows_per_file: int = 0) -> None:
    """Write a DataFrame as headed CSV part files in the landing dialect, of at most ``rows_per_file`` rows if given."""
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).options(**CSV_OPTIONS).csv(folder)


def infer_csv_schema(spark: SparkSession, landing_dir: str, glob: str, schema_path: str | None = None,
                     options: dict[str, str] = CSV_OPTIONS) -> StructType:
    """Column names from the header, each typed as the narrowest type holding every value;
    stored at ``schema_path`` when one is given."""
    reader = spark.read.options(**options).option("inferSchema", "true").option("pathGlobFilter", glob)
    schema = reader.csv(landing_dir).schema
    if not schema.fields:
        raise FileNotFoundError(f"no files matching {glob} in {landing_dir}")
    if schema_path is not None:
        store_schema(spark, schema, schema_path)
    return schema


def schema_rows(schema: StructType) -> list[tuple[int, str, str]]:
    """(position, column_name, data_type) for each column, 1-based in header order."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


def store_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    (spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
     .write.mode("overwrite").text(path))


def new_generation() -> str:
    return f"{time.time_ns():020d}"


def current_generation(lakehouse: Lakehouse, entity: str) -> str | None:
    """The generation that the table's rows come from; its checkpoint knows the files that were loaded."""
    loads = lakehouse.partitions(BRONZE, entity)
    return max(loads).split(".")[0] if loads else None


def bronze_table(lakehouse: Lakehouse, entity: str) -> DataFrame:
    """An entity's bronze rows, without the column that names the load."""
    return lakehouse.read(BRONZE, entity).drop(LOAD)


def wider(name: str, stored: DataType, found: DataType) -> DataType:
    """The type that holds the stored values of a column and those found in new files."""
    if stored == found or isinstance(found, StringType) or isinstance(stored, (StringType, DoubleType)):
        # A column of nothing but NULLs is found to be text; true text in a column of numbers fails when it is read.
        return stored
    if isinstance(stored, IntegerType) and isinstance(found, (LongType, DoubleType)):
        return found
    if isinstance(stored, LongType) and isinstance(found, IntegerType):
        return stored
    raise ValueError(f"column {name} changed from {stored.simpleString()} to {found.simpleString()}; reload the entity")


def append_files(lakehouse: Lakehouse, entity: str, files: list[str], load: str, replace: bool) -> None:
    """Load CSV files as the partition ``load`` of the entity's table, or as the whole table.

    Columns are matched by name. New ones are added to the table, NULL for earlier rows, and a type
    grows when new values need it; Parquet reads earlier files with the wider type, so none is rewritten.
    Files are first read with the stored types; only values that do not fit make them be inferred anew."""
    spark, options = lakehouse.spark, read_options(entity)
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda f: tuple(spark.read.options(**options).csv(f).columns), files))
    groups = {h: [f for f, other in zip(files, headers, strict=True) if other == h] for h in dict.fromkeys(headers)}
    before = None if replace else lakehouse.read(BRONZE, entity).schema
    stored = {f.name: f.dataType for f in before or [] if f.name != LOAD}

    def types(infer: bool) -> dict[str, DataType]:
        out = dict(stored)
        for header, paths in groups.items():
            if infer or not set(header) <= set(out):
                for f in spark.read.options(**options).option("inferSchema", "true").csv(paths).schema:
                    out[f.name] = wider(f.name, out[f.name], f.dataType) if f.name in out else f.dataType
        return out

    def write(columns: dict[str, DataType]) -> None:
        rows = None
        for header, paths in groups.items():
            own = StructType([StructField(n, columns[n]) for n in header])
            part = spark.read.schema(own).options(**options).csv(paths).select(
                *[F.col(f"`{n}`") if n in header else F.lit(None).cast(t).alias(n) for n, t in columns.items()])
            rows = part if rows is None else rows.unionByName(part)
        rows = rows.withColumn(LOAD, F.lit(load))
        if replace:
            lakehouse.write(rows, BRONZE, entity, partition_by=LOAD)
            return
        if columns != stored:
            lakehouse.define(BRONZE, entity, StructType([*[StructField(n, t) for n, t in columns.items()], StructField(LOAD, StringType())]), LOAD)
        lakehouse.replace_partitions(rows, BRONZE, entity, LOAD)

    columns = types(infer=False)
    try:
        try:
            write(columns)
        except Exception:
            again = types(infer=True)
            if again == columns:
                raise
            write(again)
    except Exception:
        if before is not None:
            lakehouse.define(BRONZE, entity, before, LOAD)
        raise


def load_new_files(lakehouse: Lakehouse, landing_dir: str, entity: str, glob: str, generation: str) -> None:
    """Load every file that the generation's checkpoint does not know yet, then stop.

    Each micro-batch writes one partition, so a batch that is repeated after a failure replaces its own rows.
    A generation's first batch replaces the table: a new generation loads it from scratch."""
    def load(batch: DataFrame, number: int) -> None:
        files = sorted(r.path for r in batch.collect())
        if files:
            append_files(lakehouse, entity, files, f"{generation}.{number:06d}", replace=number == 0)

    found = (lakehouse.spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", glob)
             .load(landing_dir).select("path"))
    query = (found.writeStream.foreachBatch(load).queryName(f"bronze_{entity}_{generation[-8:]}")
             .option("checkpointLocation", f"{lakehouse.root}/_checkpoints/{BRONZE}/{entity}/{generation}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_csv_stream(lakehouse: Lakehouse, landing_dir: str, entity: str, glob: str | None = None) -> DataFrame:
    """Append an entity's new landing files to its bronze table and return the table.

    The first run infers the schema; later runs resume from the checkpoint, so files already loaded are
    never read again. A file that cannot be read fails the run and adds no rows."""
    generation = current_generation(lakehouse, entity) or new_generation()
    load_new_files(lakehouse, landing_dir, entity, glob or entity_glob(entity), generation)
    if not lakehouse.exists(BRONZE, entity):
        raise FileNotFoundError(f"no files matching {glob or entity_glob(entity)} in {landing_dir}")
    return bronze_table(lakehouse, entity)


def reload_table(lakehouse: Lakehouse, landing_dir: str, entity: str, glob: str | None = None) -> DataFrame:
    """Rebuild an entity's bronze table from every current file, with a new checkpoint and newly inferred types.

    The old rows stay until the new ones are written; a reload that breaks off before leaves the table as it was."""
    load_new_files(lakehouse, landing_dir, entity, glob or entity_glob(entity), new_generation())
    return bronze_table(lakehouse, entity)


def ingest_tables(lakehouse: Lakehouse, landing_dir: str, entities=ENTITIES, parallelism: int | None = None) -> DataFrame:
    """Load every entity into its own bronze table; one entity's failure is reported and the
    others still load. Entities load concurrently, each in its own stream. Returns
    (table_name, status, rows, error)."""
    spark = lakehouse.spark

    def load(entity: str) -> tuple:
        try:
            table = ingest_csv_stream(lakehouse, landing_dir, entity)
            return (entity, "loaded", table.count(), None)
        except Exception as exc:
            return (entity, "failed", None, str(exc).strip() or type(exc).__name__)

    with ThreadPoolExecutor(max_workers=parallelism or len(entities) or 1) as pool:
        report = list(pool.map(load, entities))
    return spark.createDataFrame(report, "table_name string, status string, rows bigint, error string")


def bronze_tables(lakehouse: Lakehouse, entities=ENTITIES) -> dict[str, DataFrame]:
    """The bronze tables that exist, by entity."""
    return {e: bronze_table(lakehouse, e) for e in entities if lakehouse.exists(BRONZE, e)}
