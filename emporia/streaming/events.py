"""Streaming clickstream jobs: silver deduplication, an hourly monitor and cart-abandonment alerts.

Each job reads a stream of raw event files, cleans rows exactly as the batch cleaner
does and keeps its progress in a checkpoint under the lakehouse, so a restart resumes
where it stopped. Runs use ``availableNow``: drain what is there, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.operators.clean import clean_events_rows
from emporia.sources.tables import Lakehouse

SILVER = "silver"
MONITOR = "monitor"


def read_event_stream(spark: SparkSession, source_dir: str, schema: StructType | str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Raw event files (Parquet) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _checkpoint(lakehouse: Lakehouse, name: str) -> str:
    return f"{lakehouse.root}/_checkpoints/streams/{name}"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_events_dedup(lakehouse: Lakehouse, raw_stream: DataFrame, name: str = "stg_events_stream") -> DataFrame:
    """Clean the event stream into an append-only silver table, each event id emitted once.

    Deduplication is by event id alone, with no event-time horizon: repeats and conflicting
    versions are dropped however late they arrive, and untimed events (which no watermark
    could ever expire) are covered too. The state lives in the RocksDB state store chosen by
    the session settings, on executor disk with changelog checkpoints, and the file sink
    with its commit log makes restarts exactly-once."""
    cleaned = clean_events_rows(raw_stream).dropDuplicates(["event_id"])
    _await(cleaned.writeStream.format("parquet").outputMode("append")
           .option("path", lakehouse.path(SILVER, name)).option("checkpointLocation", _checkpoint(lakehouse, name))
           .trigger(availableNow=True).toTable(lakehouse.name(SILVER, name)))
    return lakehouse.read(SILVER, name)


def stream_hourly_event_counts(lakehouse: Lakehouse, raw_stream: DataFrame, lateness: str | None = None,
                               name: str = "hourly_event_counts") -> DataFrame:
    """Distinct events per UTC hour and event type, late events included.

    Each (event id, hour, type) is counted once, so repeats and conflicting versions never
    count twice. By default the deduplication keeps every key, which is exact however late
    a row arrives. With ``lateness`` (for example "10 days") it becomes a within-watermark
    deduplication that forgets a key once the stream's event time has moved that far past
    it, which bounds the state but drops rows arriving later than that. The aggregate runs
    in complete mode and every micro-batch replaces the sink table with the current result."""
    cleaned = (clean_events_rows(raw_stream).where(F.col("event_at").isNotNull())
               .withColumn("window_start", F.date_trunc("hour", F.col("event_at"))))
    keys = ["event_id", "window_start", "event_type"]
    if lateness:
        distinct_events = cleaned.withWatermark("event_at", lateness).dropDuplicatesWithinWatermark(keys)
    else:
        distinct_events = cleaned.dropDuplicates(keys)
    hourly = distinct_events.groupBy("window_start", "event_type").agg(F.count(F.lit(1)).alias("events"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        result = batch.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                              "event_type", F.col("events").cast("bigint"))
        lakehouse.write(result, MONITOR, name)

    query = (hourly.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", _checkpoint(lakehouse, name))
             .trigger(availableNow=True).start())
    _await(query)
    return lakehouse.read(MONITOR, name)


ALERT_SCHEMA = "session_id long, last_cart_at timestamp, cart_adds long, converted boolean, batch long"


def current_alerts(lakehouse: Lakehouse, name: str = "cart_abandonment_alerts") -> DataFrame:
    """(session_id, last_cart_at, cart_adds) of the sessions whose latest state is an abandoned cart."""
    latest = lakehouse.read(MONITOR, name).groupBy("session_id").agg(
        F.max_by(F.struct("last_cart_at", "cart_adds", "converted"), "batch").alias("_s"))
    return latest.where(~F.col("_s.converted")).select("session_id", "_s.last_cart_at", "_s.cart_adds")


def stream_cart_abandonment_alerts(lakehouse: Lakehouse, raw_stream: DataFrame,
                                   name: str = "cart_abandonment_alerts", window_minutes: int = 30) -> DataFrame:
    """Alerts for sessions whose latest cart addition has no checkout within thirty minutes.

    A streaming aggregation keyed by session keeps the latest cart time, the session's
    distinct cart event ids and its checkout times, all in the JVM state store. In update
    mode each micro-batch hands over only the sessions it touched; the sink decides for
    each whether a checkout falls in [last cart, last cart + window] and appends its state
    with the batch number, so what is written follows the batch. :func:`current_alerts` reads
    the latest state per session; a replayed micro-batch repeats equal rows and changes nothing."""
    events = (clean_events_rows(raw_stream)
              .where(F.col("session_id").isNotNull() & F.col("event_at").isNotNull()
                     & F.col("event_type").isin("add_to_cart", "checkout")))
    is_cart = F.col("event_type") == "add_to_cart"
    per_session = events.groupBy("session_id").agg(
        F.max(F.when(is_cart, F.col("event_at"))).alias("last_cart_at"),
        F.collect_set(F.when(is_cart, F.col("event_id"))).alias("_cart_ids"),
        F.collect_set(F.when(~is_cart, F.col("event_at"))).alias("_checkouts"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        touched = batch.where(F.col("last_cart_at").isNotNull()).select(
            "session_id", "last_cart_at", F.size("_cart_ids").cast("long").alias("cart_adds"),
            F.exists("_checkouts", lambda c: (c >= F.col("last_cart_at")) & (
                c <= F.col("last_cart_at") + F.expr(f"INTERVAL {window_minutes} MINUTES"))).alias("converted"),
            F.lit(epoch_id).cast("long").alias("batch"))
        lakehouse.append(touched, MONITOR, name)

    query = (per_session.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", _checkpoint(lakehouse, name))
             .trigger(availableNow=True).start())
    _await(query)
    if not lakehouse.exists(MONITOR, name):
        lakehouse.write(lakehouse.spark.createDataFrame([], ALERT_SCHEMA), MONITOR, name)
    return current_alerts(lakehouse, name)
