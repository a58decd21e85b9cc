"""Integrity profiles: raw key quality, orphan foreign keys, order reconciliation, signup anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from emporia.operators.clean import first_order_dates


def duplicate_profile(raw: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key quality of one raw table, comparing values exactly as stored.

    Whole rows are first reduced to (distinct row, copies); both the repeat count and the
    per-key version count are then computed from that, so every step is a hash
    aggregate that combines repeats map-side."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    conflicts = (versions.where(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.count(F.lit(1)).alias("_versions"))
                 .where(F.col("_versions") >= 2))
    zero = F.lit(0).cast("bigint")
    # Both groupings feed one final aggregate through a union of partial counts.
    parts = versions.select(
        F.col("_copies").alias("t"), F.when(F.col(key).isNull(), F.col("_copies")).otherwise(0).alias("nk"),
        F.lit(1).cast("bigint").alias("d"), zero.alias("ck"), zero.alias("cr"),
    ).unionByName(conflicts.select(
        zero.alias("t"), zero.alias("nk"), zero.alias("d"), F.lit(1).cast("bigint").alias("ck"),
        F.col("_versions").alias("cr")))
    total = F.coalesce(F.sum("t"), zero)
    return parts.agg(
        F.lit(table_name).alias("table_name"),
        total.cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("nk"), zero).cast("bigint").alias("null_key_rows"),
        (total - F.coalesce(F.sum("d"), zero)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum("ck"), zero).cast("bigint").alias("conflicting_keys"),
        F.coalesce(F.sum("cr"), zero).cast("bigint").alias("conflicting_rows"),
    )


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    """Rows and distinct values of ``child.fk`` that match no ``parent.pk``.

    The child side is first counted per key value, so a hot key (one product draws a
    tenth of all events) becomes one row before the anti-join."""
    per_key = (child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k"))
               .agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_k")).distinct()
    orphans = per_key.join(parents, "_k", "left_anti")
    zero = F.lit(0).cast("bigint")
    parts = per_key.select(F.col("_n").alias("c"), zero.alias("o"), zero.alias("k")).unionByName(
        orphans.select(zero.alias("c"), F.col("_n").alias("o"), F.lit(1).cast("bigint").alias("k")))
    return parts.agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("c"), zero).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum("o"), zero).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum("k"), zero).cast("bigint").alias("orphan_keys"),
    )


# (child table, foreign key, parent table); parent key columns share the foreign key's name.
FOREIGN_KEYS = (
    ("stg_orders", "customer_id", "stg_customers"),
    ("stg_order_items", "order_id", "stg_orders"),
    ("stg_order_items", "product_id", "stg_products"),
    ("stg_reviews", "order_id", "stg_orders"),
    ("stg_reviews", "product_id", "stg_products"),
    ("stg_sessions", "customer_id", "stg_customers"),
    ("stg_events", "session_id", "stg_sessions"),
    ("stg_events", "product_id", "stg_products"),
)


def orphan_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [orphan_keys(tables[c], fk, tables[p], fk, f"{c}.{fk}->{p}") for c, fk, p in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order row against its lines: line count, line total and a mismatch status."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"), F.sum("line_total_usd").alias("items_total"))
    j = orders.join(per_order, "order_id", "left")
    lines = F.coalesce(F.col("item_lines"), F.lit(0)).cast("bigint")
    total = F.col("items_total").cast("decimal(20,2)")
    before, after = F.col("amount_before_discount_usd"), F.col("amount_after_discount_usd")
    status = (F.when(lines == 0, "no_items")
              .when(total.isNull() | before.isNull() | after.isNull(), "missing_amounts")
              .when(total > before, "items_exceed_subtotal")
              .when(total < before, "items_below_subtotal")
              .when(after > before, "total_exceeds_subtotal")
              .when(after < 0, "negative_total")
              .otherwise("ok"))
    return j.select("order_id", "customer_id", "amount_before_discount_usd", "amount_after_discount_usd",
                    lines.alias("item_lines"), total.alias("items_total"), status.alias("status"))


def signup_after_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer rows whose recorded signup date is later than their first order day."""
    first = first_order_dates(orders).where(F.col("first_order_date").isNotNull())
    return (customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
            .join(first, "customer_id")
            .where(F.col("signup_date") > F.col("first_order_date"))
            .select("customer_id", "signup_date", "first_order_date",
                    F.datediff("signup_date", "first_order_date").alias("days_late")))


SKETCH_SIZE = 15


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: its type, the table's rows, NULLs, distinct values and range, all from one pass.

    Distinct values are counted by sketches of hashes, exact up to 2^15 values and then within about 1%;
    everything else is exact. Dates count as midnight UTC in ``min_time`` and ``max_time``."""
    figures, parts = [F.count(F.lit(1)).alias("rows")], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        number, time = isinstance(f.dataType, NumericType), isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))
        figures += [F.count(c).alias(f"n{i}"), F.theta_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), SKETCH_SIZE).alias(f"d{i}")]
        figures += [F.min(c).alias(f"a{i}"), F.max(c).alias(f"b{i}")] if number or time else []
        end = lambda kind, wanted, side, i=i: (F.col(f"{side}{i}").cast(kind) if wanted else F.lit(None).cast(kind))
        parts.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows"),
            (F.col("rows") - F.col(f"n{i}")).alias("nulls"),
            F.coalesce(F.theta_sketch_estimate(f"d{i}"), F.lit(0)).cast("double").alias("distinct_values"),
            end("double", number, "a").alias("min_number"), end("double", number, "b").alias("max_number"),
            end("timestamp", time, "a").alias("min_time"), end("timestamp", time, "b").alias("max_time")))
    return df.agg(*figures).select(F.inline(F.array(*parts)))
