"""Data-quality checks and the declared suite over the silver and gold tables.

Checks return their violations as DataFrames. The report grades each check's
failure count pass, warn or error. NOT NULL and row-expression checks of one table
share a single aggregate over that table; uniqueness and accepted-value checks are
grouped counts, combined map-side before their shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.labels import CHANNEL_TYPES, CUSTOMER_SEGMENTS, RATING_TIERS
from emporia.sources.tables import Lakehouse

ERROR, WARN = "error", "warn"


# -- single checks ---------------------------------------------------------------

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs in more than one row: (value, rows)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``: (value, rows)."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """The rows where the predicate is false; a NULL result passes."""
    return df.where(~predicate)


# -- the declared suite ---------------------------------------------------------

@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # not_null, unique, accepted_values or expression
    severity: str = ERROR
    values: tuple = field(default=())
    rule: str | None = None  # SQL predicate of an expression check; column holds its name


def declared_suite(as_of: dt.datetime | dt.date | str | None = None) -> list[Check]:
    """The 42 checks declared on the silver and gold tables."""
    as_of_ts = f"TIMESTAMP '{as_of}'" if as_of else "current_timestamp()"
    return [
        Check("stg_customers", "customer_id", "unique"),
        Check("stg_customers", "customer_id", "not_null"),
        Check("stg_customers", "email", "not_null"),
        Check("generated_customer_first_order", "signup_date", "not_null"),
        Check("generated_customer_first_order", "signup_before_first_order", "expression",
              rule="signup_date <= first_order_date"),
        Check("stg_events", "event_id", "unique"),
        Check("stg_events", "event_id", "not_null"),
        Check("stg_events", "session_id", "not_null"),
        Check("stg_orders", "order_id", "unique"),
        Check("stg_orders", "order_id", "not_null"),
        Check("stg_orders", "customer_id", "not_null"),
        Check("stg_orders", "ordered_at", "not_null"),
        Check("stg_orders", "amount_before_discount_usd", "not_null"),
        Check("stg_orders", "amount_after_discount_usd", "not_null"),
        Check("stg_orders", "ordered_not_future", "expression", rule=f"ordered_at <= {as_of_ts}"),
        Check("stg_orders", "discount_not_negative", "expression", severity=WARN,
              rule="amount_before_discount_usd >= amount_after_discount_usd"),
        Check("stg_orders", "total_not_negative", "expression", rule="amount_after_discount_usd >= 0"),
        Check("stg_products", "product_id", "unique"),
        Check("stg_products", "product_id", "not_null"),
        Check("stg_products", "price_covers_cost", "expression", rule="price_usd >= cost_usd"),
        Check("stg_reviews", "review_id", "unique"),
        Check("stg_reviews", "review_id", "not_null"),
        Check("stg_reviews", "review_rating", "not_null"),
        Check("stg_reviews", "review_rating", "accepted_values", values=(1, 2, 3, 4, 5)),
        Check("stg_sessions", "session_id", "unique"),
        Check("stg_sessions", "session_id", "not_null"),
        Check("facts_orders", "order_id", "unique", severity=WARN),
        Check("facts_orders", "order_id", "not_null"),
        Check("facts_orders", "customer_id", "not_null"),
        Check("dim_customers", "customer_id", "unique"),
        Check("dim_customers", "customer_id", "not_null"),
        Check("dim_customers", "customer_segment", "accepted_values", values=CUSTOMER_SEGMENTS),
        Check("facts_user_session", "session_id", "unique"),
        Check("facts_user_session", "session_id", "not_null"),
        Check("facts_user_session", "converted_to_checkout", "accepted_values", values=(0, 1)),
        Check("dim_channels", "customer_id", "unique"),
        Check("dim_channels", "customer_id", "not_null"),
        Check("dim_channels", "channel_key", "not_null"),
        Check("dim_channels", "channel_type", "accepted_values", values=CHANNEL_TYPES),
        Check("dim_products", "product_id", "unique"),
        Check("dim_products", "product_id", "not_null"),
        Check("dim_products", "rating_tier", "accepted_values", values=RATING_TIERS),
    ]


SILVER_CHECK_TABLES = ("stg_customers", "stg_orders", "stg_products", "stg_reviews", "stg_sessions",
                       "stg_events", "generated_customer_first_order")

_COUNT_SCHEMA = "table_name string, column_name string, check string, severity string, failures bigint"


def _row_check_counts(table: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """NOT NULL and expression checks of one table in a single aggregate."""
    aggs = []
    for i, c in enumerate(checks):
        bad = F.col(c.column).isNull() if c.kind == "not_null" else ~F.expr(c.rule)
        aggs.append(F.count_if(bad).alias(f"c{i}"))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check"),
                 F.lit(c.severity).alias("severity"), F.col(f"c{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(checks)]))
    return df.agg(*aggs).select(stacked.alias("s")).select(
        F.lit(table).alias("table_name"), "s.column_name", "s.check", "s.severity", "s.failures")


def _grouped_check_count(table: str, df: DataFrame, c: Check) -> DataFrame:
    bad = check_unique(df, c.column) if c.kind == "unique" else check_accepted_values(df, c.column, c.values)
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(c.column).alias("column_name"),
        F.lit(c.kind).alias("check"), F.lit(c.severity).alias("severity"), "failures")


def check_failures(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failure count of every check: (table_name, column_name, check, severity, failures).

    A check that cannot be evaluated at all (a missing table or column) is reported with
    NULL failures instead of stopping the other checks."""
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    broken: list[Check] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        df = tables.get(table)
        if df is None:
            broken.extend(cs)
            continue
        row_checks = [c for c in cs if c.kind in ("not_null", "expression")]
        usable = []
        for c in row_checks:
            try:
                df.select(F.col(c.column).isNull() if c.kind == "not_null" else F.expr(c.rule)).schema
                usable.append(c)
            except Exception:
                broken.append(c)
        if usable:
            parts.append(_row_check_counts(table, df, usable))
        for c in cs:
            if c.kind not in ("unique", "accepted_values"):
                continue
            try:
                parts.append(_grouped_check_count(table, df, c))
            except Exception:
                broken.append(c)
    if broken:
        parts.append(spark.createDataFrame(
            [(c.table, c.column, c.kind, c.severity, None) for c in broken], _COUNT_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def graded(df: DataFrame) -> DataFrame:
    """pass for no failures, else the check's severity; a check that could not run is an error."""
    return df.withColumn("status", F.when(F.col("failures").isNull(), ERROR)
                         .when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))


def quality_report(tables: dict[str, DataFrame], checks: list[Check] | None = None,
                   as_of: str | None = None) -> DataFrame:
    """Evaluate the suite; a failing check never stops the others."""
    checks = declared_suite(as_of) if checks is None else checks
    return graded(check_failures(tables, checks))


# -- reports over the silver tables ---------------------------------------------

def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key value found in two or more rows of a silver table with a declared unique key."""
    parts = []
    for c in declared_suite():
        if c.kind == "unique" and c.table in SILVER_CHECK_TABLES:
            parts.append(check_unique(tables[c.table], c.column).select(
                F.lit(c.table).alias("table_name"), F.col(c.column).cast("bigint").alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required silver column, zero counts included."""
    checks = [c for c in declared_suite() if c.kind == "not_null" and c.table in SILVER_CHECK_TABLES]
    return graded(check_failures(tables, checks)).select("table_name", "column_name", "failures", "status")


def accepted_value_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column, offending value) with the number of rows holding it."""
    parts = []
    for c in declared_suite():
        if c.kind == "accepted_values":
            parts.append(check_accepted_values(tables[c.table], c.column, c.values).select(
                F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                F.col(c.column).cast("string").alias("value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_expression_results(tables: dict[str, DataFrame], as_of: str | None = None) -> DataFrame:
    """The row-level business rules on silver tables, each graded by its severity."""
    checks = [c for c in declared_suite(as_of) if c.kind == "expression"]
    return graded(check_failures(tables, checks)).select(
        F.col("column_name").alias("check_name"), "table_name", "severity", "failures", "status")


# -- quarantine -------------------------------------------------------------------

def with_failed_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Adds ``failed_checks``: the names of the row's failed checks in alphabetical order, joined by commas, or an empty string.

    A repeated key fails in all of its rows. Only repeated keys are joined, so rows without a key never meet in one task."""
    reasons = []
    for c in checks:
        if c.kind == "unique":
            repeated = check_unique(df, c.column).select(F.col(c.column).alias("_key"), F.lit(True).alias("_repeated"))
            df = df.join(repeated, F.col(c.column) == F.col("_key"), "left").drop("_key")
            reasons.append((c.kind, F.col("_repeated")))
        elif c.kind == "not_null":
            reasons.append((f"not_null_{c.column}", F.col(c.column).isNull()))
        elif c.kind == "accepted_values":
            reasons.append((c.kind, ~F.col(c.column).isin(*c.values)))
        else:
            reasons.append((c.column, ~F.expr(c.rule)))
    return df.withColumn("failed_checks", F.concat_ws(",", *[F.when(bad, name) for name, bad in sorted(reasons, key=lambda r: r[0])])).drop("_repeated")


def quarantine(lakehouse: Lakehouse, tables: dict[str, DataFrame], as_of: str | None = None) -> DataFrame:
    """Split silver tables by their error-level checks: rows that fail any go to the ``quarantine`` layer with all their
    columns and ``failed_checks``, the others to the ``silver`` layer. Warnings keep no row back.

    Returns (table_name, key_value, failed_checks), one row for every row in quarantine."""
    parts = []
    for table, df in tables.items():
        checks = [c for c in declared_suite(as_of) if c.table == table and c.severity == ERROR]
        key = next(c.column for c in checks if c.kind == "unique")
        judged = with_failed_checks(df, checks).persist()
        try:
            failed = lakehouse.write(judged.where("failed_checks != ''"), "quarantine", table)
            lakehouse.write(judged.where("failed_checks = ''").drop("failed_checks"), "silver", table)
        finally:
            judged.unpersist()
        parts.append(failed.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "failed_checks"))
    return reduce(DataFrame.unionByName, parts)
