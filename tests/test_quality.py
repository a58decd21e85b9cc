"""Quality checks and the declared suite."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporia.operators import quality


def test_single_checks(spark):
    df = spark.createDataFrame([(1, 0), (1, 6), (2, 6), (None, None), (None, 3)], "k bigint, rating int")
    assert quality.check_unique(df, "k").collect()[0]["rows"] == 2
    assert quality.check_not_null(df, "k").count() == 2
    bad = {r.rating: r["rows"] for r in quality.check_accepted_values(df, "rating", (1, 2, 3, 4, 5)).collect()}
    assert bad == {0: 1, 6: 2}
    assert quality.check_expression(df, F.col("rating") >= 3).count() == 1


def test_suite_has_42_checks_with_two_warnings():
    suite = quality.declared_suite()
    assert len(suite) == 42
    kinds = [c.kind for c in suite]
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("accepted_values"),
            kinds.count("expression")) == (21, 11, 5, 5)
    warns = {(c.table, c.column) for c in suite if c.severity == "warn"}
    assert warns == {("facts_orders", "order_id"), ("stg_orders", "discount_not_negative")}


def test_report_grades_and_isolates_failures(spark):
    empty = {
        "stg_customers": "customer_id bigint, email string",
        "generated_customer_first_order": "signup_date date, first_order_date date",
        "stg_events": "event_id bigint, session_id bigint",
        "stg_orders": ("order_id bigint, customer_id bigint, ordered_at timestamp, "
                       "amount_before_discount_usd decimal(10,2), amount_after_discount_usd decimal(10,2)"),
        "stg_products": "product_id bigint, price_usd decimal(10,2), cost_usd decimal(10,2)",
        "stg_reviews": "review_id bigint, review_rating int",
        "stg_sessions": "session_id bigint",
        "dim_customers": "customer_id bigint, customer_segment string",
        "facts_user_session": "session_id bigint, converted_to_checkout int",
        "dim_channels": "customer_id bigint, channel_key string, channel_type string",
        "dim_products": "product_id bigint, rating_tier string",
    }
    tables = {name: spark.createDataFrame([], schema) for name, schema in empty.items()}
    # An order with two lines: its id repeats in the ledger, which the suite only warns about.
    tables["facts_orders"] = spark.createDataFrame([(1, 5), (1, 5)], "order_id bigint, customer_id bigint")
    tables["stg_reviews"] = spark.createDataFrame([(1, 0), (2, 6), (3, 6), (4, None)], "review_id bigint, review_rating int")
    report = {(r.table_name, r.column_name, r.check): r for r in quality.quality_report(tables).collect()}
    assert len(report) == 42
    assert report[("facts_orders", "order_id", "unique")].status == "warn"
    assert report[("stg_reviews", "review_rating", "accepted_values")].failures == 2
    assert report[("stg_reviews", "review_rating", "not_null")].status == "error"
    assert report[("stg_orders", "order_id", "not_null")].status == "pass"


def test_a_check_that_cannot_run_does_not_stop_the_others(spark):
    tables = {"stg_orders": spark.createDataFrame([(1, None)], "order_id bigint, customer_id bigint")}
    checks = [quality.Check("stg_orders", "customer_id", "not_null"),
              quality.Check("stg_orders", "no_such_column", "not_null"),
              quality.Check("stg_orders", "order_id", "unique"),
              quality.Check("missing_table", "id", "unique")]
    got = {(r.table_name, r.column_name): (r.failures, r.status) for r in quality.quality_report(tables, checks).collect()}
    assert got == {("stg_orders", "customer_id"): (1, "error"), ("stg_orders", "no_such_column"): (None, "error"),
                   ("stg_orders", "order_id"): (0, "pass"), ("missing_table", "id"): (None, "error")}


def test_null_signup_fails_not_null_but_passes_the_signup_rule(spark):
    import datetime as dt
    first = spark.createDataFrame([(1, None, dt.date(2024, 1, 2)), (2, dt.date(2024, 1, 1), dt.date(2024, 1, 2))],
                                  "customer_id bigint, signup_date date, first_order_date date")
    checks = [c for c in quality.declared_suite() if c.table == "generated_customer_first_order"]
    got = {r.check: (r.failures, r.status) for r in
           quality.quality_report({"generated_customer_first_order": first}, checks).collect()}
    assert got == {"not_null": (1, "error"), "expression": (0, "pass")}


def test_column_profile_of_small_tables(spark):
    import datetime as dt

    from emporia.operators.profiling import column_profile

    df = spark.createDataFrame([(1, "", dt.date(2024, 1, 2)), (1, "a ", None), (None, "a", None)], "n int, s string, d date")
    got = {r.column_name: tuple(r)[1:] for r in column_profile(df).collect()}
    day = dt.datetime(2024, 1, 2)
    assert got == {"n": ("int", 3, 1, 1.0, 1.0, 1.0, None, None), "s": ("string", 3, 0, 3.0, None, None, None, None),
                   "d": ("date", 3, 2, 1.0, None, None, day, day)}
    assert [r.distinct_values for r in column_profile(df.limit(0)).collect()] == [0.0] * 3
