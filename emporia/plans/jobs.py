"""Runnable jobs of the form ``job(spark, raw_dir) -> DataFrame``.

``raw_dir`` is a folder holding the raw Parquet tables ``raw_<entity>.parquet``.
Jobs that must leave a table behind write it into a fresh lakehouse under the
cluster's ``spark.checkpoint.dir`` and return the table as read back; the others
return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import clean, learning, marts
from emporia.operators.basket import product_copurchase_pairs
from emporia.operators.approx import (
    approx_daily_visitors, approx_order_value_quantiles, approx_top_viewed_products,
)
from emporia.operators.identity import customer_duplicate_candidates, customer_identity_clusters
from emporia.operators.paths import (
    clickstream_path_transitions, multi_touch_attribution, product_purchase_funnel, segment_migration_monthly,
)
from emporia.operators.pricing import match_sales, price_moments, priced_sales, product_price_history
from emporia.operators.profiling import (
    column_profile, duplicate_profile, order_total_reconciliation, orphan_key_report, signup_after_first_order,
)
from emporia.operators.quality import (
    accepted_value_violations, not_null_counts, quality_report, quarantine, row_expression_results,
    unique_key_violations,
)
from emporia.operators.sales import (
    category_gross_margin, customer_cohort_retention, daily_revenue, monthly_category_revenue, new_vs_returning_daily,
    payment_method_mix, repeat_purchase_gaps, revenue_by_weekday, rfm_scores, top_products_per_category,
)
from emporia.operators.summaries import (
    channel_conversion_funnel, channel_revenue, customer_segment_summary, product_tier_revenue,
)
from emporia.operators.web import (
    cart_abandonment_daily, customer_journey_summary, daily_session_funnel, funnel_by_device_source,
    product_engagement,
)
from emporia.plans.layers import DEFAULT_AS_OF, GOLD_TABLES, SILVER_TABLE_NAMES, Silver, build_gold, build_silver
from emporia.plans.refresh import refresh_delivered_events, silver_build_all, table_counts
from emporia.session import apply_session_settings, ensure_checkpoint_dir
from emporia.sources.landing import BRONZE, LOAD
from emporia.sources.raw import RAW_KEYS, read_all_raw, read_raw
from emporia.sources.tables import Lakehouse, materialize_table


def _silver(spark: SparkSession, raw_dir: str) -> Silver:
    apply_session_settings(spark)
    return Silver(spark, raw_dir)


# -- silver ------------------------------------------------------------------

def _write_silver(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    """Clean one raw entity and write it as its silver table in a fresh lakehouse."""
    s = _silver(spark, raw_dir)
    table = clean.SILVER_TABLES[entity]
    return Lakehouse.for_run(spark, table).write(getattr(s, entity), "silver", table)


def build_stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver customers (trimmed, lower-cased email, 'Unknown' country, NULL ids kept), written as stg_customers."""
    return _write_silver(spark, raw_dir, "customers")


def build_stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver orders (text normalised, money in cents, percent as a fraction), written as stg_orders."""
    return _write_silver(spark, raw_dir, "orders")


def build_stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver order lines (quantity truncated, money in cents, identical lines collapsed)."""
    return _write_silver(spark, raw_dir, "order_items")


def build_stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver catalogue (text trimmed with case kept, money in cents), written as stg_products."""
    return _write_silver(spark, raw_dir, "products")


def build_stg_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver reviews (ratings as given, text trimmed), written as stg_reviews."""
    return _write_silver(spark, raw_dir, "reviews")


def build_stg_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver sessions (device, source and country normalised), written as stg_sessions."""
    return _write_silver(spark, raw_dir, "sessions")


def build_stg_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver clickstream, full build, written as stg_events."""
    return _write_silver(spark, raw_dir, "events")


def build_customer_first_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First order day per buyer, a later signup pulled back to it; written as a table."""
    s = _silver(spark, raw_dir)
    return Lakehouse.for_run(spark, "first_order").write(s.first_orders(), "silver", "generated_customer_first_order")


# -- gold --------------------------------------------------------------------

def build_facts_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order ledger with review fan-out, written as facts_orders."""
    s = _silver(spark, raw_dir)
    df = marts.facts_orders(s.orders, s.order_items, s.reviews)
    return Lakehouse.for_run(spark, "facts_orders").write(df, "gold", "facts_orders")


def facts_orders_matched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order ledger where each line carries only the latest review of its product on its order."""
    s = _silver(spark, raw_dir)
    return marts.facts_orders_product_match(s.orders, s.order_items, s.reviews)


def build_facts_user_session(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Session funnel fact, written as facts_user_session."""
    s = _silver(spark, raw_dir)
    df = marts.facts_user_session(s.sessions, s.events)
    return Lakehouse.for_run(spark, "facts_user_session").write(df, "gold", "facts_user_session")


def build_dim_channels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First-touch channel per customer, written as dim_channels."""
    s = _silver(spark, raw_dir)
    return Lakehouse.for_run(spark, "dim_channels").write(marts.dim_channels(s.sessions), "gold", "dim_channels")


def build_dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer profile over the fan-out ledger, written as dim_customers."""
    s = _silver(spark, raw_dir)
    df = marts.dim_customers(s.customers, marts.facts_orders(s.orders, s.order_items, s.reviews),
                             marts.dim_channels(s.sessions))
    return Lakehouse.for_run(spark, "dim_customers").write(df, "gold", "dim_customers")


def dim_customers_matched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer profile over the product-matched ledger (lifetime value without review fan-out)."""
    s = _silver(spark, raw_dir)
    return marts.dim_customers(s.customers, marts.facts_orders_product_match(s.orders, s.order_items, s.reviews),
                               marts.dim_channels(s.sessions))


def build_dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue with mean rating and tier, written as dim_products."""
    s = _silver(spark, raw_dir)
    return Lakehouse.for_run(spark, "dim_products").write(marts.dim_products(s.products, s.reviews), "gold", "dim_products")


def build_dim_date(spark: SparkSession, raw_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                   horizon_days: int = 365) -> DataFrame:
    """Daily calendar from the first order day to a year past the as-of date, written as dim_date."""
    s = _silver(spark, raw_dir)
    df = marts.dim_date(s.orders, as_of=as_of, horizon_days=horizon_days)
    return Lakehouse.for_run(spark, "dim_date").write(df, "gold", "dim_date")


# -- layer builds ------------------------------------------------------------

def _raw_as_bronze(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The raw tables taken as the bronze layer."""
    return read_all_raw(spark, raw_dir)


def build_all_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The eight silver tables rebuilt from the raw tables taken as bronze: (table_name, rows)."""
    return silver_build_all(Lakehouse.for_run(spark, "silver"), _raw_as_bronze(spark, raw_dir))


def build_all_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver, then the six gold tables from it: (table_name, rows)."""
    lh = Lakehouse.for_run(spark, "gold")
    silver = build_silver(lh, _raw_as_bronze(spark, raw_dir))
    return table_counts("gold", build_gold(lh, silver, DEFAULT_AS_OF)).drop("layer")


def materialize_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """raw_products written as table products in namespace bronze and read back."""
    return materialize_table(Lakehouse.for_run(spark, "materialize"), read_raw(spark, raw_dir, "products"),
                             "bronze", "products")


def profile_layers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver and gold are built; then every column of their tables, read by name, is profiled."""
    lake = Lakehouse.for_run(spark, "profile")
    build_gold(lake, build_silver(lake, _raw_as_bronze(spark, raw_dir)), DEFAULT_AS_OF)
    parts = [column_profile(spark.table(name)).select(F.lit(layer).alias("layer"), F.lit(name.split("`")[3]).alias("table_name"), "*")
             for layer, tables in (("silver", SILVER_TABLE_NAMES), ("gold", GOLD_TABLES)) for name in lake.attach({layer: tables})]
    return lake.write(reduce(DataFrame.unionByName, parts), "quality", "column_profile")


def daily_event_refreshes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A lake built from the raw tables takes in the event deliveries of the following days: one record per day."""
    lake = Lakehouse.for_run(spark, "deliveries")
    bronze = _raw_as_bronze(spark, raw_dir)
    lake.write(bronze["events"].withColumn(LOAD, F.lit("first")), BRONZE, "events", partition_by=LOAD)
    build_silver(lake, bronze, incremental_events=True)
    return refresh_delivered_events(lake, read_raw(spark, raw_dir, "event_deliveries"))


# -- quality -----------------------------------------------------------------

def quarantined_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver tables split by their error-level checks; returns the rows held back, with reasons."""
    s = _silver(spark, raw_dir)
    tables = {clean.SILVER_TABLES[e]: getattr(s, e) for e in ("customers", "orders", "products", "reviews", "sessions", "events")}
    return quarantine(Lakehouse.for_run(spark, "quarantine"), tables, f"{DEFAULT_AS_OF} 00:00:00")



def silver_tables(s: Silver) -> dict[str, DataFrame]:
    """The eight silver tables as lazy DataFrames over the raw tables."""
    tables = {clean.SILVER_TABLES[e]: getattr(s, e) for e in clean.CLEANERS}
    tables["generated_customer_first_order"] = s.first_orders()
    return tables


def layer_tables(s: Silver) -> dict[str, DataFrame]:
    """Silver and gold tables as lazy DataFrames over the raw tables."""
    tables = silver_tables(s)
    facts = marts.facts_orders(s.orders, s.order_items, s.reviews)
    channels = marts.dim_channels(s.sessions)
    tables.update({
        "facts_orders": facts,
        "facts_user_session": marts.facts_user_session(s.sessions, s.events),
        "dim_channels": channels,
        "dim_products": marts.dim_products(s.products, s.reviews),
        "dim_customers": marts.dim_customers(s.customers, facts, channels),
    })
    return tables


def unique_keys_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key values held by more than one row of a silver table with a unique key."""
    return unique_key_violations(silver_tables(_silver(spark, raw_dir)))


def not_null_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL counts of the fourteen required silver columns, graded."""
    return not_null_counts(silver_tables(_silver(spark, raw_dir)))


def accepted_values_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values outside their accepted lists in silver and gold, one row per value."""
    return accepted_value_violations(layer_tables(_silver(spark, raw_dir)))


def row_expressions_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five row-level business rules on silver tables, graded by severity."""
    return row_expression_results(silver_tables(_silver(spark, raw_dir)), f"{DEFAULT_AS_OF} 00:00:00")


def build_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver and gold are written first, then all 42 checks run over the written tables and the
    graded report is written as a table."""
    lh = Lakehouse.for_run(spark, "quality")
    silver = build_silver(lh, _raw_as_bronze(spark, raw_dir))
    gold = build_gold(lh, silver, DEFAULT_AS_OF)
    return lh.write(quality_report({**silver, **gold}, as_of=f"{DEFAULT_AS_OF} 00:00:00"), "quality", "quality_report")


# -- integrity profiles --------------------------------------------------------

def raw_duplicate_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key quality of each raw table: NULL keys, exact repeats, conflicting versions."""
    apply_session_settings(spark)
    parts = [duplicate_profile(read_raw(spark, raw_dir, e), f"raw_{e}", k) for e, k in RAW_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and distinct values of each silver foreign key that match no parent."""
    return orphan_key_report(silver_tables(_silver(spark, raw_dir)))


def reconcile_order_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order against the sum of its lines, with a mismatch status."""
    s = _silver(spark, raw_dir)
    return order_total_reconciliation(s.orders, s.order_items)


def late_signups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers whose recorded signup is later than their first order day."""
    s = _silver(spark, raw_dir)
    return signup_after_first_order(s.customers, s.orders)


# -- sales ---------------------------------------------------------------------

def revenue_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, buyers, gross and net revenue per order day."""
    return daily_revenue(_silver(spark, raw_dir).orders)


def revenue_per_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order days, orders and net revenue per day of week."""
    return revenue_by_weekday(_silver(spark, raw_dir).orders)


def category_revenue_per_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines, units and revenue per (month, category) of the product-matched ledger."""
    s = _silver(spark, raw_dir)
    return monthly_category_revenue(marts.facts_orders_product_match(s.orders, s.order_items, s.reviews), s.products)


def best_sellers_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top ten products by revenue in each category."""
    s = _silver(spark, raw_dir)
    return top_products_per_category(marts.facts_orders_product_match(s.orders, s.order_items, s.reviews),
                                     s.products)


def payment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and net revenue per (country, payment method) and the method's share."""
    return payment_method_mix(_silver(spark, raw_dir).orders)


def new_and_returning_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First-time and returning buyers per order day."""
    return new_vs_returning_daily(_silver(spark, raw_dir).orders)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First-order-month cohorts and the share ordering again each later month."""
    return customer_cohort_retention(_silver(spark, raw_dir).orders)


def purchase_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean and longest gap between consecutive orders of repeat buyers."""
    return repeat_purchase_gaps(_silver(spark, raw_dir).orders)


def rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per buying customer."""
    return rfm_scores(_silver(spark, raw_dir).orders, DEFAULT_AS_OF)


def selling_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Selling prices over time, written with every sale's price interval and with the conflicting sales."""
    s = _silver(spark, raw_dir)
    lake = Lakehouse.for_run(spark, "prices")
    sales = lake.write(priced_sales(s.orders, s.order_items), "silver", "priced_sales")
    moments = lake.write(price_moments(sales), "silver", "price_moments")
    matched, conflicts = match_sales(sales, moments)
    lake.write(matched, "gold", "sales_with_price_interval")
    lake.write(conflicts, "gold", "sales_with_conflicting_price")
    return lake.write(product_price_history(moments), "gold", "product_price_history")


# -- web -----------------------------------------------------------------------

def session_funnel_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions, viewing, carting and converted sessions per day."""
    s = _silver(spark, raw_dir)
    return daily_session_funnel(marts.facts_user_session(s.sessions, s.events))


def conversion_by_device_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Checkout conversion per (device type, traffic source)."""
    s = _silver(spark, raw_dir)
    return funnel_by_device_source(s.sessions, s.events)


def cart_abandonment_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Carting sessions, abandoned ones and the abandonment rate per day."""
    s = _silver(spark, raw_dir)
    return cart_abandonment_daily(marts.facts_user_session(s.sessions, s.events))


def engagement_per_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Views, cart additions and removals, sessions and view-to-cart ratio per product."""
    return product_engagement(_silver(spark, raw_dir).events)


def event_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often and how quickly one event follows another within a web session."""
    return clickstream_path_transitions(_silver(spark, raw_dir).events)


def purchase_funnel_per_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions per product that view it, put it into the cart and check out, in that order."""
    return product_purchase_funnel(_silver(spark, raw_dir).events)


def shared_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue credited to every traffic source that brought the customer before."""
    s = _silver(spark, raw_dir)
    return multi_touch_attribution(s.orders, s.sessions)


def segment_moves(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers moving between frequency segments, month by month."""
    s = _silver(spark, raw_dir)
    return segment_migration_monthly(s.customers, s.orders)


def journeys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: sessions, converted sessions, orders, first visit and first order."""
    s = _silver(spark, raw_dir)
    return customer_journey_summary(s.sessions, s.events, s.orders)


# -- dimension roll-ups ----------------------------------------------------------

def segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, buyers, lifetime value and mean orders per (segment, age band)."""
    s = _silver(spark, raw_dir)
    return customer_segment_summary(layer_tables(s)["dim_customers"])


def revenue_per_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, buyers and lifetime value per first-touch channel group."""
    s = _silver(spark, raw_dir)
    return channel_revenue(layer_tables(s)["dim_customers"])


def revenue_per_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products, ledger lines and revenue per rating tier."""
    s = _silver(spark, raw_dir)
    return product_tier_revenue(marts.dim_products(s.products, s.reviews),
                                marts.facts_orders_product_match(s.orders, s.order_items, s.reviews))


# -- identity and estimates -------------------------------------------------------

def identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer ids grouped by shared normalised email, transitively."""
    return customer_identity_clusters(_silver(spark, raw_dir).customers)


def similar_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of accounts that probably belong to one person, by age, name and email."""
    return customer_duplicate_candidates(_silver(spark, raw_dir).customers)


def visitors_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct known customers visiting per day."""
    return approx_daily_visitors(_silver(spark, raw_dir).sessions)


def order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of charged totals per country."""
    return approx_order_value_quantiles(_silver(spark, raw_dir).orders)


def most_viewed_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products drawing at least one percent of all page views."""
    return approx_top_viewed_products(_silver(spark, raw_dir).events)


def bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders, with confidence and lift."""
    return product_copurchase_pairs(_silver(spark, raw_dir).order_items)


# -- models ----------------------------------------------------------------------

def predicted_review_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Star ratings predicted from review text for held-out reviews."""
    return learning.review_rating_prediction(_silver(spark, raw_dir).reviews)


def session_checkout_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Checkout probability of every session after ten minutes, from device, source and early behaviour."""
    s = _silver(spark, raw_dir)
    return learning.checkout_propensity_model(s.sessions, s.events)


def recommended_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten recommended products per customer from implicit feedback."""
    s = _silver(spark, raw_dir)
    ensure_checkpoint_dir(spark)
    return learning.product_recommendations(s.sessions, s.events, s.orders, s.order_items)


def repurchase_chances(spark: SparkSession, raw_dir: str, cutoff: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Probability of every past buyer to order again in the quarter after the cut-off."""
    return learning.customer_repurchase_prediction(_silver(spark, raw_dir).orders, cutoff)


def behaviour_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buying customers clustered into behavioural segments."""
    s = _silver(spark, raw_dir)
    return learning.customer_kmeans_segments(s.orders, s.sessions, s.events)


def category_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily units forecast per category for the next thirty days."""
    s = _silver(spark, raw_dir)
    return learning.category_demand_forecast(s.orders, s.order_items, s.products)


def conversion_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions, checkout conversion and buyers per first-touch channel group."""
    s = _silver(spark, raw_dir)
    return channel_conversion_funnel(marts.dim_channels(s.sessions), marts.facts_user_session(s.sessions, s.events),
                                     s.orders)


def margin_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, cost of goods and gross margin per product category."""
    s = _silver(spark, raw_dir)
    return category_gross_margin(marts.facts_orders_product_match(s.orders, s.order_items, s.reviews), s.products)
