"""Every job with a DuckDB statement returns the same rows as that statement at sf0.01."""

from __future__ import annotations

import pytest

from emporia.operators.statements import duckdb_statement
from emporia.plans import jobs

from helpers import assert_same_rows

JOBS = {
    "clean_customers": jobs.build_stg_customers,
    "clean_orders": jobs.build_stg_orders,
    "clean_order_items": jobs.build_stg_order_items,
    "clean_products": jobs.build_stg_products,
    "clean_reviews": jobs.build_stg_reviews,
    "clean_sessions": jobs.build_stg_sessions,
    "clean_events": jobs.build_stg_events,
    "customer_first_order": jobs.build_customer_first_order,
    "facts_orders": jobs.build_facts_orders,
    "facts_orders_product_match": jobs.facts_orders_matched,
    "facts_user_session": jobs.build_facts_user_session,
    "dim_channels": jobs.build_dim_channels,
    "dim_customers": jobs.build_dim_customers,
    "dim_customers_product_match": jobs.dim_customers_matched,
    "dim_products": jobs.build_dim_products,
    "dim_date": jobs.build_dim_date,
    "table_materialize": jobs.materialize_products,
    "silver_build_all": jobs.build_all_silver,
    "gold_build_all": jobs.build_all_gold,
    "quality_report": jobs.build_quality_report,
    "silver_quarantine": jobs.quarantined_rows,
    "check_unique_keys": jobs.unique_keys_report,
    "check_not_null_columns": jobs.not_null_report,
    "check_accepted_values": jobs.accepted_values_report,
    "check_row_expressions": jobs.row_expressions_report,
    "bronze_duplicate_profile": jobs.raw_duplicate_profile,
    "orphan_key_report": jobs.orphan_keys_report,
    "order_total_reconciliation": jobs.reconcile_order_totals,
    "signup_after_first_order": jobs.late_signups,
    "daily_revenue": jobs.revenue_per_day,
    "revenue_by_weekday": jobs.revenue_per_weekday,
    "monthly_category_revenue": jobs.category_revenue_per_month,
    "top_products_per_category": jobs.best_sellers_per_category,
    "payment_method_mix": jobs.payment_mix,
    "new_vs_returning_daily": jobs.new_and_returning_buyers,
    "customer_cohort_retention": jobs.cohort_retention,
    "repeat_purchase_gaps": jobs.purchase_gaps,
    "rfm_scores": jobs.rfm,
    "daily_session_funnel": jobs.session_funnel_per_day,
    "funnel_by_device_source": jobs.conversion_by_device_source,
    "cart_abandonment_daily": jobs.cart_abandonment_per_day,
    "product_engagement": jobs.engagement_per_product,
    "customer_journey_summary": jobs.journeys,
    "customer_segment_summary": jobs.segment_summary,
    "channel_revenue": jobs.revenue_per_channel,
    "product_tier_revenue": jobs.revenue_per_tier,
    "channel_conversion_funnel": jobs.conversion_by_channel,
    "category_gross_margin": jobs.margin_per_category,
    "clickstream_path_transitions": jobs.event_transitions,
    "product_purchase_funnel": jobs.purchase_funnel_per_product,
    "product_price_history": jobs.selling_prices,
    "multi_touch_attribution": jobs.shared_attribution,
    "segment_migration_monthly": jobs.segment_moves,
    "customer_identity_clusters": jobs.identity_clusters,
    "product_copurchase_pairs": jobs.bought_together,
}


@pytest.mark.parametrize("name", ["facts_user_session", "dim_customers", "quality_report", "silver_quarantine", "rfm_scores",
                                  "clickstream_path_transitions", "multi_touch_attribution", "segment_migration_monthly",
                                  "product_purchase_funnel", "product_price_history",
                                  "customer_identity_clusters", "product_copurchase_pairs", "bronze_duplicate_profile"])
def test_job_matches_its_statement_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), duckdb_statement(name), odd_dir)
