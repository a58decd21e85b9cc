-- silver_quarantine: rows that fail an error-level check, with the names of the failed checks.
-- uses: stg_customers, stg_orders, stg_products, stg_reviews, stg_sessions, stg_events
WITH judged AS (
    SELECT 'stg_customers' AS table_name, customer_id AS key_value, list_filter([
        CASE WHEN customer_id IS NULL THEN 'not_null_customer_id' END, CASE WHEN email IS NULL THEN 'not_null_email' END,
        CASE WHEN customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id) > 1 THEN 'unique' END], lambda x: x IS NOT NULL) AS failed
    FROM stg_customers
    UNION ALL
    SELECT 'stg_orders', order_id, list_filter([
        CASE WHEN amount_after_discount_usd IS NULL THEN 'not_null_amount_after_discount_usd' END,
        CASE WHEN amount_before_discount_usd IS NULL THEN 'not_null_amount_before_discount_usd' END,
        CASE WHEN customer_id IS NULL THEN 'not_null_customer_id' END, CASE WHEN ordered_at IS NULL THEN 'not_null_ordered_at' END,
        CASE WHEN ordered_at > TIMESTAMP '2025-01-01 00:00:00' THEN 'ordered_not_future' END,
        CASE WHEN amount_after_discount_usd < 0 THEN 'total_not_negative' END,
        CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'unique' END], lambda x: x IS NOT NULL)
    FROM stg_orders
    UNION ALL
    SELECT 'stg_products', product_id, list_filter([
        CASE WHEN price_usd < cost_usd THEN 'price_covers_cost' END,
        CASE WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'unique' END], lambda x: x IS NOT NULL)
    FROM stg_products
    UNION ALL
    SELECT 'stg_reviews', review_id, list_filter([
        CASE WHEN review_rating < 1 OR review_rating > 5 THEN 'accepted_values' END, CASE WHEN review_rating IS NULL THEN 'not_null_review_rating' END,
        CASE WHEN count(*) OVER (PARTITION BY review_id) > 1 THEN 'unique' END], lambda x: x IS NOT NULL)
    FROM stg_reviews
    UNION ALL
    SELECT 'stg_sessions', session_id, list_filter([CASE WHEN count(*) OVER (PARTITION BY session_id) > 1 THEN 'unique' END], lambda x: x IS NOT NULL)
    FROM stg_sessions
    UNION ALL
    SELECT 'stg_events', event_id, list_filter([CASE WHEN session_id IS NULL THEN 'not_null_session_id' END,
        CASE WHEN count(*) OVER (PARTITION BY event_id) > 1 THEN 'unique' END], lambda x: x IS NOT NULL)
    FROM stg_events
)
SELECT table_name, key_value, array_to_string(failed, ',') AS failed_checks FROM judged WHERE len(failed) > 0
