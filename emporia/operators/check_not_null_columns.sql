-- check_not_null_columns: NULL counts of the 14 required silver columns.
-- uses: stg_customers, stg_events, stg_orders, stg_products, stg_reviews, stg_sessions, generated_customer_first_order
WITH counts AS (
    SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'stg_customers', 'email', (SELECT count(*) FROM stg_customers WHERE email IS NULL)
    UNION ALL SELECT 'stg_events', 'event_id', (SELECT count(*) FROM stg_events WHERE event_id IS NULL)
    UNION ALL SELECT 'stg_events', 'session_id', (SELECT count(*) FROM stg_events WHERE session_id IS NULL)
    UNION ALL SELECT 'stg_orders', 'order_id', (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'stg_orders', 'customer_id', (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)
    UNION ALL SELECT 'stg_orders', 'ordered_at', (SELECT count(*) FROM stg_orders WHERE ordered_at IS NULL)
    UNION ALL SELECT 'stg_orders', 'amount_before_discount_usd', (SELECT count(*) FROM stg_orders WHERE amount_before_discount_usd IS NULL)
    UNION ALL SELECT 'stg_orders', 'amount_after_discount_usd', (SELECT count(*) FROM stg_orders WHERE amount_after_discount_usd IS NULL)
    UNION ALL SELECT 'stg_products', 'product_id', (SELECT count(*) FROM stg_products WHERE product_id IS NULL)
    UNION ALL SELECT 'stg_reviews', 'review_id', (SELECT count(*) FROM stg_reviews WHERE review_id IS NULL)
    UNION ALL SELECT 'stg_reviews', 'review_rating', (SELECT count(*) FROM stg_reviews WHERE review_rating IS NULL)
    UNION ALL SELECT 'stg_sessions', 'session_id', (SELECT count(*) FROM stg_sessions WHERE session_id IS NULL)
    UNION ALL SELECT 'generated_customer_first_order', 'signup_date', (SELECT count(*) FROM generated_customer_first_order WHERE signup_date IS NULL)
)
SELECT table_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM counts
