-- quality_report: the 42 declared checks over silver and gold, graded by severity (as of 2025-01-01).
-- uses: stg_customers, generated_customer_first_order, stg_events, stg_orders, stg_products, stg_reviews, stg_sessions, facts_orders, dim_customers, facts_user_session, dim_channels, dim_products
WITH counts AS (
    SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS "check", 'error' AS severity,
           (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'stg_customers', 'email', 'not_null', 'error', (SELECT count(*) FROM stg_customers WHERE email IS NULL)
    UNION ALL SELECT 'generated_customer_first_order', 'signup_date', 'not_null', 'error', (SELECT count(*) FROM generated_customer_first_order WHERE signup_date IS NULL)
    UNION ALL SELECT 'generated_customer_first_order', 'signup_before_first_order', 'expression', 'error', (SELECT count(*) FROM generated_customer_first_order WHERE NOT (signup_date <= first_order_date))
    UNION ALL SELECT 'stg_events', 'event_id', 'unique', 'error', (SELECT count(*) FROM (SELECT event_id FROM stg_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_events', 'event_id', 'not_null', 'error', (SELECT count(*) FROM stg_events WHERE event_id IS NULL)
    UNION ALL SELECT 'stg_events', 'session_id', 'not_null', 'error', (SELECT count(*) FROM stg_events WHERE session_id IS NULL)
    UNION ALL SELECT 'stg_orders', 'order_id', 'unique', 'error', (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', 'error', (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)
    UNION ALL SELECT 'stg_orders', 'ordered_at', 'not_null', 'error', (SELECT count(*) FROM stg_orders WHERE ordered_at IS NULL)
    UNION ALL SELECT 'stg_orders', 'amount_before_discount_usd', 'not_null', 'error', (SELECT count(*) FROM stg_orders WHERE amount_before_discount_usd IS NULL)
    UNION ALL SELECT 'stg_orders', 'amount_after_discount_usd', 'not_null', 'error', (SELECT count(*) FROM stg_orders WHERE amount_after_discount_usd IS NULL)
    UNION ALL SELECT 'stg_orders', 'ordered_not_future', 'expression', 'error', (SELECT count(*) FROM stg_orders WHERE NOT (ordered_at <= TIMESTAMP '2025-01-01 00:00:00'))
    UNION ALL SELECT 'stg_orders', 'discount_not_negative', 'expression', 'warn', (SELECT count(*) FROM stg_orders WHERE NOT (amount_before_discount_usd >= amount_after_discount_usd))
    UNION ALL SELECT 'stg_orders', 'total_not_negative', 'expression', 'error', (SELECT count(*) FROM stg_orders WHERE NOT (amount_after_discount_usd >= 0))
    UNION ALL SELECT 'stg_products', 'product_id', 'unique', 'error', (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_products', 'product_id', 'not_null', 'error', (SELECT count(*) FROM stg_products WHERE product_id IS NULL)
    UNION ALL SELECT 'stg_products', 'price_covers_cost', 'expression', 'error', (SELECT count(*) FROM stg_products WHERE NOT (price_usd >= cost_usd))
    UNION ALL SELECT 'stg_reviews', 'review_id', 'unique', 'error', (SELECT count(*) FROM (SELECT review_id FROM stg_reviews WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_reviews', 'review_id', 'not_null', 'error', (SELECT count(*) FROM stg_reviews WHERE review_id IS NULL)
    UNION ALL SELECT 'stg_reviews', 'review_rating', 'not_null', 'error', (SELECT count(*) FROM stg_reviews WHERE review_rating IS NULL)
    UNION ALL SELECT 'stg_reviews', 'review_rating', 'accepted_values', 'error', (SELECT count(DISTINCT review_rating) FROM stg_reviews WHERE review_rating NOT IN (1, 2, 3, 4, 5))
    UNION ALL SELECT 'stg_sessions', 'session_id', 'unique', 'error', (SELECT count(*) FROM (SELECT session_id FROM stg_sessions WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_sessions', 'session_id', 'not_null', 'error', (SELECT count(*) FROM stg_sessions WHERE session_id IS NULL)
    UNION ALL SELECT 'facts_orders', 'order_id', 'unique', 'warn', (SELECT count(*) FROM (SELECT order_id FROM facts_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'facts_orders', 'order_id', 'not_null', 'error', (SELECT count(*) FROM facts_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'facts_orders', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM facts_orders WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', 'error', (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_customers', 'customer_segment', 'accepted_values', 'error', (SELECT count(DISTINCT customer_segment) FROM dim_customers WHERE customer_segment NOT IN ('VIP', 'Repeat', 'One-Time', 'Prospect'))
    UNION ALL SELECT 'facts_user_session', 'session_id', 'unique', 'error', (SELECT count(*) FROM (SELECT session_id FROM facts_user_session WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'facts_user_session', 'session_id', 'not_null', 'error', (SELECT count(*) FROM facts_user_session WHERE session_id IS NULL)
    UNION ALL SELECT 'facts_user_session', 'converted_to_checkout', 'accepted_values', 'error', (SELECT count(DISTINCT converted_to_checkout) FROM facts_user_session WHERE converted_to_checkout NOT IN (0, 1))
    UNION ALL SELECT 'dim_channels', 'customer_id', 'unique', 'error', (SELECT count(*) FROM (SELECT customer_id FROM dim_channels WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_channels', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM dim_channels WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_channels', 'channel_key', 'not_null', 'error', (SELECT count(*) FROM dim_channels WHERE channel_key IS NULL)
    UNION ALL SELECT 'dim_channels', 'channel_type', 'accepted_values', 'error', (SELECT count(DISTINCT channel_type) FROM dim_channels WHERE channel_type NOT IN ('Paid Social', 'Paid Search', 'Email Marketing', 'Organic/Inbound', 'Referral/Other'))
    UNION ALL SELECT 'dim_products', 'product_id', 'unique', 'error', (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_products', 'product_id', 'not_null', 'error', (SELECT count(*) FROM dim_products WHERE product_id IS NULL)
    UNION ALL SELECT 'dim_products', 'rating_tier', 'accepted_values', 'error', (SELECT count(DISTINCT rating_tier) FROM dim_products WHERE rating_tier NOT IN ('great', 'good', 'poor', 'no review'))
)
SELECT table_name, column_name, "check", severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
