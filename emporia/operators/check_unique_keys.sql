-- check_unique_keys: key values held by two or more rows of a silver table with a unique key.
-- uses: stg_customers, stg_orders, stg_products, stg_reviews, stg_sessions, stg_events
SELECT 'stg_customers' AS table_name, CAST(customer_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'stg_orders', order_id, count(*) FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'stg_products', product_id, count(*) FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'stg_reviews', review_id, count(*) FROM stg_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL SELECT 'stg_sessions', session_id, count(*) FROM stg_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL SELECT 'stg_events', event_id, count(*) FROM stg_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
