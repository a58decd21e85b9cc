-- silver_build_all: row counts of the eight silver tables.
-- uses: stg_customers, stg_products, stg_orders, stg_order_items, stg_reviews, stg_sessions, stg_events, generated_customer_first_order
SELECT 'stg_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM stg_customers
UNION ALL SELECT 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
UNION ALL SELECT 'stg_order_items', count(*) FROM stg_order_items
UNION ALL SELECT 'stg_reviews', count(*) FROM stg_reviews
UNION ALL SELECT 'stg_sessions', count(*) FROM stg_sessions
UNION ALL SELECT 'stg_events', count(*) FROM stg_events
UNION ALL SELECT 'generated_customer_first_order', count(*) FROM generated_customer_first_order
