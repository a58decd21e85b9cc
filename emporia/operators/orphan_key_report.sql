-- orphan_key_report: per foreign key, child rows with a key, orphan rows and distinct orphan keys.
-- uses: stg_customers, stg_orders, stg_order_items, stg_products, stg_reviews, stg_sessions, stg_events
WITH pairs AS (
    SELECT 'stg_orders.customer_id->stg_customers' AS relation, customer_id AS k,
           customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL) AS orphan
    FROM stg_orders WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'stg_order_items.order_id->stg_orders', order_id,
           order_id NOT IN (SELECT order_id FROM stg_orders) FROM stg_order_items WHERE order_id IS NOT NULL
    UNION ALL SELECT 'stg_order_items.product_id->stg_products', product_id,
           product_id NOT IN (SELECT product_id FROM stg_products) FROM stg_order_items WHERE product_id IS NOT NULL
    UNION ALL SELECT 'stg_reviews.order_id->stg_orders', order_id,
           order_id NOT IN (SELECT order_id FROM stg_orders) FROM stg_reviews WHERE order_id IS NOT NULL
    UNION ALL SELECT 'stg_reviews.product_id->stg_products', product_id,
           product_id NOT IN (SELECT product_id FROM stg_products) FROM stg_reviews WHERE product_id IS NOT NULL
    UNION ALL SELECT 'stg_sessions.customer_id->stg_customers', customer_id,
           customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL) FROM stg_sessions WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'stg_events.session_id->stg_sessions', session_id,
           session_id NOT IN (SELECT session_id FROM stg_sessions) FROM stg_events WHERE session_id IS NOT NULL
    UNION ALL SELECT 'stg_events.product_id->stg_products', product_id,
           product_id NOT IN (SELECT product_id FROM stg_products) FROM stg_events WHERE product_id IS NOT NULL
)
SELECT relation,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT k) FILTER (WHERE orphan) AS BIGINT) AS orphan_keys
FROM pairs
GROUP BY relation
