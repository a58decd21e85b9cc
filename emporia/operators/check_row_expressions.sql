-- check_row_expressions: the five row-level business rules on silver tables (as of 2025-01-01).
-- uses: generated_customer_first_order, stg_orders, stg_products
WITH counts AS (
    SELECT 'signup_before_first_order' AS check_name, 'generated_customer_first_order' AS table_name, 'error' AS severity,
           (SELECT count(*) FROM generated_customer_first_order WHERE NOT (signup_date <= first_order_date)) AS failures
    UNION ALL SELECT 'ordered_not_future', 'stg_orders', 'error', (SELECT count(*) FROM stg_orders WHERE NOT (ordered_at <= TIMESTAMP '2025-01-01 00:00:00'))
    UNION ALL SELECT 'discount_not_negative', 'stg_orders', 'warn', (SELECT count(*) FROM stg_orders WHERE NOT (amount_before_discount_usd >= amount_after_discount_usd))
    UNION ALL SELECT 'total_not_negative', 'stg_orders', 'error', (SELECT count(*) FROM stg_orders WHERE NOT (amount_after_discount_usd >= 0))
    UNION ALL SELECT 'price_covers_cost', 'stg_products', 'error', (SELECT count(*) FROM stg_products WHERE NOT (price_usd >= cost_usd))
)
SELECT check_name, table_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
