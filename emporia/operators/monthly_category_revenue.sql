-- monthly_category_revenue: lines, units and revenue per (month, category) of the product-matched ledger.
-- uses: facts_orders_product_match, stg_products
WITH cat AS (SELECT product_id, min(product_category) AS category FROM stg_products GROUP BY product_id)
SELECT strftime(l.ordered_at, '%Y-%m') AS month,
       coalesce(c.category, 'Unknown') AS category,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.calculated_line_total_usd) AS DECIMAL(20, 2)) AS revenue_usd
FROM facts_orders_product_match l LEFT JOIN cat c ON l.product_id = c.product_id
WHERE l.ordered_at IS NOT NULL AND l.product_id IS NOT NULL
GROUP BY 1, 2
