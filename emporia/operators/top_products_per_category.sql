-- top_products_per_category: the ten best-selling products by revenue in each category.
-- uses: facts_orders_product_match, stg_products
WITH cat AS (SELECT product_id, min(product_category) AS category FROM stg_products GROUP BY product_id),
per_product AS (
    SELECT coalesce(c.category, 'Unknown') AS category, l.product_id,
           CAST(coalesce(sum(l.calculated_line_total_usd), 0) AS DECIMAL(20, 2)) AS revenue_usd,
           CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
    FROM facts_orders_product_match l LEFT JOIN cat c ON l.product_id = c.product_id
    WHERE l.product_id IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue_usd DESC, product_id ASC) AS rnk FROM per_product
)
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, revenue_usd, units FROM ranked WHERE rnk <= 10
