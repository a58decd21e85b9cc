-- category_gross_margin: revenue, cost of goods and gross margin per product category.
-- uses: facts_orders_product_match, stg_products
WITH per_product AS (
    SELECT product_id, count(*) AS lines, sum(quantity) AS units, sum(calculated_line_total_usd) AS revenue
    FROM facts_orders_product_match WHERE product_id IS NOT NULL GROUP BY 1
),
catalogue AS (SELECT product_id, min(product_category) AS category, max(cost_usd) AS unit_cost FROM stg_products GROUP BY 1),
j AS (
    SELECT coalesce(c.category, 'Unknown') AS category, p.lines, p.revenue, c.unit_cost,
           CAST(CAST(p.units AS DECIMAL(20, 0)) * c.unit_cost AS DECIMAL(20, 2)) AS cost
    FROM per_product p LEFT JOIN catalogue c ON p.product_id = c.product_id
),
g AS (
    SELECT category, CAST(sum(lines) AS BIGINT) AS lines,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(20, 2)) AS revenue_usd,
           CAST(coalesce(sum(cost), 0) AS DECIMAL(20, 2)) AS cost_usd,
           CAST(sum(CASE WHEN unit_cost IS NULL THEN lines ELSE 0 END) AS BIGINT) AS uncosted_lines
    FROM j GROUP BY category
)
SELECT category, lines, revenue_usd, cost_usd, CAST(revenue_usd - cost_usd AS DECIMAL(20, 2)) AS gross_margin_usd,
       CASE WHEN revenue_usd <> 0 THEN CAST(revenue_usd - cost_usd AS DOUBLE) / CAST(revenue_usd AS DOUBLE) END AS margin_rate,
       uncosted_lines
FROM g
