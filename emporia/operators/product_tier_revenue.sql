-- product_tier_revenue: products, ledger lines and revenue per rating tier.
-- uses: dim_products, facts_orders_product_match
WITH tiers AS (SELECT DISTINCT product_id, rating_tier FROM dim_products)
SELECT t.rating_tier, CAST(count(DISTINCT t.product_id) AS BIGINT) AS products,
       CAST(count(l.product_id) AS BIGINT) AS lines,
       CAST(coalesce(sum(l.calculated_line_total_usd), 0) AS DECIMAL(20, 2)) AS revenue_usd
FROM tiers t LEFT JOIN facts_orders_product_match l ON t.product_id = l.product_id
GROUP BY t.rating_tier
