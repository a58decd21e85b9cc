-- product_price_history: runs of equal selling prices per product, conflicting sales set aside.
-- uses: stg_orders, stg_order_items
WITH sales AS (
    SELECT i.product_id AS p, o.ordered_at AS sold, i.unit_price_usd AS price,
           count(DISTINCT i.unit_price_usd) OVER (PARTITION BY i.product_id, o.ordered_at) > 1 AS conflict
    FROM stg_orders o JOIN stg_order_items i USING (order_id)
    WHERE o.ordered_at IS NOT NULL AND i.product_id IS NOT NULL AND i.unit_price_usd IS NOT NULL
), marked AS (
    SELECT *, coalesce(price != lag(price) OVER (PARTITION BY p ORDER BY sold), true) AS starts FROM sales WHERE NOT conflict
), numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY p ORDER BY sold) AS run FROM marked
), runs AS (SELECT p, run, min(price) AS price, min(sold) AS since, count(*) AS sales FROM numbered GROUP BY p, run
), history AS (SELECT *, lead(since) OVER (PARTITION BY p ORDER BY since) AS until FROM runs)
SELECT p AS product_id, price AS unit_price_usd, since AS valid_from, until AS valid_to, sales,
       (SELECT count(*) FROM sales c WHERE c.conflict AND c.p = h.p AND c.sold >= h.since AND (h.until IS NULL OR c.sold < h.until)) AS conflicting_sales
FROM history h
