-- order_total_reconciliation: each order row against the sum of its lines, with a mismatch status.
-- uses: stg_orders, stg_order_items
WITH lines AS (
    SELECT order_id, count(*) AS item_lines, sum(line_total_usd) AS items_total
    FROM stg_order_items GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.amount_before_discount_usd, o.amount_after_discount_usd,
       CAST(coalesce(l.item_lines, 0) AS BIGINT) AS item_lines,
       CAST(l.items_total AS DECIMAL(20, 2)) AS items_total,
       CASE
           WHEN coalesce(l.item_lines, 0) = 0 THEN 'no_items'
           WHEN l.items_total IS NULL OR o.amount_before_discount_usd IS NULL OR o.amount_after_discount_usd IS NULL THEN 'missing_amounts'
           WHEN l.items_total > o.amount_before_discount_usd THEN 'items_exceed_subtotal'
           WHEN l.items_total < o.amount_before_discount_usd THEN 'items_below_subtotal'
           WHEN o.amount_after_discount_usd > o.amount_before_discount_usd THEN 'total_exceeds_subtotal'
           WHEN o.amount_after_discount_usd < 0 THEN 'negative_total'
           ELSE 'ok'
       END AS status
FROM stg_orders o
LEFT JOIN lines l ON o.order_id = l.order_id
