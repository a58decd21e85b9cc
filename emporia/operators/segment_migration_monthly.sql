-- segment_migration_monthly: every customer's frequency segment at the start and the end of each month.
-- uses: stg_customers, stg_orders
WITH c AS (
    SELECT DISTINCT customer_id FROM stg_customers WHERE customer_id IS NOT NULL
), o AS (
    SELECT customer_id, order_id, strftime(min(ordered_at), '%Y-%m') AS month FROM stg_orders
    WHERE ordered_at IS NOT NULL AND customer_id IN (SELECT customer_id FROM c) GROUP BY ALL
), counts AS (
    SELECT m.month, c.customer_id, count(o.order_id) FILTER (WHERE o.month < m.month) AS a,
           count(o.order_id) FILTER (WHERE o.month <= m.month) AS b
    FROM (SELECT DISTINCT month FROM o) m CROSS JOIN c LEFT JOIN o USING (customer_id) GROUP BY ALL
)
SELECT month,
       CASE WHEN a >= 5 THEN 'VIP' WHEN a >= 2 THEN 'Repeat' WHEN a = 1 THEN 'One-Time' ELSE 'Prospect' END AS from_segment,
       CASE WHEN b >= 5 THEN 'VIP' WHEN b >= 2 THEN 'Repeat' WHEN b = 1 THEN 'One-Time' ELSE 'Prospect' END AS to_segment,
       count(*) AS customers
FROM counts GROUP BY ALL
