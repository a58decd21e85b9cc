-- revenue_by_weekday: order days, orders and net revenue per day of week (1 = Sunday).
-- uses: stg_orders
WITH o AS (SELECT CAST(ordered_at AS DATE) AS d, order_id, amount_after_discount_usd FROM stg_orders WHERE ordered_at IS NOT NULL)
SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_number,
       dayname(d) AS day_of_week_name,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS is_weekend,
       CAST(count(DISTINCT d) AS BIGINT) AS order_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(amount_after_discount_usd) AS DECIMAL(20, 2)) AS net_usd,
       CAST(sum(amount_after_discount_usd) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_usd
FROM o GROUP BY 1, 2, 3
