-- daily_revenue: orders, buyers, gross and net revenue per UTC order day.
-- uses: stg_orders
SELECT CAST(ordered_at AS DATE) AS order_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(amount_before_discount_usd) AS DECIMAL(20, 2)) AS gross_usd,
       CAST(sum(amount_after_discount_usd) AS DECIMAL(20, 2)) AS net_usd
FROM stg_orders WHERE ordered_at IS NOT NULL
GROUP BY 1
