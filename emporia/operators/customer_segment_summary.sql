-- customer_segment_summary: customers, buyers, lifetime value and mean orders per (segment, age band).
-- uses: dim_customers
SELECT customer_segment, age_group, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE total_orders > 0) AS BIGINT) AS buyers,
       CAST(sum(lifetime_value) AS DECIMAL(30, 2)) AS lifetime_value_usd,
       CAST(avg(total_orders) AS DOUBLE) AS avg_orders
FROM dim_customers GROUP BY 1, 2
