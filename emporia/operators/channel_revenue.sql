-- channel_revenue: customers, buyers and lifetime value per first-touch channel group.
-- uses: dim_customers
SELECT coalesce(channel_type, 'Unattributed') AS channel_type, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE total_orders > 0) AS BIGINT) AS buyers,
       CAST(sum(lifetime_value) AS DECIMAL(30, 2)) AS lifetime_value_usd,
       CAST(sum(lifetime_value) AS DOUBLE) / count(*) AS avg_lifetime_value
FROM dim_customers GROUP BY 1
