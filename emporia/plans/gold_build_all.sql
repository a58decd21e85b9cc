-- gold_build_all: row counts of the six gold tables.
-- uses: facts_orders, facts_user_session, dim_channels, dim_products, dim_date, dim_customers
SELECT 'facts_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM facts_orders
UNION ALL SELECT 'facts_user_session', count(*) FROM facts_user_session
UNION ALL SELECT 'dim_channels', count(*) FROM dim_channels
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
