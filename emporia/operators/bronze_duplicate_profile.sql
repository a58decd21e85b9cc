-- bronze_duplicate_profile: NULL keys, exact repeats and conflicting versions of each raw table.
WITH
c AS (SELECT DISTINCT * FROM raw_customers), p AS (SELECT DISTINCT * FROM raw_products),
o AS (SELECT DISTINCT * FROM raw_orders), r AS (SELECT DISTINCT * FROM raw_reviews),
s AS (SELECT DISTINCT * FROM raw_sessions), e AS (SELECT DISTINCT * FROM raw_events),
ck AS (SELECT customer_id, count(*) AS v FROM c WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
pk AS (SELECT product_id, count(*) AS v FROM p WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
ok AS (SELECT order_id, count(*) AS v FROM o WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
rk AS (SELECT review_id, count(*) AS v FROM r WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
sk AS (SELECT session_id, count(*) AS v FROM s WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
ek AS (SELECT event_id, count(*) AS v FROM e WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT 'raw_customers' AS table_name,
       CAST((SELECT count(*) FROM raw_customers) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM raw_customers WHERE customer_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST((SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM c) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM ck) AS BIGINT) AS conflicting_keys,
       CAST((SELECT coalesce(sum(v), 0) FROM ck) AS BIGINT) AS conflicting_rows
UNION ALL SELECT 'raw_products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM raw_products WHERE product_id IS NULL),
       (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM p), (SELECT count(*) FROM pk), (SELECT coalesce(sum(v), 0) FROM pk)
UNION ALL SELECT 'raw_orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM raw_orders WHERE order_id IS NULL),
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM o), (SELECT count(*) FROM ok), (SELECT coalesce(sum(v), 0) FROM ok)
UNION ALL SELECT 'raw_reviews', (SELECT count(*) FROM raw_reviews), (SELECT count(*) FROM raw_reviews WHERE review_id IS NULL),
       (SELECT count(*) FROM raw_reviews) - (SELECT count(*) FROM r), (SELECT count(*) FROM rk), (SELECT coalesce(sum(v), 0) FROM rk)
UNION ALL SELECT 'raw_sessions', (SELECT count(*) FROM raw_sessions), (SELECT count(*) FROM raw_sessions WHERE session_id IS NULL),
       (SELECT count(*) FROM raw_sessions) - (SELECT count(*) FROM s), (SELECT count(*) FROM sk), (SELECT coalesce(sum(v), 0) FROM sk)
UNION ALL SELECT 'raw_events', (SELECT count(*) FROM raw_events), (SELECT count(*) FROM raw_events WHERE event_id IS NULL),
       (SELECT count(*) FROM raw_events) - (SELECT count(*) FROM e), (SELECT count(*) FROM ek), (SELECT coalesce(sum(v), 0) FROM ek)
