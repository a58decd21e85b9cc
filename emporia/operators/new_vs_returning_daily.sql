-- new_vs_returning_daily: first-time and returning buyers and distinct orders per order day.
-- uses: stg_orders
WITH o AS (
    SELECT customer_id, order_id, CAST(ordered_at AS DATE) AS d FROM stg_orders
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
),
first_day AS (SELECT customer_id, min(d) AS f FROM o GROUP BY 1),
buyers AS (SELECT DISTINCT o.d, o.customer_id, fd.f FROM o JOIN first_day fd ON o.customer_id = fd.customer_id)
SELECT b.d AS order_date,
       CAST(count(*) FILTER (WHERE b.f = b.d) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE b.f < b.d) AS BIGINT) AS returning_customers,
       CAST((SELECT count(DISTINCT order_id) FROM o WHERE o.d = b.d) AS BIGINT) AS orders
FROM buyers b GROUP BY b.d
