-- customer_cohort_retention: first-order-month cohorts and the share active in each later month.
-- uses: stg_orders
WITH o AS (
    SELECT customer_id, year(ordered_at) * 12 + month(ordered_at) - 1 AS m FROM stg_orders
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
),
cohort AS (SELECT customer_id, min(m) AS c FROM o GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM cohort GROUP BY 1),
active AS (SELECT DISTINCT o.customer_id, o.m, k.c FROM o JOIN cohort k ON o.customer_id = k.customer_id)
SELECT printf('%04d-%02d', a.c // 12, a.c % 12 + 1) AS cohort_month,
       CAST(a.m - a.c AS INTEGER) AS month_offset,
       CAST(s.n AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) AS DOUBLE) / s.n AS retention
FROM active a JOIN sizes s ON a.c = s.c
GROUP BY a.c, a.m, s.n
