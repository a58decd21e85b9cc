-- repeat_purchase_gaps: mean and longest gap in days between consecutive distinct order times.
-- uses: stg_orders
WITH t AS (
    SELECT DISTINCT customer_id, epoch_us(ordered_at) AS us FROM stg_orders
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
),
g AS (SELECT customer_id, us, us - lag(us) OVER (PARTITION BY customer_id ORDER BY us) AS gap FROM t)
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_times,
       (max(us) - min(us)) / 86400000000.0 / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS DOUBLE) / 86400000000.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
