-- rfm_scores: recency, frequency and monetary quintile scores per buying customer (as of 2025-01-01).
-- uses: stg_orders
WITH o AS (SELECT * FROM stg_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
m AS (
    SELECT customer_id,
           CAST(date_diff('day', max(CAST(ordered_at AS DATE)), DATE '2025-01-01') AS INTEGER) AS recency_days,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           CAST(coalesce(sum(amount_after_discount_usd), 0) AS DECIMAL(20, 2)) AS monetary_usd
    FROM o GROUP BY customer_id
),
r AS (
    SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency ASC) AS fr,
           rank() OVER (ORDER BY monetary_usd ASC) AS mr, count(*) OVER () AS n
    FROM m
)
SELECT customer_id, recency_days, frequency, monetary_usd,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER)::VARCHAR || CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER)::VARCHAR
           || CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER)::VARCHAR AS rfm_segment
FROM r
