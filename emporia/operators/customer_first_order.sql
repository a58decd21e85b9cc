-- generated_customer_first_order: first order day per buyer, later signups pulled back to it.
-- uses: stg_customers, stg_orders
WITH first_orders AS (
    SELECT customer_id, min(CAST(ordered_at AS DATE)) AS first_order_date
    FROM stg_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    c.customer_id,
    CASE WHEN c.signup_date > f.first_order_date THEN f.first_order_date ELSE c.signup_date END AS signup_date,
    f.first_order_date
FROM stg_customers c, first_orders f
WHERE c.customer_id = f.customer_id
