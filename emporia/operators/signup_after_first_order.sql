-- signup_after_first_order: customer rows whose recorded signup is later than their first order day.
-- uses: stg_customers, stg_orders
WITH f AS (
    SELECT customer_id, min(CAST(ordered_at AS DATE)) AS first_order_date
    FROM stg_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.signup_date, f.first_order_date,
       CAST(date_diff('day', f.first_order_date, c.signup_date) AS INTEGER) AS days_late
FROM stg_customers c JOIN f ON c.customer_id = f.customer_id
WHERE c.signup_date IS NOT NULL AND c.signup_date > f.first_order_date
