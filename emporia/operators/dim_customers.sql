-- dim_customers: customer profile from the order ledger (review fan-out included) and first touch.
-- uses: stg_customers, facts_orders, dim_channels
WITH metrics AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS total_orders,
           min(ordered_at) AS first_order_date,
           max(ordered_at) AS most_recent_order_date,
           sum(calculated_line_total_usd) AS lifetime_value
    FROM facts_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    c.customer_id, c.full_name,
    CASE
        WHEN c.age < 15 THEN '<15'
        WHEN c.age BETWEEN 15 AND 24 THEN '15-14'
        WHEN c.age BETWEEN 25 AND 39 THEN '24-39'
        WHEN c.age BETWEEN 40 AND 49 THEN '40-49'
        WHEN c.age >= 50 THEN '50+'
        ELSE 'others'
    END AS age_group,
    c.email, c.country, c.signup_date,
    CAST(coalesce(m.total_orders, 0) AS BIGINT) AS total_orders,
    CAST(coalesce(m.lifetime_value, 0) AS DECIMAL(20, 2)) AS lifetime_value,
    m.first_order_date, m.most_recent_order_date,
    CAST(date_diff('day', c.signup_date, CAST(m.first_order_date AS DATE)) AS INTEGER) AS days_to_first_purchase,
    CASE
        WHEN m.total_orders >= 5 THEN 'VIP'
        WHEN m.total_orders BETWEEN 2 AND 4 THEN 'Repeat'
        WHEN m.total_orders = 1 THEN 'One-Time'
        ELSE 'Prospect'
    END AS customer_segment,
    CASE
        WHEN CAST(c.signup_date AS TIMESTAMP) > m.most_recent_order_date THEN 'signedup_after_last_order'
        WHEN CAST(c.signup_date AS TIMESTAMP) < m.first_order_date THEN 'signedup_before_order'
        WHEN CAST(c.signup_date AS TIMESTAMP) > m.first_order_date
             AND CAST(c.signup_date AS TIMESTAMP) < m.most_recent_order_date THEN 'signedup_after_first_order'
        ELSE 'No order'
    END AS signup_order_period,
    h.channel_type
FROM stg_customers c
LEFT JOIN metrics m ON c.customer_id = m.customer_id
LEFT JOIN dim_channels h ON c.customer_id = h.customer_id
