-- channel_conversion_funnel: sessions, conversion and buyers per first-touch channel group.
-- uses: dim_channels, facts_user_session, stg_orders
WITH per_session AS (
    SELECT customer_id, session_id, max(converted_to_checkout) AS conv
    FROM facts_user_session WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
per_customer AS (SELECT customer_id, count(*) AS sessions, sum(conv) AS converted FROM per_session GROUP BY 1),
buyers AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM stg_orders WHERE customer_id IS NOT NULL GROUP BY 1),
j AS (
    SELECT coalesce(h.channel_type, 'Unattributed') AS channel_type, p.sessions, p.converted, b.orders
    FROM per_customer p
    LEFT JOIN dim_channels h ON p.customer_id = h.customer_id
    LEFT JOIN buyers b ON p.customer_id = b.customer_id
)
SELECT channel_type, CAST(count(*) AS BIGINT) AS customers, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(converted) AS BIGINT) AS converted_sessions,
       CAST(count(*) FILTER (WHERE orders > 0) AS BIGINT) AS buying_customers,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(sum(converted) AS DOUBLE) / sum(sessions) AS conversion_rate
FROM j GROUP BY channel_type
