-- customer_journey_summary: sessions, converted sessions, orders, first visit and first order per customer.
-- uses: stg_sessions, stg_events, stg_orders
WITH ids AS (
    SELECT customer_id FROM stg_sessions WHERE customer_id IS NOT NULL
    UNION SELECT customer_id FROM stg_orders WHERE customer_id IS NOT NULL
),
conv AS (SELECT DISTINCT session_id FROM stg_events WHERE event_type = 'checkout'),
fo AS (SELECT customer_id, min(ordered_at) AS first_order_at, count(DISTINCT order_id) AS orders
       FROM stg_orders WHERE customer_id IS NOT NULL GROUP BY 1),
ss AS (SELECT customer_id, count(DISTINCT session_id) AS sessions,
              count(DISTINCT session_id) FILTER (WHERE session_id IN (SELECT session_id FROM conv)) AS converted,
              min(session_started_at) AS first_session_at
       FROM stg_sessions WHERE customer_id IS NOT NULL GROUP BY 1),
bf AS (SELECT s.customer_id, count(DISTINCT s.session_id) AS n
       FROM stg_sessions s JOIN fo ON s.customer_id = fo.customer_id
       WHERE s.session_started_at < fo.first_order_at GROUP BY 1)
SELECT i.customer_id,
       CAST(coalesce(ss.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(ss.converted, 0) AS BIGINT) AS converted_sessions,
       CAST(coalesce(fo.orders, 0) AS BIGINT) AS orders,
       ss.first_session_at, fo.first_order_at,
       CAST(CASE WHEN fo.first_order_at IS NULL THEN NULL ELSE coalesce(bf.n, 0) END AS BIGINT) AS sessions_before_first_order
FROM ids i
LEFT JOIN ss ON i.customer_id = ss.customer_id
LEFT JOIN fo ON i.customer_id = fo.customer_id
LEFT JOIN bf ON i.customer_id = bf.customer_id
