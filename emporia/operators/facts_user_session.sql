-- facts_user_session: per (session, customer), event span, counts and the checkout flag.
-- uses: stg_sessions, stg_events
SELECT
    s.session_id, s.customer_id,
    min(e.event_at) AS session_started_at,
    max(e.event_at) AS session_ended_at,
    CAST(count(e.event_id) AS BIGINT) AS total_interactions,
    CAST(count(*) FILTER (WHERE e.event_type = 'page_view') AS BIGINT) AS page_views,
    CAST(count(*) FILTER (WHERE e.event_type = 'add_to_cart') AS BIGINT) AS cart_additions,
    CAST(max(CASE WHEN e.event_type = 'checkout' THEN 1 ELSE 0 END) AS INTEGER) AS converted_to_checkout,
    CAST(date_sub('second', min(e.event_at), max(e.event_at)) AS BIGINT) AS session_duration_seconds
FROM stg_sessions s
LEFT JOIN stg_events e ON s.session_id = e.session_id
GROUP BY s.session_id, s.customer_id
