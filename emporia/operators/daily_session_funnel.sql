-- daily_session_funnel: sessions, viewing, carting and converted sessions per session day.
-- uses: facts_user_session
SELECT CAST(session_started_at AS DATE) AS session_date,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE page_views > 0) AS BIGINT) AS viewing_sessions,
       CAST(count(*) FILTER (WHERE cart_additions > 0) AS BIGINT) AS carting_sessions,
       CAST(count(*) FILTER (WHERE converted_to_checkout = 1) AS BIGINT) AS converted_sessions,
       CAST(count(*) FILTER (WHERE converted_to_checkout = 1) AS DOUBLE) / count(*) AS conversion_rate,
       CAST(avg(session_duration_seconds) AS DOUBLE) AS avg_duration_seconds
FROM facts_user_session WHERE session_started_at IS NOT NULL
GROUP BY 1
