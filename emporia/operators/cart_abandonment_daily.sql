-- cart_abandonment_daily: carting sessions, those without checkout, and the abandonment rate per day.
-- uses: facts_user_session
WITH g AS (
    SELECT CAST(session_started_at AS DATE) AS session_date,
           count(*) FILTER (WHERE cart_additions > 0) AS carting,
           count(*) FILTER (WHERE cart_additions > 0 AND converted_to_checkout = 0) AS abandoned
    FROM facts_user_session WHERE session_started_at IS NOT NULL GROUP BY 1
)
SELECT session_date, CAST(carting AS BIGINT) AS carting_sessions, CAST(abandoned AS BIGINT) AS abandoned_sessions,
       CASE WHEN carting > 0 THEN CAST(abandoned AS DOUBLE) / carting END AS abandonment_rate
FROM g
