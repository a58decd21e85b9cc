-- funnel_by_device_source: distinct and converted sessions per (device type, traffic source).
-- uses: stg_sessions, stg_events
WITH conv AS (SELECT DISTINCT session_id FROM stg_events WHERE event_type = 'checkout'),
g AS (
    SELECT s.device_type, s.traffic_source, count(DISTINCT s.session_id) AS sessions,
           count(DISTINCT s.session_id) FILTER (WHERE s.session_id IN (SELECT session_id FROM conv)) AS converted
    FROM stg_sessions s GROUP BY 1, 2
)
SELECT device_type, traffic_source, CAST(sessions AS BIGINT) AS sessions, CAST(converted AS BIGINT) AS converted_sessions,
       CAST(converted AS DOUBLE) / sessions AS conversion_rate
FROM g
