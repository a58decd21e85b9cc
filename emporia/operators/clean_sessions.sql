-- stg_sessions: sessions with an id, device, source and country normalised.
SELECT DISTINCT
    CAST(session_id AS BIGINT) AS session_id,
    CAST(customer_id AS BIGINT) AS customer_id,
    timezone('UTC', start_time) AS session_started_at,
    lower(trim(device, ' ')) AS device_type,
    lower(trim(source, ' ')) AS traffic_source,
    lower(trim(country, ' ')) AS session_country
FROM raw_sessions
WHERE session_id IS NOT NULL
