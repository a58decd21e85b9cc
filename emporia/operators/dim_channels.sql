-- dim_channels: each customer's earliest session with a traffic source and its channel group.
-- uses: stg_sessions
WITH ranked AS (
    SELECT customer_id, session_id, session_started_at, traffic_source,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY session_started_at ASC NULLS FIRST, session_id, traffic_source) AS rn
    FROM stg_sessions
    WHERE traffic_source IS NOT NULL
)
SELECT
    md5(traffic_source) AS channel_key,
    customer_id,
    session_id AS acquisition_session_id,
    traffic_source AS channel_name,
    CASE
        WHEN lower(traffic_source) IN ('facebook', 'instagram', 'tiktok', 'twitter', 'social') THEN 'Paid Social'
        WHEN lower(traffic_source) IN ('google', 'bing', 'cpc', 'paid') THEN 'Paid Search'
        WHEN lower(traffic_source) IN ('newsletter', 'email', 'promo_email') THEN 'Email Marketing'
        WHEN lower(traffic_source) IN ('organic', 'direct', 'search') THEN 'Organic/Inbound'
        ELSE 'Referral/Other'
    END AS channel_type,
    session_started_at AS acquired_at
FROM ranked
WHERE rn = 1
