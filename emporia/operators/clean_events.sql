-- stg_events: events with an id, type and payment normalised, counts truncated, money in cents.
SELECT DISTINCT
    CAST(event_id AS BIGINT) AS event_id,
    CAST(session_id AS BIGINT) AS session_id,
    CAST(product_id AS BIGINT) AS product_id,
    timezone('UTC', "timestamp") AS event_at,
    lower(trim(event_type, ' ')) AS event_type,
    lower(trim(payment, ' ')) AS payment_method,
    CAST(trunc(qty) AS INTEGER) AS quantity,
    CAST(trunc(cart_size) AS INTEGER) AS cart_size,
    CAST(CAST(amount_usd AS VARCHAR) AS DECIMAL(10, 2)) AS amount_usd,
    CAST(CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(20, 8)) * 0.01 AS DECIMAL(5, 4)) AS discount_percentage
FROM raw_events
WHERE event_id IS NOT NULL
