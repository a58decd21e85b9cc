-- stg_orders: orders with an id, text normalised, money in cents, percent as a fraction.
SELECT DISTINCT
    CAST(order_id AS BIGINT) AS order_id,
    CAST(customer_id AS BIGINT) AS customer_id,
    timezone('UTC', order_time) AS ordered_at,
    lower(trim(payment_method, ' ')) AS payment_method,
    lower(trim(country, ' ')) AS purchase_country,
    lower(trim(device, ' ')) AS device_type,
    lower(trim(source, ' ')) AS acquisition_channel,
    CAST(CAST(subtotal_usd AS VARCHAR) AS DECIMAL(10, 2)) AS amount_before_discount_usd,
    CAST(CAST(total_usd AS VARCHAR) AS DECIMAL(10, 2)) AS amount_after_discount_usd,
    CAST(CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(20, 8)) * 0.01 AS DECIMAL(5, 4)) AS discount_percentage
FROM raw_orders
WHERE order_id IS NOT NULL
