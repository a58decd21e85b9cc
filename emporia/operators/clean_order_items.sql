-- stg_order_items: lines with an order id; identical cleaned lines collapse.
SELECT DISTINCT
    CAST(order_id AS BIGINT) AS order_id,
    CAST(product_id AS BIGINT) AS product_id,
    CAST(trunc(quantity) AS INTEGER) AS quantity,
    CAST(CAST(unit_price_usd AS VARCHAR) AS DECIMAL(10, 2)) AS unit_price_usd,
    CAST(CAST(line_total_usd AS VARCHAR) AS DECIMAL(10, 2)) AS line_total_usd
FROM raw_order_items
WHERE order_id IS NOT NULL
