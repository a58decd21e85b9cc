-- stg_products: catalogue rows with an id, text trimmed with case kept, money in cents.
SELECT DISTINCT
    CAST(product_id AS BIGINT) AS product_id,
    trim(category, ' ') AS product_category,
    trim(name, ' ') AS product_name,
    CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(10, 2)) AS price_usd,
    CAST(CAST(cost_usd AS VARCHAR) AS DECIMAL(10, 2)) AS cost_usd,
    CAST(CAST(margin_usd AS VARCHAR) AS DECIMAL(10, 2)) AS margin_usd
FROM raw_products
WHERE product_id IS NOT NULL
