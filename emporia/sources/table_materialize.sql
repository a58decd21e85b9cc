-- table_materialize: the products table read back after it is written, unchanged.
SELECT product_id, category, name, price_usd, cost_usd, margin_usd FROM raw_products
