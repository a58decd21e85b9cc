-- payment_method_mix: orders and net revenue per (country, payment method) and the share of the country.
-- uses: stg_orders
WITH g AS (
    SELECT purchase_country, payment_method, count(DISTINCT order_id) AS orders,
           CAST(sum(amount_after_discount_usd) AS DECIMAL(20, 2)) AS net_usd
    FROM stg_orders GROUP BY 1, 2
),
c AS (SELECT purchase_country, count(DISTINCT order_id) AS n FROM stg_orders GROUP BY 1)
SELECT g.purchase_country, g.payment_method, CAST(g.orders AS BIGINT) AS orders, g.net_usd,
       CAST(g.orders AS DOUBLE) / c.n AS share
FROM g JOIN c ON g.purchase_country IS NOT DISTINCT FROM c.purchase_country
