-- facts_orders_product_match: each order line with the latest review of its product on its order.
-- uses: stg_orders, stg_order_items, stg_reviews
WITH ranked AS (
    SELECT order_id, product_id, review_rating,
           row_number() OVER (PARTITION BY order_id, product_id
                              ORDER BY reviewed_at DESC NULLS LAST, review_id DESC,
                                       review_rating ASC NULLS LAST) AS rn
    FROM stg_reviews
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    o.order_id, o.customer_id, i.product_id, o.ordered_at, i.quantity, i.unit_price_usd,
    CAST(CAST(i.quantity AS DECIMAL(10, 0)) * i.unit_price_usd AS DECIMAL(10, 2)) AS calculated_line_total_usd,
    o.amount_before_discount_usd, o.amount_after_discount_usd, o.discount_percentage,
    r.review_rating
FROM stg_orders o
LEFT JOIN stg_order_items i ON o.order_id = i.order_id
LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r
       ON i.order_id = r.order_id AND i.product_id = r.product_id
