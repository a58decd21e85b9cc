-- facts_orders: orders x their lines x reviews of the order (review fan-out included).
-- uses: stg_orders, stg_order_items, stg_reviews
SELECT
    o.order_id, o.customer_id, i.product_id, o.ordered_at, i.quantity, i.unit_price_usd,
    CAST(CAST(i.quantity AS DECIMAL(10, 0)) * i.unit_price_usd AS DECIMAL(10, 2)) AS calculated_line_total_usd,
    o.amount_before_discount_usd, o.amount_after_discount_usd, o.discount_percentage,
    r.review_rating
FROM stg_orders o
LEFT JOIN stg_order_items i ON o.order_id = i.order_id
LEFT JOIN stg_reviews r ON o.order_id = r.order_id
