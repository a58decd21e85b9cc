-- dim_products: catalogue rows with the unrounded mean rating and a rating tier.
-- uses: stg_products, stg_reviews
WITH ratings AS (
    SELECT product_id, avg(review_rating) AS a
    FROM stg_reviews
    GROUP BY product_id
)
SELECT
    p.product_id, p.product_name, p.product_category,
    p.price_usd AS unit_price,
    CASE
        WHEN r.a >= 4.5 THEN 'great'
        WHEN r.a >= 3.0 AND r.a <= 4.49 THEN 'good'
        WHEN r.a < 3.0 THEN 'poor'
        ELSE 'no review'
    END AS rating_tier,
    CAST(coalesce(r.a, 0.0) AS DOUBLE) AS average_review_rating
FROM stg_products p
LEFT JOIN ratings r ON p.product_id = r.product_id
