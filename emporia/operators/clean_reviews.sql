-- stg_reviews: reviews with an id, ratings as given, text trimmed.
SELECT DISTINCT
    CAST(review_id AS BIGINT) AS review_id,
    CAST(order_id AS BIGINT) AS order_id,
    CAST(product_id AS BIGINT) AS product_id,
    CAST(rating AS INTEGER) AS review_rating,
    trim(review_text, ' ') AS review_text,
    timezone('UTC', review_time) AS reviewed_at
FROM raw_reviews
WHERE review_id IS NOT NULL
