-- check_accepted_values: one row per value outside its accepted list, with the rows holding it.
-- uses: stg_reviews, dim_customers, dim_channels, dim_products, facts_user_session
SELECT 'stg_reviews' AS table_name, 'review_rating' AS column_name, CAST(review_rating AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM stg_reviews WHERE review_rating NOT IN (1, 2, 3, 4, 5) GROUP BY review_rating
UNION ALL SELECT 'dim_customers', 'customer_segment', customer_segment, count(*) FROM dim_customers
    WHERE customer_segment NOT IN ('VIP', 'Repeat', 'One-Time', 'Prospect') GROUP BY customer_segment
UNION ALL SELECT 'dim_channels', 'channel_type', channel_type, count(*) FROM dim_channels
    WHERE channel_type NOT IN ('Paid Social', 'Paid Search', 'Email Marketing', 'Organic/Inbound', 'Referral/Other') GROUP BY channel_type
UNION ALL SELECT 'dim_products', 'rating_tier', rating_tier, count(*) FROM dim_products
    WHERE rating_tier NOT IN ('great', 'good', 'poor', 'no review') GROUP BY rating_tier
UNION ALL SELECT 'facts_user_session', 'converted_to_checkout', CAST(converted_to_checkout AS VARCHAR), count(*) FROM facts_user_session
    WHERE converted_to_checkout NOT IN (0, 1) GROUP BY converted_to_checkout
