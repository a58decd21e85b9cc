-- product_engagement: views, cart additions and removals, sessions and view-to-cart ratio per product.
-- uses: stg_events
WITH g AS (
    SELECT product_id,
           count(*) FILTER (WHERE event_type = 'page_view') AS views,
           count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
           count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
           count(DISTINCT session_id) AS sessions
    FROM stg_events WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, CAST(views AS BIGINT) AS views, CAST(adds AS BIGINT) AS cart_adds,
       CAST(removes AS BIGINT) AS cart_removes, CAST(sessions AS BIGINT) AS sessions,
       CASE WHEN views > 0 THEN CAST(adds AS DOUBLE) / views END AS view_to_cart
FROM g
