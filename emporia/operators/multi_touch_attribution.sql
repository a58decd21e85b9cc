-- multi_touch_attribution: orders and revenue shared equally by all earlier sessions of the customer.
-- uses: stg_orders, stg_sessions
WITH o AS (
    SELECT *, row_number() OVER () AS row_id FROM stg_orders
), pairs AS (
    SELECT o.row_id, coalesce(o.amount_after_discount_usd, 0) AS amount, s.traffic_source,
           count(*) OVER (PARTITION BY o.row_id) AS touches
    FROM o LEFT JOIN stg_sessions s ON s.customer_id = o.customer_id AND s.traffic_source IS NOT NULL
                                   AND s.session_started_at < o.ordered_at
)
SELECT p.traffic_source,
       CASE WHEN p.traffic_source IS NULL THEN 'Unattributed'
            WHEN p.traffic_source IN ('facebook', 'instagram', 'tiktok', 'twitter', 'social') THEN 'Paid Social'
            WHEN p.traffic_source IN ('google', 'bing', 'cpc', 'paid') THEN 'Paid Search'
            WHEN p.traffic_source IN ('newsletter', 'email', 'promo_email') THEN 'Email Marketing'
            WHEN p.traffic_source IN ('organic', 'direct', 'search') THEN 'Organic/Inbound'
            ELSE 'Referral/Other' END AS channel_type,
       count(DISTINCT row_id) AS touched_orders, sum(1.0::DOUBLE / touches) AS order_credit,
       sum(amount::DOUBLE / touches) AS revenue_credit_usd
FROM pairs p GROUP BY 1
