-- product_purchase_funnel: sessions per product that view it, cart it and check out with it, in that order.
-- uses: stg_events
WITH e AS (
    SELECT session_id AS s, product_id AS p, event_type AS t, event_at AS at FROM stg_events
    WHERE session_id IS NOT NULL AND event_at IS NOT NULL
), carted AS (
    SELECT DISTINCT c.s, c.p, c.at FROM e c JOIN e v
    ON v.s = c.s AND v.p = c.p AND v.t = 'page_view' AND c.t = 'add_to_cart' AND c.at BETWEEN v.at AND v.at + INTERVAL 30 MINUTE
), kept AS (
    SELECT c.s, c.p, c.at, k.at AS paid FROM carted c JOIN e k
    ON k.s = c.s AND k.t = 'checkout' AND k.at BETWEEN c.at AND c.at + INTERVAL 30 MINUTE
), bought AS (
    SELECT DISTINCT s, p FROM kept k WHERE NOT EXISTS (
        SELECT 1 FROM e r WHERE r.s = k.s AND r.p = k.p AND r.t = 'remove_from_cart' AND r.at BETWEEN k.at AND k.paid)
), viewed AS (SELECT DISTINCT s, p FROM e WHERE t = 'page_view' AND p IS NOT NULL)
SELECT v.p AS product_id, count(*) AS viewed_sessions, count(c.p) AS carted_sessions, count(b.p) AS checkout_sessions,
       count(c.p) / count(*) AS cart_rate, count(b.p) / count(*) AS checkout_rate
FROM viewed v LEFT JOIN (SELECT DISTINCT s, p FROM carted) c USING (s, p) LEFT JOIN bought b USING (s, p) GROUP BY v.p
