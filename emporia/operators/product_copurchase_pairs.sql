-- product_copurchase_pairs: product pairs sharing at least two orders, with confidence and lift.
-- uses: stg_order_items
WITH b AS (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
per AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS t
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT p.a AS product_a, p.b AS product_b, CAST(p.t AS BIGINT) AS orders_together,
       CAST(p.t AS DOUBLE) / pa.k AS confidence_a_to_b,
       CAST(p.t AS DOUBLE) / pb.k AS confidence_b_to_a,
       CAST(p.t AS DOUBLE) * n.n / (pa.k * pb.k) AS lift
FROM pairs p JOIN per pa ON p.a = pa.product_id JOIN per pb ON p.b = pb.product_id, n
