-- customer_identity_clusters: connected components of customer ids sharing a normalised email.
-- uses: stg_customers
WITH RECURSIVE
nodes AS (SELECT DISTINCT customer_id FROM stg_customers WHERE customer_id IS NOT NULL),
mail AS (SELECT DISTINCT customer_id, email FROM stg_customers
         WHERE customer_id IS NOT NULL AND email IS NOT NULL AND email <> ''),
edges AS (SELECT a.customer_id AS a, b.customer_id AS b FROM mail a JOIN mail b ON a.email = b.email),
reach(a, b) AS (
    SELECT customer_id, customer_id FROM nodes
    UNION
    SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
)
SELECT a AS customer_id, min(b) AS cluster_id, CAST(count(DISTINCT b) AS BIGINT) AS cluster_size
FROM reach GROUP BY a
