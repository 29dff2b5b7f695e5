WITH seen AS (
    SELECT DISTINCT user_id, sku_id FROM actions
    WHERE time >= TIMESTAMP '2016-03-10' AND time < TIMESTAMP '2016-04-11' AND sku_id IN (SELECT sku_id FROM products)
), audience AS (
    SELECT sku_id, count(*) AS users FROM seen GROUP BY sku_id
), shared AS (
    SELECT a.sku_id, b.sku_id AS related_sku_id, count(*) AS shared_users
    FROM seen a JOIN seen b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.sku_id <> b.sku_id GROUP BY ALL
), scored AS (
    SELECT s.*, shared_users / (a.users + b.users - shared_users) AS similarity
    FROM shared s JOIN audience a ON a.sku_id = s.sku_id JOIN audience b ON b.sku_id = s.related_sku_id
)
SELECT sku_id, rank, related_sku_id, shared_users, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY similarity DESC, related_sku_id) AS rank FROM scored
) WHERE rank <= 10
