-- Per type, events at that type's newest age over the history.
WITH a AS (SELECT sku_id, type, CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) AS age FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'),
m AS (SELECT sku_id, type, min(age) AS m FROM a GROUP BY sku_id, type),
c AS (SELECT a.sku_id, a.type, count(*) AS n FROM a JOIN m ON a.sku_id = m.sku_id AND a.type = m.type AND a.age = m.m GROUP BY a.sku_id, a.type)
SELECT sku_id
  , coalesce(max(n) FILTER (WHERE type = 1), 0) AS last_browse
  , coalesce(max(n) FILTER (WHERE type = 2), 0) AS last_cart
  , coalesce(max(n) FILTER (WHERE type = 3), 0) AS last_remove
  , coalesce(max(n) FILTER (WHERE type = 4), 0) AS last_buy
  , coalesce(max(n) FILTER (WHERE type = 5), 0) AS last_follow
  , coalesce(max(n) FILTER (WHERE type = 6), 0) AS last_click
FROM (SELECT DISTINCT sku_id FROM a) u LEFT JOIN c USING (sku_id) GROUP BY sku_id
