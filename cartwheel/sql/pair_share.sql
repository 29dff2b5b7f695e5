-- Pair share of its user's and its item's events over F.
WITH p AS (SELECT user_id, sku_id, count(*) AS n FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11' GROUP BY ALL)
SELECT user_id, sku_id,
  CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY user_id) AS of_user,
  CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY sku_id) AS of_item
FROM p
