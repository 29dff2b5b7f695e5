-- Pair share of its user's and its item's events per type over the history.
WITH e AS (SELECT user_id, sku_id, type FROM actions WHERE type IN (1, 2, 4, 5) AND time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'),
p AS (SELECT user_id, sku_id, type, count(*) AS n FROM e GROUP BY ALL),
u AS (SELECT user_id, type, count(*) AS n FROM e GROUP BY ALL),
i AS (SELECT sku_id, type, count(*) AS n FROM e GROUP BY ALL),
s AS (SELECT p.user_id, p.sku_id, p.type, CAST(p.n AS DOUBLE) / u.n AS ou, CAST(p.n AS DOUBLE) / i.n AS oi
      FROM p JOIN u ON p.user_id = u.user_id AND p.type = u.type JOIN i ON p.sku_id = i.sku_id AND p.type = i.type)
SELECT user_id, sku_id
  , max(ou) FILTER (WHERE type = 1) AS of_user_browse, max(oi) FILTER (WHERE type = 1) AS of_item_browse
  , max(ou) FILTER (WHERE type = 2) AS of_user_cart, max(oi) FILTER (WHERE type = 2) AS of_item_cart
  , max(ou) FILTER (WHERE type = 4) AS of_user_buy, max(oi) FILTER (WHERE type = 4) AS of_item_buy
  , max(ou) FILTER (WHERE type = 5) AS of_user_follow, max(oi) FILTER (WHERE type = 5) AS of_item_follow
FROM s GROUP BY user_id, sku_id
