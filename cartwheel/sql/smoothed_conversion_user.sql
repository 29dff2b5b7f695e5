-- Smoothed purchase conversion on catalogue events before 2016-04-11.
WITH CAT AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.sku_id IN (SELECT sku_id FROM products) AND a.user_id IN (SELECT user_id FROM shoppers)),
c AS (SELECT user_id, count(*) FILTER (WHERE type = 1) AS c1, count(*) FILTER (WHERE type = 2) AS c2,
  count(*) FILTER (WHERE type = 3) AS c3, count(*) FILTER (WHERE type = 4) AS c4,
  count(*) FILTER (WHERE type = 5) AS c5, count(*) FILTER (WHERE type = 6) AS c6 FROM CAT GROUP BY user_id)
SELECT user_id,
  100.0 * c4 / (c1 + 1e-3) AS buy_browse, 100.0 * c4 / (c2 + 1e-3) AS buy_cart,
  100.0 * c4 / (c6 + 1e-3) AS buy_click, 100.0 * c4 / (c5 + 1e-3) AS buy_follow,
  100.0 * c3 / (c2 + 1e-3) AS remove_cart
FROM c
