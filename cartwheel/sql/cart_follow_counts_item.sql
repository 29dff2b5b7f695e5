-- Cart adds and follows over the last 7 days, overall and in category 8.
SELECT sku_id,
  count(*) FILTER (WHERE type = 2) AS carts,
  count(*) FILTER (WHERE type = 2 AND cate = 8) AS carts_target,
  count(*) FILTER (WHERE type = 5) AS follows,
  count(*) FILTER (WHERE type = 5 AND cate = 8) AS follows_target
FROM actions
WHERE type IN (2, 5) AND time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-11'
GROUP BY sku_id
