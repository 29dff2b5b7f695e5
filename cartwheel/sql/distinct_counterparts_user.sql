-- Distinct counterparts per type over the last 30 days.
SELECT user_id,
  count(DISTINCT CASE WHEN type = 1 THEN sku_id END) AS d_browse,
  count(DISTINCT CASE WHEN type = 2 THEN sku_id END) AS d_cart,
  count(DISTINCT CASE WHEN type = 4 THEN sku_id END) AS d_buy,
  count(DISTINCT CASE WHEN type = 5 THEN sku_id END) AS d_follow,
  count(DISTINCT CASE WHEN type = 6 THEN sku_id END) AS d_click
FROM actions
WHERE type IN (1, 2, 4, 5, 6)
  AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY AND time < TIMESTAMP '2016-04-11'
GROUP BY user_id
