-- 0/1 per type for pairs active in the last 3 days.
SELECT user_id, sku_id,
  CAST(count(*) FILTER (WHERE type = 1) > 0 AS INTEGER) AS f_browse,
  CAST(count(*) FILTER (WHERE type = 2) > 0 AS INTEGER) AS f_cart,
  CAST(count(*) FILTER (WHERE type = 3) > 0 AS INTEGER) AS f_remove,
  CAST(count(*) FILTER (WHERE type = 4) > 0 AS INTEGER) AS f_buy,
  CAST(count(*) FILTER (WHERE type = 5) > 0 AS INTEGER) AS f_follow,
  CAST(count(*) FILTER (WHERE type = 6) > 0 AS INTEGER) AS f_click
FROM actions
WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY AND time < TIMESTAMP '2016-04-11'
GROUP BY user_id, sku_id
