-- 5-day / all-time catalogue activity, and 1-day counts minus hourly rates.
WITH CAT AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.sku_id IN (SELECT sku_id FROM products) AND a.user_id IN (SELECT user_id FROM shoppers)),
s AS (SELECT user_id, date_diff('second', min(time), max(time)) / 3600.0 AS span, count(*) AS c_total_all,
  count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-06') AS c_total_5d
  , count(*) FILTER (WHERE type = 1) AS c_browse, count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-10') AS d_browse
  , count(*) FILTER (WHERE type = 2) AS c_cart, count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-10') AS d_cart
  , count(*) FILTER (WHERE type = 3) AS c_remove, count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-10') AS d_remove
  , count(*) FILTER (WHERE type = 4) AS c_buy, count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-10') AS d_buy
  , count(*) FILTER (WHERE type = 5) AS c_follow, count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-10') AS d_follow
  , count(*) FILTER (WHERE type = 6) AS c_click, count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-10') AS d_click
  , count(*) AS c_total, count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-10') AS d_total FROM CAT GROUP BY user_id)
SELECT user_id, c_total_5d / (c_total_all + 1e-3) AS momentum
  , d_browse - c_browse / (span + 1e-3) AS diff_browse
  , d_cart - c_cart / (span + 1e-3) AS diff_cart
  , d_remove - c_remove / (span + 1e-3) AS diff_remove
  , d_buy - c_buy / (span + 1e-3) AS diff_buy
  , d_follow - c_follow / (span + 1e-3) AS diff_follow
  , d_click - c_click / (span + 1e-3) AS diff_click
  , d_total - c_total / (span + 1e-3) AS diff_total
FROM s
