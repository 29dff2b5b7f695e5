-- Rank fraction (rows at or below the value / rows) of each 7-day type count.
WITH b AS (
  SELECT user_id,
    count(*) FILTER (WHERE type = 1) AS n_browse, count(*) FILTER (WHERE type = 2) AS n_cart,
    count(*) FILTER (WHERE type = 3) AS n_remove, count(*) FILTER (WHERE type = 4) AS n_buy,
    count(*) FILTER (WHERE type = 5) AS n_follow, count(*) FILTER (WHERE type = 6) AS n_click
  FROM actions WHERE time >= TIMESTAMP '2016-04-04' AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
)
SELECT user_id,
  cume_dist() OVER (ORDER BY n_browse) AS pct_browse, cume_dist() OVER (ORDER BY n_cart) AS pct_cart,
  cume_dist() OVER (ORDER BY n_remove) AS pct_remove, cume_dist() OVER (ORDER BY n_buy) AS pct_buy,
  cume_dist() OVER (ORDER BY n_follow) AS pct_follow, cume_dist() OVER (ORDER BY n_click) AS pct_click
FROM b
