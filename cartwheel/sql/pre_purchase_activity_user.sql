-- Pair events in the 3 calendar days before each purchase in F; min, max, mean per user.
WITH b AS (SELECT user_id, sku_id, CAST(time AS DATE) AS d FROM actions WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11'),
m AS (SELECT b.user_id, b.sku_id, a.type FROM b JOIN actions a ON a.user_id = b.user_id AND a.sku_id = b.sku_id
      AND CAST(a.time AS DATE) >= b.d - INTERVAL 3 DAY AND CAST(a.time AS DATE) < b.d),
p AS (SELECT user_id, sku_id
  , count(*) FILTER (WHERE type = 1) AS s_browse
  , count(*) FILTER (WHERE type = 2) AS s_cart
  , count(*) FILTER (WHERE type = 3) AS s_remove
  , count(*) FILTER (WHERE type = 4) AS s_buy
  , count(*) FILTER (WHERE type = 5) AS s_follow
  , count(*) FILTER (WHERE type = 6) AS s_click
  FROM m GROUP BY user_id, sku_id)
SELECT user_id
  , min(s_browse) AS min_browse
  , min(s_cart) AS min_cart
  , min(s_remove) AS min_remove
  , min(s_buy) AS min_buy
  , min(s_follow) AS min_follow
  , min(s_click) AS min_click
  , max(s_browse) AS max_browse
  , max(s_cart) AS max_cart
  , max(s_remove) AS max_remove
  , max(s_buy) AS max_buy
  , max(s_follow) AS max_follow
  , max(s_click) AS max_click
  , avg(s_browse)::DOUBLE AS mean_browse
  , avg(s_cart)::DOUBLE AS mean_cart
  , avg(s_remove)::DOUBLE AS mean_remove
  , avg(s_buy)::DOUBLE AS mean_buy
  , avg(s_follow)::DOUBLE AS mean_follow
  , avg(s_click)::DOUBLE AS mean_click
FROM p GROUP BY user_id
