-- Per user: mean and max over touched pairs of pair counts, all time and 5 days.
WITH CAT AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.sku_id IN (SELECT sku_id FROM products) AND a.user_id IN (SELECT user_id FROM shoppers)),
p AS (SELECT user_id, sku_id
  , count(*) FILTER (WHERE type = 1) AS a_browse, count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-06') AS r_browse
  , count(*) FILTER (WHERE type = 2) AS a_cart, count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-06') AS r_cart
  , count(*) FILTER (WHERE type = 3) AS a_remove, count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-06') AS r_remove
  , count(*) FILTER (WHERE type = 4) AS a_buy, count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-06') AS r_buy
  , count(*) FILTER (WHERE type = 5) AS a_follow, count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-06') AS r_follow
  , count(*) FILTER (WHERE type = 6) AS a_click, count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-06') AS r_click
  , count(*) AS a_total, count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-06') AS r_total FROM CAT GROUP BY user_id, sku_id)
SELECT user_id
  , avg(a_browse)::DOUBLE AS all_mean_browse
  , avg(a_cart)::DOUBLE AS all_mean_cart
  , avg(a_remove)::DOUBLE AS all_mean_remove
  , avg(a_buy)::DOUBLE AS all_mean_buy
  , avg(a_follow)::DOUBLE AS all_mean_follow
  , avg(a_click)::DOUBLE AS all_mean_click
  , avg(a_total)::DOUBLE AS all_mean_total
  , max(a_browse)::DOUBLE AS all_max_browse
  , max(a_cart)::DOUBLE AS all_max_cart
  , max(a_follow)::DOUBLE AS all_max_follow
  , max(a_click)::DOUBLE AS all_max_click
  , max(a_total)::DOUBLE AS all_max_total
  , coalesce(avg(r_browse) FILTER (WHERE r_total > 0), 0.0)::DOUBLE AS "5d_mean_browse"
  , coalesce(avg(r_cart) FILTER (WHERE r_total > 0), 0.0)::DOUBLE AS "5d_mean_cart"
  , coalesce(avg(r_remove) FILTER (WHERE r_total > 0), 0.0)::DOUBLE AS "5d_mean_remove"
  , coalesce(avg(r_buy) FILTER (WHERE r_total > 0), 0.0)::DOUBLE AS "5d_mean_buy"
  , coalesce(avg(r_follow) FILTER (WHERE r_total > 0), 0.0)::DOUBLE AS "5d_mean_follow"
  , coalesce(avg(r_click) FILTER (WHERE r_total > 0), 0.0)::DOUBLE AS "5d_mean_click"
  , coalesce(avg(r_total) FILTER (WHERE r_total > 0), 0.0)::DOUBLE AS "5d_mean_total"
  , coalesce(max(r_browse) FILTER (WHERE r_total > 0), 0)::DOUBLE AS "5d_max_browse"
  , coalesce(max(r_cart) FILTER (WHERE r_total > 0), 0)::DOUBLE AS "5d_max_cart"
  , coalesce(max(r_remove) FILTER (WHERE r_total > 0), 0)::DOUBLE AS "5d_max_remove"
  , coalesce(max(r_buy) FILTER (WHERE r_total > 0), 0)::DOUBLE AS "5d_max_buy"
  , coalesce(max(r_follow) FILTER (WHERE r_total > 0), 0)::DOUBLE AS "5d_max_follow"
  , coalesce(max(r_click) FILTER (WHERE r_total > 0), 0)::DOUBLE AS "5d_max_click"
  , coalesce(max(r_total) FILTER (WHERE r_total > 0), 0)::DOUBLE AS "5d_max_total"
FROM p GROUP BY user_id
