-- 100 x catalogue / (full + 0.001) per type and window; 0.0 without catalogue events in the window.
WITH CAT AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.sku_id IN (SELECT sku_id FROM products) AND a.user_id IN (SELECT user_id FROM shoppers)), FULLEV AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.user_id IN (SELECT user_id FROM CAT)),
c AS (SELECT user_id
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS c_browse_all
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS c_cart_all
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS c_remove_all
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS c_buy_all
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS c_follow_all
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS c_click_all
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS c_total_all
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS c_browse_30d
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS c_cart_30d
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS c_remove_30d
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS c_buy_30d
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS c_follow_30d
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS c_click_30d
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS c_total_30d
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS c_browse_5d
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS c_cart_5d
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS c_remove_5d
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS c_buy_5d
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS c_follow_5d
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS c_click_5d
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS c_total_5d
  FROM CAT GROUP BY user_id),
f AS (SELECT user_id
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS f_browse_all
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS f_cart_all
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS f_remove_all
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS f_buy_all
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS f_follow_all
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS f_click_all
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS f_total_all
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS f_browse_30d
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS f_cart_30d
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS f_remove_30d
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS f_buy_30d
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS f_follow_30d
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS f_click_30d
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS f_total_30d
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS f_browse_5d
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS f_cart_5d
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS f_remove_5d
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS f_buy_5d
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS f_follow_5d
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS f_click_5d
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS f_total_5d
  FROM FULLEV GROUP BY user_id)
SELECT user_id
  , CASE WHEN c_total_all > 0 THEN 100.0 * c_browse_all / (f_browse_all + 1e-3) ELSE 0.0 END AS share_browse_all
  , CASE WHEN c_total_all > 0 THEN 100.0 * c_cart_all / (f_cart_all + 1e-3) ELSE 0.0 END AS share_cart_all
  , CASE WHEN c_total_all > 0 THEN 100.0 * c_remove_all / (f_remove_all + 1e-3) ELSE 0.0 END AS share_remove_all
  , CASE WHEN c_total_all > 0 THEN 100.0 * c_buy_all / (f_buy_all + 1e-3) ELSE 0.0 END AS share_buy_all
  , CASE WHEN c_total_all > 0 THEN 100.0 * c_follow_all / (f_follow_all + 1e-3) ELSE 0.0 END AS share_follow_all
  , CASE WHEN c_total_all > 0 THEN 100.0 * c_click_all / (f_click_all + 1e-3) ELSE 0.0 END AS share_click_all
  , CASE WHEN c_total_all > 0 THEN 100.0 * c_total_all / (f_total_all + 1e-3) ELSE 0.0 END AS share_total_all
  , CASE WHEN c_total_30d > 0 THEN 100.0 * c_browse_30d / (f_browse_30d + 1e-3) ELSE 0.0 END AS share_browse_30d
  , CASE WHEN c_total_30d > 0 THEN 100.0 * c_cart_30d / (f_cart_30d + 1e-3) ELSE 0.0 END AS share_cart_30d
  , CASE WHEN c_total_30d > 0 THEN 100.0 * c_remove_30d / (f_remove_30d + 1e-3) ELSE 0.0 END AS share_remove_30d
  , CASE WHEN c_total_30d > 0 THEN 100.0 * c_buy_30d / (f_buy_30d + 1e-3) ELSE 0.0 END AS share_buy_30d
  , CASE WHEN c_total_30d > 0 THEN 100.0 * c_follow_30d / (f_follow_30d + 1e-3) ELSE 0.0 END AS share_follow_30d
  , CASE WHEN c_total_30d > 0 THEN 100.0 * c_click_30d / (f_click_30d + 1e-3) ELSE 0.0 END AS share_click_30d
  , CASE WHEN c_total_30d > 0 THEN 100.0 * c_total_30d / (f_total_30d + 1e-3) ELSE 0.0 END AS share_total_30d
  , CASE WHEN c_total_5d > 0 THEN 100.0 * c_browse_5d / (f_browse_5d + 1e-3) ELSE 0.0 END AS share_browse_5d
  , CASE WHEN c_total_5d > 0 THEN 100.0 * c_cart_5d / (f_cart_5d + 1e-3) ELSE 0.0 END AS share_cart_5d
  , CASE WHEN c_total_5d > 0 THEN 100.0 * c_remove_5d / (f_remove_5d + 1e-3) ELSE 0.0 END AS share_remove_5d
  , CASE WHEN c_total_5d > 0 THEN 100.0 * c_click_5d / (f_click_5d + 1e-3) ELSE 0.0 END AS share_click_5d
FROM c JOIN f USING (user_id)
