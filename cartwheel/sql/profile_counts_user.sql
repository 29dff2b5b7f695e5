-- Catalogue counts per window and full-log counts for 30 and 5 days.
WITH CAT AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.sku_id IN (SELECT sku_id FROM products) AND a.user_id IN (SELECT user_id FROM shoppers)), FULLEV AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.user_id IN (SELECT user_id FROM CAT)),
c AS (SELECT user_id
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS cat_browse_all
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS cat_cart_all
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS cat_remove_all
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS cat_buy_all
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS cat_follow_all
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS cat_click_all
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 100000 DAY) AS cat_total_all
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS cat_browse_30d
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS cat_cart_30d
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS cat_remove_30d
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS cat_buy_30d
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS cat_follow_30d
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS cat_click_30d
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY) AS cat_total_30d
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS cat_browse_5d
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS cat_cart_5d
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS cat_remove_5d
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS cat_buy_5d
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS cat_follow_5d
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS cat_click_5d
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 5 DAY) AS cat_total_5d
  , count(*) FILTER (WHERE type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS cat_browse_1d
  , count(*) FILTER (WHERE type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS cat_cart_1d
  , count(*) FILTER (WHERE type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS cat_remove_1d
  , count(*) FILTER (WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS cat_buy_1d
  , count(*) FILTER (WHERE type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS cat_follow_1d
  , count(*) FILTER (WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS cat_click_1d
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS cat_total_1d
  , count(*) FILTER (WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY) AS cat_total_3d
  FROM CAT GROUP BY user_id),
f AS (SELECT user_id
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
SELECT c.*
  , CASE WHEN c.cat_total_30d > 0 THEN f.f_browse_30d ELSE 0 END AS full_browse_30d
  , CASE WHEN c.cat_total_30d > 0 THEN f.f_cart_30d ELSE 0 END AS full_cart_30d
  , CASE WHEN c.cat_total_30d > 0 THEN f.f_remove_30d ELSE 0 END AS full_remove_30d
  , CASE WHEN c.cat_total_30d > 0 THEN f.f_buy_30d ELSE 0 END AS full_buy_30d
  , CASE WHEN c.cat_total_30d > 0 THEN f.f_follow_30d ELSE 0 END AS full_follow_30d
  , CASE WHEN c.cat_total_30d > 0 THEN f.f_click_30d ELSE 0 END AS full_click_30d
  , CASE WHEN c.cat_total_30d > 0 THEN f.f_total_30d ELSE 0 END AS full_total_30d
  , CASE WHEN c.cat_total_5d > 0 THEN f.f_browse_5d ELSE 0 END AS full_browse_5d
  , CASE WHEN c.cat_total_5d > 0 THEN f.f_cart_5d ELSE 0 END AS full_cart_5d
  , CASE WHEN c.cat_total_5d > 0 THEN f.f_remove_5d ELSE 0 END AS full_remove_5d
  , CASE WHEN c.cat_total_5d > 0 THEN f.f_buy_5d ELSE 0 END AS full_buy_5d
  , CASE WHEN c.cat_total_5d > 0 THEN f.f_follow_5d ELSE 0 END AS full_follow_5d
  , CASE WHEN c.cat_total_5d > 0 THEN f.f_click_5d ELSE 0 END AS full_click_5d
  , CASE WHEN c.cat_total_5d > 0 THEN f.f_total_5d ELSE 0 END AS full_total_5d
FROM c JOIN f USING (user_id)
