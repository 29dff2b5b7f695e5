-- Flags per type and look-back n: 1 had the type, 0 active without it, NULL inactive.
WITH ev AS (
  SELECT sku_id, type, date_diff('second', time, TIMESTAMP '2016-04-11') AS secs
  FROM actions
  WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 30 DAY AND time < TIMESTAMP '2016-04-11'
)
SELECT sku_id
  , CASE WHEN count(*) FILTER (WHERE secs <= 1 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 1 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_1d
  , CASE WHEN count(*) FILTER (WHERE secs <= 1 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 1 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_1d
  , CASE WHEN count(*) FILTER (WHERE secs <= 1 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 1 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_1d
  , CASE WHEN count(*) FILTER (WHERE secs <= 1 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 1 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_1d
  , CASE WHEN count(*) FILTER (WHERE secs <= 1 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 1 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_1d
  , CASE WHEN count(*) FILTER (WHERE secs <= 1 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 1 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_1d
  , CASE WHEN count(*) FILTER (WHERE secs <= 2 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 2 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_2d
  , CASE WHEN count(*) FILTER (WHERE secs <= 2 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 2 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_2d
  , CASE WHEN count(*) FILTER (WHERE secs <= 2 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 2 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_2d
  , CASE WHEN count(*) FILTER (WHERE secs <= 2 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 2 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_2d
  , CASE WHEN count(*) FILTER (WHERE secs <= 2 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 2 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_2d
  , CASE WHEN count(*) FILTER (WHERE secs <= 2 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 2 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_2d
  , CASE WHEN count(*) FILTER (WHERE secs <= 3 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 3 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_3d
  , CASE WHEN count(*) FILTER (WHERE secs <= 3 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 3 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_3d
  , CASE WHEN count(*) FILTER (WHERE secs <= 3 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 3 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_3d
  , CASE WHEN count(*) FILTER (WHERE secs <= 3 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 3 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_3d
  , CASE WHEN count(*) FILTER (WHERE secs <= 3 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 3 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_3d
  , CASE WHEN count(*) FILTER (WHERE secs <= 3 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 3 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_3d
  , CASE WHEN count(*) FILTER (WHERE secs <= 4 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 4 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_4d
  , CASE WHEN count(*) FILTER (WHERE secs <= 4 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 4 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_4d
  , CASE WHEN count(*) FILTER (WHERE secs <= 4 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 4 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_4d
  , CASE WHEN count(*) FILTER (WHERE secs <= 4 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 4 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_4d
  , CASE WHEN count(*) FILTER (WHERE secs <= 4 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 4 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_4d
  , CASE WHEN count(*) FILTER (WHERE secs <= 4 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 4 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_4d
  , CASE WHEN count(*) FILTER (WHERE secs <= 5 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 5 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_5d
  , CASE WHEN count(*) FILTER (WHERE secs <= 5 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 5 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_5d
  , CASE WHEN count(*) FILTER (WHERE secs <= 5 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 5 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_5d
  , CASE WHEN count(*) FILTER (WHERE secs <= 5 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 5 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_5d
  , CASE WHEN count(*) FILTER (WHERE secs <= 5 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 5 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_5d
  , CASE WHEN count(*) FILTER (WHERE secs <= 5 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 5 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_5d
  , CASE WHEN count(*) FILTER (WHERE secs <= 6 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 6 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_6d
  , CASE WHEN count(*) FILTER (WHERE secs <= 6 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 6 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_6d
  , CASE WHEN count(*) FILTER (WHERE secs <= 6 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 6 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_6d
  , CASE WHEN count(*) FILTER (WHERE secs <= 6 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 6 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_6d
  , CASE WHEN count(*) FILTER (WHERE secs <= 6 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 6 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_6d
  , CASE WHEN count(*) FILTER (WHERE secs <= 6 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 6 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_6d
  , CASE WHEN count(*) FILTER (WHERE secs <= 7 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 7 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_7d
  , CASE WHEN count(*) FILTER (WHERE secs <= 7 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 7 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_7d
  , CASE WHEN count(*) FILTER (WHERE secs <= 7 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 7 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_7d
  , CASE WHEN count(*) FILTER (WHERE secs <= 7 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 7 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_7d
  , CASE WHEN count(*) FILTER (WHERE secs <= 7 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 7 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_7d
  , CASE WHEN count(*) FILTER (WHERE secs <= 7 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 7 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_7d
  , CASE WHEN count(*) FILTER (WHERE secs <= 15 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 15 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_15d
  , CASE WHEN count(*) FILTER (WHERE secs <= 15 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 15 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_15d
  , CASE WHEN count(*) FILTER (WHERE secs <= 15 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 15 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_15d
  , CASE WHEN count(*) FILTER (WHERE secs <= 15 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 15 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_15d
  , CASE WHEN count(*) FILTER (WHERE secs <= 15 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 15 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_15d
  , CASE WHEN count(*) FILTER (WHERE secs <= 15 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 15 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_15d
  , CASE WHEN count(*) FILTER (WHERE secs <= 30 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 30 * 86400 AND type = 1) > 0 AS INTEGER) END AS f_browse_30d
  , CASE WHEN count(*) FILTER (WHERE secs <= 30 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 30 * 86400 AND type = 2) > 0 AS INTEGER) END AS f_cart_30d
  , CASE WHEN count(*) FILTER (WHERE secs <= 30 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 30 * 86400 AND type = 3) > 0 AS INTEGER) END AS f_remove_30d
  , CASE WHEN count(*) FILTER (WHERE secs <= 30 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 30 * 86400 AND type = 4) > 0 AS INTEGER) END AS f_buy_30d
  , CASE WHEN count(*) FILTER (WHERE secs <= 30 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 30 * 86400 AND type = 5) > 0 AS INTEGER) END AS f_follow_30d
  , CASE WHEN count(*) FILTER (WHERE secs <= 30 * 86400) > 0 THEN CAST(count(*) FILTER (WHERE secs <= 30 * 86400 AND type = 6) > 0 AS INTEGER) END AS f_click_30d
FROM ev GROUP BY sku_id
