-- Events per type in each of the six newest 3-day buckets of F; NULL for an empty bucket.
WITH b AS (SELECT sku_id, type, floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 3) AS b FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11')
SELECT sku_id
  , CASE WHEN count(*) FILTER (WHERE b = 0) > 0 THEN count(*) FILTER (WHERE b = 0 AND type = 1) END AS b0_browse
  , CASE WHEN count(*) FILTER (WHERE b = 0) > 0 THEN count(*) FILTER (WHERE b = 0 AND type = 2) END AS b0_cart
  , CASE WHEN count(*) FILTER (WHERE b = 0) > 0 THEN count(*) FILTER (WHERE b = 0 AND type = 3) END AS b0_remove
  , CASE WHEN count(*) FILTER (WHERE b = 0) > 0 THEN count(*) FILTER (WHERE b = 0 AND type = 4) END AS b0_buy
  , CASE WHEN count(*) FILTER (WHERE b = 0) > 0 THEN count(*) FILTER (WHERE b = 0 AND type = 5) END AS b0_follow
  , CASE WHEN count(*) FILTER (WHERE b = 0) > 0 THEN count(*) FILTER (WHERE b = 0 AND type = 6) END AS b0_click
  , CASE WHEN count(*) FILTER (WHERE b = 1) > 0 THEN count(*) FILTER (WHERE b = 1 AND type = 1) END AS b1_browse
  , CASE WHEN count(*) FILTER (WHERE b = 1) > 0 THEN count(*) FILTER (WHERE b = 1 AND type = 2) END AS b1_cart
  , CASE WHEN count(*) FILTER (WHERE b = 1) > 0 THEN count(*) FILTER (WHERE b = 1 AND type = 3) END AS b1_remove
  , CASE WHEN count(*) FILTER (WHERE b = 1) > 0 THEN count(*) FILTER (WHERE b = 1 AND type = 4) END AS b1_buy
  , CASE WHEN count(*) FILTER (WHERE b = 1) > 0 THEN count(*) FILTER (WHERE b = 1 AND type = 5) END AS b1_follow
  , CASE WHEN count(*) FILTER (WHERE b = 1) > 0 THEN count(*) FILTER (WHERE b = 1 AND type = 6) END AS b1_click
  , CASE WHEN count(*) FILTER (WHERE b = 2) > 0 THEN count(*) FILTER (WHERE b = 2 AND type = 1) END AS b2_browse
  , CASE WHEN count(*) FILTER (WHERE b = 2) > 0 THEN count(*) FILTER (WHERE b = 2 AND type = 2) END AS b2_cart
  , CASE WHEN count(*) FILTER (WHERE b = 2) > 0 THEN count(*) FILTER (WHERE b = 2 AND type = 3) END AS b2_remove
  , CASE WHEN count(*) FILTER (WHERE b = 2) > 0 THEN count(*) FILTER (WHERE b = 2 AND type = 4) END AS b2_buy
  , CASE WHEN count(*) FILTER (WHERE b = 2) > 0 THEN count(*) FILTER (WHERE b = 2 AND type = 5) END AS b2_follow
  , CASE WHEN count(*) FILTER (WHERE b = 2) > 0 THEN count(*) FILTER (WHERE b = 2 AND type = 6) END AS b2_click
  , CASE WHEN count(*) FILTER (WHERE b = 3) > 0 THEN count(*) FILTER (WHERE b = 3 AND type = 1) END AS b3_browse
  , CASE WHEN count(*) FILTER (WHERE b = 3) > 0 THEN count(*) FILTER (WHERE b = 3 AND type = 2) END AS b3_cart
  , CASE WHEN count(*) FILTER (WHERE b = 3) > 0 THEN count(*) FILTER (WHERE b = 3 AND type = 3) END AS b3_remove
  , CASE WHEN count(*) FILTER (WHERE b = 3) > 0 THEN count(*) FILTER (WHERE b = 3 AND type = 4) END AS b3_buy
  , CASE WHEN count(*) FILTER (WHERE b = 3) > 0 THEN count(*) FILTER (WHERE b = 3 AND type = 5) END AS b3_follow
  , CASE WHEN count(*) FILTER (WHERE b = 3) > 0 THEN count(*) FILTER (WHERE b = 3 AND type = 6) END AS b3_click
  , CASE WHEN count(*) FILTER (WHERE b = 4) > 0 THEN count(*) FILTER (WHERE b = 4 AND type = 1) END AS b4_browse
  , CASE WHEN count(*) FILTER (WHERE b = 4) > 0 THEN count(*) FILTER (WHERE b = 4 AND type = 2) END AS b4_cart
  , CASE WHEN count(*) FILTER (WHERE b = 4) > 0 THEN count(*) FILTER (WHERE b = 4 AND type = 3) END AS b4_remove
  , CASE WHEN count(*) FILTER (WHERE b = 4) > 0 THEN count(*) FILTER (WHERE b = 4 AND type = 4) END AS b4_buy
  , CASE WHEN count(*) FILTER (WHERE b = 4) > 0 THEN count(*) FILTER (WHERE b = 4 AND type = 5) END AS b4_follow
  , CASE WHEN count(*) FILTER (WHERE b = 4) > 0 THEN count(*) FILTER (WHERE b = 4 AND type = 6) END AS b4_click
  , CASE WHEN count(*) FILTER (WHERE b = 5) > 0 THEN count(*) FILTER (WHERE b = 5 AND type = 1) END AS b5_browse
  , CASE WHEN count(*) FILTER (WHERE b = 5) > 0 THEN count(*) FILTER (WHERE b = 5 AND type = 2) END AS b5_cart
  , CASE WHEN count(*) FILTER (WHERE b = 5) > 0 THEN count(*) FILTER (WHERE b = 5 AND type = 3) END AS b5_remove
  , CASE WHEN count(*) FILTER (WHERE b = 5) > 0 THEN count(*) FILTER (WHERE b = 5 AND type = 4) END AS b5_buy
  , CASE WHEN count(*) FILTER (WHERE b = 5) > 0 THEN count(*) FILTER (WHERE b = 5 AND type = 5) END AS b5_follow
  , CASE WHEN count(*) FILTER (WHERE b = 5) > 0 THEN count(*) FILTER (WHERE b = 5 AND type = 6) END AS b5_click
FROM b WHERE b < 6 GROUP BY sku_id
