-- Events by type on all items and on catalogue items over the last 14 days, and their ratio.
WITH ev AS (
  SELECT a.user_id, a.type, a.sku_id IN (SELECT sku_id FROM products) AS is_cat
  FROM actions a
  WHERE a.time >= TIMESTAMP '2016-04-11' - INTERVAL 14 DAY AND a.time < TIMESTAMP '2016-04-11'
), u AS (
  SELECT user_id
  , count(*) FILTER (WHERE type = 1) AS all_browse
  , count(*) FILTER (WHERE type = 2) AS all_cart
  , count(*) FILTER (WHERE type = 3) AS all_remove
  , count(*) FILTER (WHERE type = 4) AS all_buy
  , count(*) FILTER (WHERE type = 5) AS all_follow
  , count(*) FILTER (WHERE type = 6) AS all_click
  , CASE WHEN count(*) FILTER (WHERE is_cat) > 0 THEN count(*) FILTER (WHERE is_cat AND type = 1) END AS cat_browse
  , CASE WHEN count(*) FILTER (WHERE is_cat) > 0 THEN count(*) FILTER (WHERE is_cat AND type = 2) END AS cat_cart
  , CASE WHEN count(*) FILTER (WHERE is_cat) > 0 THEN count(*) FILTER (WHERE is_cat AND type = 3) END AS cat_remove
  , CASE WHEN count(*) FILTER (WHERE is_cat) > 0 THEN count(*) FILTER (WHERE is_cat AND type = 4) END AS cat_buy
  , CASE WHEN count(*) FILTER (WHERE is_cat) > 0 THEN count(*) FILTER (WHERE is_cat AND type = 5) END AS cat_follow
  , CASE WHEN count(*) FILTER (WHERE is_cat) > 0 THEN count(*) FILTER (WHERE is_cat AND type = 6) END AS cat_click
  FROM ev GROUP BY user_id
)
SELECT *
  , CAST(cat_browse AS DOUBLE) / nullif(all_browse, 0) AS ratio_browse
  , CAST(cat_cart AS DOUBLE) / nullif(all_cart, 0) AS ratio_cart
  , CAST(cat_remove AS DOUBLE) / nullif(all_remove, 0) AS ratio_remove
  , CAST(cat_buy AS DOUBLE) / nullif(all_buy, 0) AS ratio_buy
  , CAST(cat_follow AS DOUBLE) / nullif(all_follow, 0) AS ratio_follow
  , CAST(cat_click AS DOUBLE) / nullif(all_click, 0) AS ratio_click
FROM u
