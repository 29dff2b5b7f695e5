-- Per user: mean and min popularity (all-user catalogue counts) of the catalogue items touched.
WITH CAT AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.sku_id IN (SELECT sku_id FROM products) AND a.user_id IN (SELECT user_id FROM shoppers)),
i AS (SELECT sku_id
  , count(*) FILTER (WHERE type = 1) AS i_browse
  , count(*) FILTER (WHERE type = 2) AS i_cart
  , count(*) FILTER (WHERE type = 3) AS i_remove
  , count(*) FILTER (WHERE type = 4) AS i_buy
  , count(*) FILTER (WHERE type = 5) AS i_follow
  , count(*) FILTER (WHERE type = 6) AS i_click
  , count(*) AS i_total FROM CAT GROUP BY sku_id),
p AS (SELECT DISTINCT user_id, sku_id FROM CAT)
SELECT user_id
  , avg(i_browse)::DOUBLE AS mean_browse
  , avg(i_cart)::DOUBLE AS mean_cart
  , avg(i_remove)::DOUBLE AS mean_remove
  , avg(i_buy)::DOUBLE AS mean_buy
  , avg(i_follow)::DOUBLE AS mean_follow
  , avg(i_click)::DOUBLE AS mean_click
  , avg(i_total)::DOUBLE AS mean_total
  , min(i_browse)::DOUBLE AS min_browse
  , min(i_cart)::DOUBLE AS min_cart
  , min(i_remove)::DOUBLE AS min_remove
  , min(i_buy)::DOUBLE AS min_buy
  , min(i_follow)::DOUBLE AS min_follow
  , min(i_click)::DOUBLE AS min_click
  , min(i_total)::DOUBLE AS min_total
FROM p JOIN i USING (sku_id) GROUP BY user_id
