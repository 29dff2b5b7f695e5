-- All-time catalogue counts per hour of span.
WITH CAT AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.sku_id IN (SELECT sku_id FROM products) AND a.user_id IN (SELECT user_id FROM shoppers)),
s AS (SELECT user_id, date_diff('second', min(time), max(time)) / 3600.0 AS span
  , count(*) FILTER (WHERE type = 1) AS c_browse
  , count(*) FILTER (WHERE type = 2) AS c_cart
  , count(*) FILTER (WHERE type = 3) AS c_remove
  , count(*) FILTER (WHERE type = 4) AS c_buy
  , count(*) FILTER (WHERE type = 5) AS c_follow
  , count(*) FILTER (WHERE type = 6) AS c_click
  , count(*) AS c_total FROM CAT GROUP BY user_id)
SELECT user_id
  , c_browse / (span + 1e-3) AS rate_browse
  , c_cart / (span + 1e-3) AS rate_cart
  , c_remove / (span + 1e-3) AS rate_remove
  , c_buy / (span + 1e-3) AS rate_buy
  , c_follow / (span + 1e-3) AS rate_follow
  , c_click / (span + 1e-3) AS rate_click
  , c_total / (span + 1e-3) AS rate_total
FROM s
