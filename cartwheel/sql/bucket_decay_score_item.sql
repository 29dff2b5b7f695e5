-- Per type, sum of (bucket + 1)^-0.67 over events in the six newest 3-day buckets of F.
WITH b AS (SELECT sku_id, type, floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 3) AS b FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11')
SELECT sku_id
  , coalesce(sum(pow(b + 1, -0.67)) FILTER (WHERE type = 1), 0.0) AS decay_browse
  , coalesce(sum(pow(b + 1, -0.67)) FILTER (WHERE type = 2), 0.0) AS decay_cart
  , coalesce(sum(pow(b + 1, -0.67)) FILTER (WHERE type = 3), 0.0) AS decay_remove
  , coalesce(sum(pow(b + 1, -0.67)) FILTER (WHERE type = 4), 0.0) AS decay_buy
  , coalesce(sum(pow(b + 1, -0.67)) FILTER (WHERE type = 5), 0.0) AS decay_follow
  , coalesce(sum(pow(b + 1, -0.67)) FILTER (WHERE type = 6), 0.0) AS decay_click
FROM b WHERE b < 6 GROUP BY sku_id
