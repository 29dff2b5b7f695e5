-- Distinct 3-day age buckets per type over F.
WITH b AS (SELECT sku_id, type, floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 3) AS b FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11')
SELECT sku_id,
  count(DISTINCT b) FILTER (WHERE type = 1) AS buckets_browse, count(DISTINCT b) FILTER (WHERE type = 2) AS buckets_cart,
  count(DISTINCT b) FILTER (WHERE type = 3) AS buckets_remove, count(DISTINCT b) FILTER (WHERE type = 4) AS buckets_buy,
  count(DISTINCT b) FILTER (WHERE type = 5) AS buckets_follow, count(DISTINCT b) FILTER (WHERE type = 6) AS buckets_click
FROM b GROUP BY sku_id
