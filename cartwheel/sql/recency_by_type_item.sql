-- 1 + newest age in whole days per type over the history before 2016-04-11; 30 when absent.
WITH ev AS (
  SELECT sku_id, type,
         CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) AS age
  FROM actions
  WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'
)
SELECT sku_id,
  CAST(coalesce(min(age) FILTER (WHERE type = 1) + 1, 30) AS INTEGER) AS rec_browse,
  CAST(coalesce(min(age) FILTER (WHERE type = 2) + 1, 30) AS INTEGER) AS rec_cart,
  CAST(coalesce(min(age) FILTER (WHERE type = 3) + 1, 30) AS INTEGER) AS rec_remove,
  CAST(coalesce(min(age) FILTER (WHERE type = 4) + 1, 30) AS INTEGER) AS rec_buy,
  CAST(coalesce(min(age) FILTER (WHERE type = 5) + 1, 30) AS INTEGER) AS rec_follow,
  CAST(coalesce(min(age) FILTER (WHERE type = 6) + 1, 30) AS INTEGER) AS rec_click
FROM ev GROUP BY sku_id
