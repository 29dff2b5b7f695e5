-- Per pair with a click and a purchase: floor(hours first click -> last purchase) + 1; min/max per key.
WITH p AS (
  SELECT user_id, sku_id,
    min(time) FILTER (WHERE type = 6) AS first_click,
    max(time) FILTER (WHERE type = 4) AS last_buy
  FROM actions
  WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'
  GROUP BY user_id, sku_id
), d AS (
  SELECT sku_id, CAST(floor(date_diff('second', first_click, last_buy) / 3600.0) AS BIGINT) + 1 AS delay
  FROM p WHERE first_click IS NOT NULL AND last_buy IS NOT NULL
)
SELECT sku_id, min(delay) AS min_delay, max(delay) AS max_delay FROM d GROUP BY sku_id
