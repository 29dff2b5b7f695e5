-- Pairs with a cart or click in the history: 1 when never bought and a cart/click has age <= 10.
WITH a AS (SELECT user_id, sku_id, type, CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) AS age FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11')
SELECT user_id, sku_id,
  CASE WHEN count(*) FILTER (WHERE type = 4) = 0 AND min(age) FILTER (WHERE type IN (2, 6)) <= 10 THEN 1 ELSE 0 END AS flag
FROM a GROUP BY user_id, sku_id HAVING count(*) FILTER (WHERE type IN (2, 6)) > 0
