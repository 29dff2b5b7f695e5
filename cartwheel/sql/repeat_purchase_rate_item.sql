-- Share of purchased pairs bought at least twice in the history.
WITH p AS (
  SELECT user_id, sku_id, count(*) AS buys
  FROM actions
  WHERE type = 4 AND time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'
  GROUP BY user_id, sku_id
)
SELECT sku_id, avg(CASE WHEN buys >= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS rate FROM p GROUP BY sku_id
