-- Purchases per 5-day age bucket of F.
SELECT sku_id
  , count(*) FILTER (WHERE floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 5) = 0) AS buys_b0
  , count(*) FILTER (WHERE floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 5) = 1) AS buys_b1
  , count(*) FILTER (WHERE floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 5) = 2) AS buys_b2
  , count(*) FILTER (WHERE floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 5) = 3) AS buys_b3
  , count(*) FILTER (WHERE floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 5) = 4) AS buys_b4
  , count(*) FILTER (WHERE floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 5) = 5) AS buys_b5
  , count(*) FILTER (WHERE floor(CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) / 5) = 6) AS buys_b6
FROM actions WHERE type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11' GROUP BY sku_id
