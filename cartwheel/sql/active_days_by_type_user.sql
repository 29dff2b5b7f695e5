-- Distinct ages per type over the last 7 days.
WITH a AS (SELECT user_id, type, CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) AS age FROM actions
           WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-11')
SELECT user_id,
  count(DISTINCT age) FILTER (WHERE type = 1) AS days_browse, count(DISTINCT age) FILTER (WHERE type = 2) AS days_cart,
  count(DISTINCT age) FILTER (WHERE type = 3) AS days_remove, count(DISTINCT age) FILTER (WHERE type = 4) AS days_buy,
  count(DISTINCT age) FILTER (WHERE type = 5) AS days_follow, count(DISTINCT age) FILTER (WHERE type = 6) AS days_click
FROM a GROUP BY user_id
