-- Distinct brands in category 8 and overall over F, and their ratio.
SELECT user_id,
  count(DISTINCT brand) FILTER (WHERE cate = 8) AS brands_target,
  count(DISTINCT brand) AS brands_all,
  CAST(count(DISTINCT brand) FILTER (WHERE cate = 8) AS DOUBLE) / count(DISTINCT brand) AS ratio
FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
