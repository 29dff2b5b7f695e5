-- Distinct active dates over the history, overall and in category 8.
SELECT user_id, count(DISTINCT CAST(time AS DATE)) AS days_all,
  count(DISTINCT CAST(time AS DATE)) FILTER (WHERE cate = 8) AS days_target
FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
