-- Whole hours from the first event to 2016-04-11, overall and in category 8 (0 when none).
SELECT user_id,
  CAST(floor(date_diff('second', min(time), TIMESTAMP '2016-04-11') / 3600.0) AS BIGINT) AS hours_all,
  coalesce(CAST(floor(date_diff('second', min(time) FILTER (WHERE cate = 8), TIMESTAMP '2016-04-11') / 3600.0) AS BIGINT), 0) AS hours_target
FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
