-- Purchases in and outside category 8 over the history, and their shares.
SELECT user_id,
  count(*) FILTER (WHERE cate = 8) AS buys_target,
  count(*) FILTER (WHERE cate <> 8) AS buys_other,
  CAST(count(*) FILTER (WHERE cate = 8) AS DOUBLE) / count(*) AS share_target,
  CAST(count(*) FILTER (WHERE cate <> 8) AS DOUBLE) / count(*) AS share_other
FROM actions WHERE type = 4 AND time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
