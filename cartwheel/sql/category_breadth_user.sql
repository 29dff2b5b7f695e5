-- Touched category 8 in the last 7 days, distinct categories, and their ratio.
SELECT user_id,
  CAST(max(CASE WHEN cate = 8 THEN 1 ELSE 0 END) AS INTEGER) AS touched_target,
  count(DISTINCT cate) AS n_categories,
  CAST(max(CASE WHEN cate = 8 THEN 1 ELSE 0 END) AS DOUBLE) / count(DISTINCT cate) AS ratio
FROM actions
WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-11'
GROUP BY user_id
