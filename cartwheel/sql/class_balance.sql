-- Positives, negatives and their ratio among the user candidates at 2016-04-11.
WITH c AS (SELECT DISTINCT user_id FROM actions WHERE cate = 8 AND time >= TIMESTAMP '2016-03-12' AND time < TIMESTAMP '2016-04-11'),
l AS (SELECT DISTINCT user_id FROM actions WHERE type = 4 AND cate = 8 AND time >= TIMESTAMP '2016-04-11' AND time < TIMESTAMP '2016-04-16'),
j AS (SELECT c.user_id, l.user_id IS NOT NULL AS pos FROM c LEFT JOIN l USING (user_id))
SELECT count(*) FILTER (WHERE pos) AS positives, count(*) FILTER (WHERE NOT pos) AS negatives,
  CAST(count(*) FILTER (WHERE pos) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT pos), 0) AS ratio
FROM j
