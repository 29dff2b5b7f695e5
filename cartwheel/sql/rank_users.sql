-- Users ranked by their best summed decay score over all candidate items.
WITH pc AS (SELECT DISTINCT user_id, sku_id FROM actions WHERE cate = 8 AND time >= TIMESTAMP '2016-04-01' AND time < TIMESTAMP '2016-04-11'),
dec AS (SELECT user_id, sku_id,
    coalesce(sum(CASE type WHEN 1 THEN 0.01938 * pow(age + 1, -0.73563) WHEN 2 THEN 0.054465 * pow(age + 1, -0.9035)
      WHEN 3 THEN 0.012186 * pow(age + 1, -0.6953) WHEN 4 THEN 0.01357 * pow(age + 1, -0.467889)
      WHEN 5 THEN 0.05234 * pow(age + 1, -0.80797) WHEN 6 THEN 0.019337 * pow(age + 1, -0.7341655) ELSE 0.0 END), 0.0) AS pscore
  FROM (SELECT user_id, sku_id, type, floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS age FROM actions
        WHERE time >= TIMESTAMP '2016-03-10' AND time < TIMESTAMP '2016-04-11')
  GROUP BY user_id, sku_id),
ps AS (SELECT pc.user_id, pc.sku_id, coalesce(dec.pscore, 0.0) AS pscore FROM pc LEFT JOIN dec USING (user_id, sku_id))
SELECT user_id, score, CAST(row_number() OVER (ORDER BY score DESC, user_id) AS BIGINT) AS rank
FROM (SELECT user_id, max(pscore) AS score FROM ps GROUP BY user_id)
