-- Distinct users of the two top lists.
WITH pc AS (SELECT DISTINCT user_id, sku_id FROM actions WHERE cate = 8 AND time >= TIMESTAMP '2016-04-01' AND time < TIMESTAMP '2016-04-11'),
dec AS (SELECT user_id, sku_id,
    coalesce(sum(CASE type WHEN 1 THEN 0.01938 * pow(age + 1, -0.73563) WHEN 2 THEN 0.054465 * pow(age + 1, -0.9035)
      WHEN 3 THEN 0.012186 * pow(age + 1, -0.6953) WHEN 4 THEN 0.01357 * pow(age + 1, -0.467889)
      WHEN 5 THEN 0.05234 * pow(age + 1, -0.80797) WHEN 6 THEN 0.019337 * pow(age + 1, -0.7341655) ELSE 0.0 END), 0.0) AS pscore
  FROM (SELECT user_id, sku_id, type, floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS age FROM actions
        WHERE time >= TIMESTAMP '2016-03-10' AND time < TIMESTAMP '2016-04-11')
  GROUP BY user_id, sku_id),
ps AS (SELECT pc.user_id, pc.sku_id, coalesce(dec.pscore, 0.0) AS pscore FROM pc LEFT JOIN dec USING (user_id, sku_id)),
best AS (SELECT user_id, sku_id, pscore AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pscore DESC, sku_id) AS r
    FROM ps WHERE sku_id IN (SELECT sku_id FROM products)) WHERE r = 1),
carts AS (SELECT user_id, CAST(count(*) AS DOUBLE) AS s2 FROM actions WHERE type = 2 AND cate = 8
    AND time >= TIMESTAMP '2016-03-12' AND time < TIMESTAMP '2016-04-11' GROUP BY user_id),
  us AS (SELECT user_id, max(pscore) AS s0, sum(pscore) AS s1 FROM ps GROUP BY user_id),
  blend AS (SELECT coalesce(us.user_id, carts.user_id) AS user_id, us.s0, us.s1, carts.s2,
    0.3 * us.s0 + 0.3 * us.s1 + 0.4 * carts.s2 AS blend FROM us FULL OUTER JOIN carts ON us.user_id = carts.user_id),
tops AS (
  SELECT 'user' AS list, CAST(row_number() OVER (ORDER BY blend DESC NULLS LAST, user_id) AS BIGINT) AS rank, user_id FROM blend
  QUALIFY rank <= 700
  UNION ALL
  SELECT 'pair', CAST(row_number() OVER (ORDER BY score DESC, user_id) AS BIGINT), user_id FROM best QUALIFY row_number() OVER (ORDER BY score DESC, user_id) <= 325)
SELECT DISTINCT user_id FROM tops
