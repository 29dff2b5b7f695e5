-- Per type, sum of a * (age + 1)^-b over the pair's events in F; max cate and brand.
WITH a AS (SELECT user_id, sku_id, type, cate, brand, CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) AS age FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11')
SELECT user_id, sku_id,
  coalesce(sum(0.01938 * pow(age + 1, -0.73563)) FILTER (WHERE type = 1), 0.0) AS score_browse,
  coalesce(sum(0.054465 * pow(age + 1, -0.9035)) FILTER (WHERE type = 2), 0.0) AS score_cart,
  coalesce(sum(0.012186 * pow(age + 1, -0.6953)) FILTER (WHERE type = 3), 0.0) AS score_remove,
  coalesce(sum(0.01357 * pow(age + 1, -0.467889)) FILTER (WHERE type = 4), 0.0) AS score_buy,
  coalesce(sum(0.05234 * pow(age + 1, -0.80797)) FILTER (WHERE type = 5), 0.0) AS score_follow,
  coalesce(sum(0.019337 * pow(age + 1, -0.7341655)) FILTER (WHERE type = 6), 0.0) AS score_click,
  max(cate) AS cate, max(brand) AS brand
FROM a GROUP BY user_id, sku_id
