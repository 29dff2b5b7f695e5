-- History users with conversion ratios (NULL -> 0.0) and recency per type (30 when absent).
WITH e AS (SELECT user_id, type, CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) AS age
           FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'),
c AS (SELECT user_id, count(*) FILTER (WHERE type = 1) AS c1, count(*) FILTER (WHERE type = 2) AS c2,
  count(*) FILTER (WHERE type = 3) AS c3, count(*) FILTER (WHERE type = 4) AS c4, count(*) FILTER (WHERE type = 5) AS c5,
  count(*) FILTER (WHERE type = 6) AS c6,
  min(age) FILTER (WHERE type = 1) AS a1, min(age) FILTER (WHERE type = 2) AS a2, min(age) FILTER (WHERE type = 3) AS a3,
  min(age) FILTER (WHERE type = 4) AS a4, min(age) FILTER (WHERE type = 5) AS a5, min(age) FILTER (WHERE type = 6) AS a6
  FROM e GROUP BY user_id)
SELECT user_id,
  coalesce(CAST(c4 AS DOUBLE) / nullif(c1, 0), 0.0) AS buy_per_browse, coalesce(CAST(c4 AS DOUBLE) / nullif(c2, 0), 0.0) AS buy_per_cart,
  coalesce(CAST(c3 AS DOUBLE) / nullif(c2, 0), 0.0) AS remove_per_cart, coalesce(CAST(c4 AS DOUBLE) / nullif(c5, 0), 0.0) AS buy_per_follow,
  coalesce(CAST(c4 AS DOUBLE) / nullif(c6, 0), 0.0) AS buy_per_click,
  CAST(coalesce(a1 + 1, 30) AS INTEGER) AS rec_browse, CAST(coalesce(a2 + 1, 30) AS INTEGER) AS rec_cart,
  CAST(coalesce(a3 + 1, 30) AS INTEGER) AS rec_remove, CAST(coalesce(a4 + 1, 30) AS INTEGER) AS rec_buy,
  CAST(coalesce(a5 + 1, 30) AS INTEGER) AS rec_follow, CAST(coalesce(a6 + 1, 30) AS INTEGER) AS rec_click
FROM c
