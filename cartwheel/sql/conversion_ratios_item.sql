-- Raw conversion ratios over the history before 2016-04-11; NULL for a zero denominator.
WITH c AS (
  SELECT sku_id,
    count(*) FILTER (WHERE type = 1) AS c1, count(*) FILTER (WHERE type = 2) AS c2,
    count(*) FILTER (WHERE type = 3) AS c3, count(*) FILTER (WHERE type = 4) AS c4,
    count(*) FILTER (WHERE type = 5) AS c5, count(*) FILTER (WHERE type = 6) AS c6
  FROM actions
  WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'
  GROUP BY sku_id
)
SELECT sku_id,
  CAST(c4 AS DOUBLE) / nullif(c1, 0) AS buy_per_browse,
  CAST(c4 AS DOUBLE) / nullif(c2, 0) AS buy_per_cart,
  CAST(c3 AS DOUBLE) / nullif(c2, 0) AS remove_per_cart,
  CAST(c4 AS DOUBLE) / nullif(c5, 0) AS buy_per_follow,
  CAST(c4 AS DOUBLE) / nullif(c6, 0) AS buy_per_click
FROM c
