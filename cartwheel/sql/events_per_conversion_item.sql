-- Events of type a per event of type b over the history; 0.0 for a zero denominator.
WITH u AS (
  SELECT sku_id,
    count(*) FILTER (WHERE type = 1) AS c1, count(*) FILTER (WHERE type = 2) AS c2,
    count(*) FILTER (WHERE type = 4) AS c4, count(*) FILTER (WHERE type = 5) AS c5
  FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11' GROUP BY sku_id
)
SELECT sku_id,
  coalesce(CAST(c1 AS DOUBLE) / nullif(c4, 0), 0.0) AS browse_per_buy,
  coalesce(CAST(c1 AS DOUBLE) / nullif(c2, 0), 0.0) AS browse_per_cart,
  coalesce(CAST(c1 AS DOUBLE) / nullif(c5, 0), 0.0) AS browse_per_follow,
  coalesce(CAST(c2 AS DOUBLE) / nullif(c4, 0), 0.0) AS cart_per_buy,
  coalesce(CAST(c5 AS DOUBLE) / nullif(c4, 0), 0.0) AS follow_per_buy
FROM u WHERE c1 + c2 + c5 > 0
