-- Distinct active dates of type a per event of type b over the history; 0.0 for a zero denominator.
WITH u AS (
  SELECT sku_id,
    count(DISTINCT CAST(time AS DATE)) FILTER (WHERE type = 1) AS d1,
    count(DISTINCT CAST(time AS DATE)) FILTER (WHERE type = 2) AS d2,
    count(DISTINCT CAST(time AS DATE)) FILTER (WHERE type = 5) AS d5,
    count(*) FILTER (WHERE type = 2) AS c2, count(*) FILTER (WHERE type = 4) AS c4,
    count(*) FILTER (WHERE type = 5) AS c5,
    count(*) FILTER (WHERE type IN (1, 2, 5)) AS q
  FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11' GROUP BY sku_id
)
SELECT sku_id,
  coalesce(CAST(d1 AS DOUBLE) / nullif(c4, 0), 0.0) AS browse_days_per_buy,
  coalesce(CAST(d1 AS DOUBLE) / nullif(c2, 0), 0.0) AS browse_days_per_cart,
  coalesce(CAST(d1 AS DOUBLE) / nullif(c5, 0), 0.0) AS browse_days_per_follow,
  coalesce(CAST(d2 AS DOUBLE) / nullif(c4, 0), 0.0) AS cart_days_per_buy,
  coalesce(CAST(d5 AS DOUBLE) / nullif(c4, 0), 0.0) AS follow_days_per_buy
FROM u WHERE q > 0
