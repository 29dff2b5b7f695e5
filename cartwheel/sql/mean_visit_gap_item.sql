-- Mean gap in days between successive distinct active dates, floored; NULL with one date.
WITH d AS (
  SELECT DISTINCT sku_id, CAST(time AS DATE) AS d
  FROM actions
  WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'
), g AS (
  SELECT sku_id, date_diff('day', lag(d) OVER (PARTITION BY sku_id ORDER BY d), d) AS gap FROM d
)
SELECT sku_id, CAST(floor(avg(gap)) AS BIGINT) AS gap_days FROM g GROUP BY sku_id
