-- Catalogue active dates, spans in hours (all, 5 days) and idle hours at the cutoff.
WITH CAT AS (SELECT a.* FROM actions a WHERE a.time < TIMESTAMP '2016-04-11' AND a.sku_id IN (SELECT sku_id FROM products) AND a.user_id IN (SELECT user_id FROM shoppers))
SELECT user_id, count(DISTINCT CAST(time AS DATE)) AS active_dates,
  date_diff('second', min(time), max(time)) / 3600.0 AS span_hours_all,
  coalesce(date_diff('second', min(time) FILTER (WHERE time >= TIMESTAMP '2016-04-06'), max(time) FILTER (WHERE time >= TIMESTAMP '2016-04-06')) / 3600.0, 0.0) AS span_hours_5d,
  coalesce(date_diff('second', max(time) FILTER (WHERE time >= TIMESTAMP '2016-04-06'), TIMESTAMP '2016-04-11') / 3600.0, 0.0) AS idle_hours_5d
FROM CAT GROUP BY user_id
