-- Distinct active dates per type, width and date bucket over F, for users who browse in F.
WITH d AS (SELECT DISTINCT user_id, type, CAST(time AS DATE) AS d FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11'),
b AS (SELECT DISTINCT user_id FROM d WHERE type = 1),
w AS (SELECT unnest([2, 3, 7, 14, 28]) AS width)
SELECT d.user_id, d.type, CAST(w.width AS INTEGER) AS width,
  CAST(floor(date_diff('day', d.d, DATE '2016-04-11') / w.width) AS INTEGER) AS bucket,
  count(*) AS active_days
FROM d JOIN b ON d.user_id = b.user_id, w
GROUP BY 1, 2, 3, 4
