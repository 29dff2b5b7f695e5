-- Daily quality counts of the event log.
WITH e AS (SELECT *, CAST(time AS DATE) AS date FROM actions),
r AS (SELECT date, sum(n - 1) AS n_repeats FROM (SELECT date, count(*) AS n FROM e GROUP BY date, user_id, sku_id, time, model_id, type, cate, brand, received) GROUP BY date)
SELECT e.date, count(*) AS n_rows, CAST(max(r.n_repeats) AS BIGINT) AS n_repeats,
  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL)) AS n_unknown_user,
  count(*) FILTER (WHERE sku_id NOT IN (SELECT sku_id FROM products)) AS n_off_catalogue,
  count(*) FILTER (WHERE type = 6 AND model_id IS NULL) AS n_click_no_module,
  count(*) FILTER (WHERE time = CAST(CAST(time AS DATE) AS TIMESTAMP)) AS n_midnight,
  count(*) FILTER (WHERE received > time + INTERVAL 24 HOUR) AS n_late
FROM e JOIN r USING (date) GROUP BY e.date
