-- Per type, (max age - min age) / (distinct ages - 1) over the history; NULL below two ages.
WITH a AS (SELECT DISTINCT sku_id, type, CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) AS age FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11'),
u AS (SELECT DISTINCT sku_id FROM a)
SELECT u.sku_id
  , (SELECT CASE WHEN count(*) > 1 THEN CAST(max(age) - min(age) AS DOUBLE) / (count(*) - 1) END FROM a WHERE a.sku_id = u.sku_id AND a.type = 1) AS gap_browse
  , (SELECT CASE WHEN count(*) > 1 THEN CAST(max(age) - min(age) AS DOUBLE) / (count(*) - 1) END FROM a WHERE a.sku_id = u.sku_id AND a.type = 2) AS gap_cart
  , (SELECT CASE WHEN count(*) > 1 THEN CAST(max(age) - min(age) AS DOUBLE) / (count(*) - 1) END FROM a WHERE a.sku_id = u.sku_id AND a.type = 3) AS gap_remove
  , (SELECT CASE WHEN count(*) > 1 THEN CAST(max(age) - min(age) AS DOUBLE) / (count(*) - 1) END FROM a WHERE a.sku_id = u.sku_id AND a.type = 4) AS gap_buy
  , (SELECT CASE WHEN count(*) > 1 THEN CAST(max(age) - min(age) AS DOUBLE) / (count(*) - 1) END FROM a WHERE a.sku_id = u.sku_id AND a.type = 5) AS gap_follow
  , (SELECT CASE WHEN count(*) > 1 THEN CAST(max(age) - min(age) AS DOUBLE) / (count(*) - 1) END FROM a WHERE a.sku_id = u.sku_id AND a.type = 6) AS gap_click
FROM u
