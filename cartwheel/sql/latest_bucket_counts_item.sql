-- Events per type with age < 1 within F.
SELECT sku_id,
  count(*) FILTER (WHERE type = 1) AS n_browse, count(*) FILTER (WHERE type = 2) AS n_cart,
  count(*) FILTER (WHERE type = 3) AS n_remove, count(*) FILTER (WHERE type = 4) AS n_buy,
  count(*) FILTER (WHERE type = 5) AS n_follow, count(*) FILTER (WHERE type = 6) AS n_click
FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11' AND CAST(floor(date_diff('second', time, TIMESTAMP '2016-04-11') / 86400.0) AS INTEGER) < 1 GROUP BY sku_id
