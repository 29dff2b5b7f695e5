-- Each type's share of the item's events over the history; NULL for an absent type.
SELECT sku_id,
  CAST(nullif(count(*) FILTER (WHERE type = 1), 0) AS DOUBLE) / count(*) AS share_browse,
  CAST(nullif(count(*) FILTER (WHERE type = 2), 0) AS DOUBLE) / count(*) AS share_cart,
  CAST(nullif(count(*) FILTER (WHERE type = 3), 0) AS DOUBLE) / count(*) AS share_remove,
  CAST(nullif(count(*) FILTER (WHERE type = 4), 0) AS DOUBLE) / count(*) AS share_buy,
  CAST(nullif(count(*) FILTER (WHERE type = 5), 0) AS DOUBLE) / count(*) AS share_follow,
  CAST(nullif(count(*) FILTER (WHERE type = 6), 0) AS DOUBLE) / count(*) AS share_click
FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11' GROUP BY sku_id
