-- Per type: span = 1 + floor(hours first -> last), count, count / span; 0 when absent.
WITH s AS (SELECT sku_id, type, min(time) AS f, max(time) AS l, count(*) AS n FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11' GROUP BY sku_id, type),
k AS (SELECT DISTINCT sku_id FROM s),
w AS (SELECT sku_id, type, CAST(floor(date_diff('second', f, l) / 3600.0) AS BIGINT) + 1 AS span, n FROM s)
SELECT k.*
  , coalesce(w1.span, 0) AS span_browse, coalesce(w1.n, 0) AS count_browse, coalesce(CAST(w1.n AS DOUBLE) / w1.span, 0.0) AS rate_browse
  , coalesce(w2.span, 0) AS span_cart, coalesce(w2.n, 0) AS count_cart, coalesce(CAST(w2.n AS DOUBLE) / w2.span, 0.0) AS rate_cart
  , coalesce(w3.span, 0) AS span_remove, coalesce(w3.n, 0) AS count_remove, coalesce(CAST(w3.n AS DOUBLE) / w3.span, 0.0) AS rate_remove
  , coalesce(w4.span, 0) AS span_buy, coalesce(w4.n, 0) AS count_buy, coalesce(CAST(w4.n AS DOUBLE) / w4.span, 0.0) AS rate_buy
  , coalesce(w5.span, 0) AS span_follow, coalesce(w5.n, 0) AS count_follow, coalesce(CAST(w5.n AS DOUBLE) / w5.span, 0.0) AS rate_follow
  , coalesce(w6.span, 0) AS span_click, coalesce(w6.n, 0) AS count_click, coalesce(CAST(w6.n AS DOUBLE) / w6.span, 0.0) AS rate_click
FROM k
LEFT JOIN w w1 ON w1.sku_id = k.sku_id AND w1.type = 1
LEFT JOIN w w2 ON w2.sku_id = k.sku_id AND w2.type = 2
LEFT JOIN w w3 ON w3.sku_id = k.sku_id AND w3.type = 3
LEFT JOIN w w4 ON w4.sku_id = k.sku_id AND w4.type = 4
LEFT JOIN w w5 ON w5.sku_id = k.sku_id AND w5.type = 5
LEFT JOIN w w6 ON w6.sku_id = k.sku_id AND w6.type = 6
