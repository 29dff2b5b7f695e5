-- Clicks per tracked module over the last 3 days, clicks with any module, and shares.
WITH c AS (
  SELECT sku_id,
    count(*) FILTER (WHERE model_id = 14) AS clicks_m14,
    count(*) FILTER (WHERE model_id = 21) AS clicks_m21,
    count(*) FILTER (WHERE model_id = 28) AS clicks_m28,
    count(*) FILTER (WHERE model_id = 110) AS clicks_m110,
    count(*) FILTER (WHERE model_id = 210) AS clicks_m210,
    count(model_id) AS clicks_with_module
  FROM actions
  WHERE type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY AND time < TIMESTAMP '2016-04-11'
  GROUP BY sku_id
)
SELECT sku_id, clicks_m14, clicks_m21, clicks_m28, clicks_m110, clicks_m210, clicks_with_module,
  coalesce(CAST(clicks_m14 AS DOUBLE) / nullif(clicks_with_module, 0), 0.0) AS share_m14,
  coalesce(CAST(clicks_m21 AS DOUBLE) / nullif(clicks_with_module, 0), 0.0) AS share_m21,
  coalesce(CAST(clicks_m28 AS DOUBLE) / nullif(clicks_with_module, 0), 0.0) AS share_m28,
  coalesce(CAST(clicks_m110 AS DOUBLE) / nullif(clicks_with_module, 0), 0.0) AS share_m110,
  coalesce(CAST(clicks_m210 AS DOUBLE) / nullif(clicks_with_module, 0), 0.0) AS share_m210
FROM c
