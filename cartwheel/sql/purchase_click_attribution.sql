WITH purchases AS (
    SELECT DISTINCT user_id, sku_id, time AS purchase_time FROM actions WHERE type = 4
), clicks AS (
    SELECT user_id, sku_id, time, min(model_id) AS model_id FROM actions WHERE type = 6 GROUP BY ALL
)
SELECT p.user_id, p.sku_id, p.purchase_time, c.time AS click_time, c.model_id
FROM purchases p ASOF LEFT JOIN clicks c
    ON p.user_id = c.user_id AND p.sku_id = c.sku_id AND p.purchase_time >= c.time
