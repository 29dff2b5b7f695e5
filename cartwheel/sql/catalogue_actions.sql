-- Events of known shoppers on catalogue items, with the event date.
SELECT user_id, sku_id, time, model_id, type, cate, brand, CAST(time AS DATE) AS date
FROM actions
WHERE sku_id IN (SELECT sku_id FROM products) AND user_id IN (SELECT user_id FROM shoppers)
