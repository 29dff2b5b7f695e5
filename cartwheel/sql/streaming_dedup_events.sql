-- One copy of each identical row of the log.
SELECT DISTINCT user_id, sku_id, time, model_id, type, cate, brand, received
FROM actions
