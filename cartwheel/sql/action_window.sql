-- Events of [2016-03-10, 2016-04-11), repeats kept.
SELECT user_id, sku_id, time, model_id, type, cate, brand
FROM actions
WHERE time >= TIMESTAMP '2016-03-10' AND time < TIMESTAMP '2016-04-11'
