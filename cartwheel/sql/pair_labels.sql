-- Pairs with a category-8 purchase in [2016-04-11, 2016-04-16).
SELECT DISTINCT user_id, sku_id, 1 AS label FROM actions
WHERE type = 4 AND cate = 8 AND time >= TIMESTAMP '2016-04-11' AND time < TIMESTAMP '2016-04-16'
