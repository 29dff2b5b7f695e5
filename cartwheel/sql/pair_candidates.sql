-- Distinct pairs with a category-8 event in the 10 days before 2016-04-11.
SELECT DISTINCT user_id, sku_id FROM actions
WHERE cate = 8 AND time >= TIMESTAMP '2016-04-01' AND time < TIMESTAMP '2016-04-11'
