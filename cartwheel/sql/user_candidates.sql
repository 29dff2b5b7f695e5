-- Distinct users with a category-8 event in the 30 days before 2016-04-11.
SELECT DISTINCT user_id FROM actions
WHERE cate = 8 AND time >= TIMESTAMP '2016-03-12' AND time < TIMESTAMP '2016-04-11'
