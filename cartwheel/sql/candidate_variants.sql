-- Candidates without recent category-8 buyers, and candidates plus category-8 cart/buy/follow users.
WITH base AS (SELECT DISTINCT user_id FROM actions WHERE cate = 8 AND time >= TIMESTAMP '2016-03-12' AND time < TIMESTAMP '2016-04-11'),
buyers AS (SELECT DISTINCT user_id FROM actions WHERE cate = 8 AND type = 4 AND time >= TIMESTAMP '2016-03-12' AND time < TIMESTAMP '2016-04-11'),
intent AS (SELECT DISTINCT user_id FROM actions WHERE cate = 8 AND type IN (2, 4, 5) AND time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11')
SELECT 'no_buyers' AS variant, user_id FROM base WHERE user_id NOT IN (SELECT user_id FROM buyers)
UNION ALL
SELECT 'with_intent', user_id FROM (SELECT user_id FROM base UNION SELECT user_id FROM intent)
