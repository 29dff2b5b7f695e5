-- Cart adds that came on time, were not bought or removed within a day, and can't be settled any more.
WITH e AS (SELECT * FROM actions WHERE received <= time + INTERVAL 24 HOUR)
SELECT DISTINCT user_id, sku_id, time AS cart_time FROM e c
WHERE type = 2 AND time + INTERVAL 48 HOUR < (SELECT max(received) FROM actions)
  AND NOT EXISTS (SELECT 1 FROM e s WHERE s.user_id = c.user_id AND s.sku_id = c.sku_id AND s.type IN (3, 4)
                  AND s.time BETWEEN c.time AND c.time + INTERVAL 24 HOUR)
