WITH marked AS (
    SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
    FROM actions
), numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       count(DISTINCT sku_id) AS items, count(*) FILTER (type = 2) AS carts, count(*) FILTER (type = 4) AS buys
FROM numbered GROUP BY user_id, visit
