WITH visits AS (
    SELECT DISTINCT sku_id, user_id, CAST(time AS DATE) AS visited FROM actions
), dates AS (
    SELECT CAST(unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY)) AS DATE) AS date FROM visits
)
SELECT sku_id, date,
    CAST(count(DISTINCT user_id) FILTER (WHERE visited = date) AS DOUBLE) AS users_1d,
    CAST(count(DISTINCT user_id) FILTER (WHERE visited > date - 7) AS DOUBLE) AS users_7d,
    CAST(count(DISTINCT user_id) AS DOUBLE) AS users_28d
FROM visits JOIN dates ON visited <= date AND visited > date - 28
GROUP BY sku_id, date
