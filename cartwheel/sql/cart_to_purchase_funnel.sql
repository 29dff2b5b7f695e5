WITH browses AS (
    SELECT user_id, sku_id, CAST(time AS DATE) AS date, min(time) AS start
    FROM actions WHERE type = 1 GROUP BY ALL
), users AS (
    SELECT b.user_id, b.sku_id, b.date,
        min(a.time) FILTER (WHERE a.type = 2) AS cart, max(a.time) FILTER (WHERE a.type = 4) AS buy
    FROM browses b LEFT JOIN actions a
        ON a.user_id = b.user_id AND a.sku_id = b.sku_id AND a.time >= b.start AND a.time < b.start + INTERVAL 5 DAYS
    GROUP BY ALL
), counts AS (
    SELECT sku_id, date, count(*) AS browsers, count(cart) AS carters, count(buy) AS buyers,
        count(*) FILTER (WHERE buy >= cart) AS cart_buyers
    FROM users GROUP BY sku_id, date
)
SELECT *, carters / browsers AS cart_share, buyers / browsers AS buy_share,
    CASE WHEN carters > 0 THEN cart_buyers / carters END AS cart_buy_share
FROM counts
