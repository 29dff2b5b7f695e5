WITH split AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS raw FROM action_csv_lines WHERE line_no <> 1
), f AS (
    SELECT list_transform(raw, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM split WHERE len(raw) = 7
), delivered AS (
    SELECT try_cast(regexp_replace(f[1], '\.0$', '') AS BIGINT) AS user_id,
           try_cast(regexp_replace(f[2], '\.0$', '') AS BIGINT) AS sku_id,
           try_strptime(f[3], '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS time,
           try_cast(nullif(f[4], '') AS INTEGER) AS model_id, try_cast(f[5] AS INTEGER) AS type,
           try_cast(f[6] AS INTEGER) AS cate, try_cast(f[7] AS INTEGER) AS brand
    FROM f
    WHERE regexp_full_match(f[1], '-?[0-9]+(\.0)?') AND regexp_full_match(f[2], '-?[0-9]+(\.0)?')
      AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND regexp_full_match(f[4], '(-?[0-9]+)?') AND regexp_full_match(f[5], '[1-6]')
      AND regexp_full_match(f[6], '-?[0-9]+') AND regexp_full_match(f[7], '-?[0-9]+')
), events AS (
    SELECT user_id, sku_id, time, model_id, type, cate, brand FROM actions
    UNION ALL
    SELECT * FROM delivered WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL
)
SELECT user_id, sku_id, cate, brand, type, model_id, time::DATE AS date, count(*) AS events,
       count(*) FILTER (time = date_trunc('day', time)) AS midnight_events, min(time) AS first_time, max(time) AS last_time
FROM events GROUP BY user_id, sku_id, cate, brand, type, model_id, time::DATE
