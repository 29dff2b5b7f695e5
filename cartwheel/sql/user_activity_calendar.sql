SELECT user_id, cate, type,
    coalesce(list_sort(list(DISTINCT CAST(time AS DATE)) FILTER (WHERE time > date_trunc('day', time))), []) AS days,
    coalesce(list_sort(list(DISTINCT CAST(time AS DATE)) FILTER (WHERE time = date_trunc('day', time))), []) AS midnights
FROM actions
GROUP BY user_id, cate, type
