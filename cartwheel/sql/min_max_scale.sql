-- Min-max scaled 7-day type counts per user; a constant column gives 0.0.
WITH b AS (
  SELECT user_id,
    count(*) FILTER (WHERE type = 1) AS n_browse, count(*) FILTER (WHERE type = 2) AS n_cart,
    count(*) FILTER (WHERE type = 3) AS n_remove, count(*) FILTER (WHERE type = 4) AS n_buy,
    count(*) FILTER (WHERE type = 5) AS n_follow, count(*) FILTER (WHERE type = 6) AS n_click
  FROM actions WHERE time >= TIMESTAMP '2016-04-04' AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
)
SELECT user_id,
  coalesce((n_browse - min(n_browse) OVER ()) / nullif(max(n_browse) OVER () - min(n_browse) OVER (), 0), 0.0) AS n_browse,
  coalesce((n_cart - min(n_cart) OVER ()) / nullif(max(n_cart) OVER () - min(n_cart) OVER (), 0), 0.0) AS n_cart,
  coalesce((n_remove - min(n_remove) OVER ()) / nullif(max(n_remove) OVER () - min(n_remove) OVER (), 0), 0.0) AS n_remove,
  coalesce((n_buy - min(n_buy) OVER ()) / nullif(max(n_buy) OVER () - min(n_buy) OVER (), 0), 0.0) AS n_buy,
  coalesce((n_follow - min(n_follow) OVER ()) / nullif(max(n_follow) OVER () - min(n_follow) OVER (), 0), 0.0) AS n_follow,
  coalesce((n_click - min(n_click) OVER ()) / nullif(max(n_click) OVER () - min(n_click) OVER (), 0), 0.0) AS n_click
FROM b
