-- Per user and calendar date of the event, events of each type, repeats and late rows counted.
SELECT user_id, CAST(time AS DATE) AS date,
  count(*) FILTER (WHERE type = 1) AS n_browse,
  count(*) FILTER (WHERE type = 2) AS n_cart,
  count(*) FILTER (WHERE type = 3) AS n_remove,
  count(*) FILTER (WHERE type = 4) AS n_buy,
  count(*) FILTER (WHERE type = 5) AS n_follow,
  count(*) FILTER (WHERE type = 6) AS n_click
FROM actions
GROUP BY user_id, CAST(time AS DATE)
