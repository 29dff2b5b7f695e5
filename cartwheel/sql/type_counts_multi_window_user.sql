-- Events of each type over the six look-backs, for users with an event in the longest.
SELECT user_id,
    count(*) FILTER (type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS n_browse_1d,
    count(*) FILTER (type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS n_cart_1d,
    count(*) FILTER (type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS n_remove_1d,
    count(*) FILTER (type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS n_buy_1d,
    count(*) FILTER (type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS n_follow_1d,
    count(*) FILTER (type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 1 DAY) AS n_click_1d,
    count(*) FILTER (type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 2 DAY) AS n_browse_2d,
    count(*) FILTER (type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 2 DAY) AS n_cart_2d,
    count(*) FILTER (type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 2 DAY) AS n_remove_2d,
    count(*) FILTER (type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 2 DAY) AS n_buy_2d,
    count(*) FILTER (type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 2 DAY) AS n_follow_2d,
    count(*) FILTER (type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 2 DAY) AS n_click_2d,
    count(*) FILTER (type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY) AS n_browse_3d,
    count(*) FILTER (type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY) AS n_cart_3d,
    count(*) FILTER (type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY) AS n_remove_3d,
    count(*) FILTER (type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY) AS n_buy_3d,
    count(*) FILTER (type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY) AS n_follow_3d,
    count(*) FILTER (type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 3 DAY) AS n_click_3d,
    count(*) FILTER (type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY) AS n_browse_7d,
    count(*) FILTER (type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY) AS n_cart_7d,
    count(*) FILTER (type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY) AS n_remove_7d,
    count(*) FILTER (type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY) AS n_buy_7d,
    count(*) FILTER (type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY) AS n_follow_7d,
    count(*) FILTER (type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 7 DAY) AS n_click_7d,
    count(*) FILTER (type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 14 DAY) AS n_browse_14d,
    count(*) FILTER (type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 14 DAY) AS n_cart_14d,
    count(*) FILTER (type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 14 DAY) AS n_remove_14d,
    count(*) FILTER (type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 14 DAY) AS n_buy_14d,
    count(*) FILTER (type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 14 DAY) AS n_follow_14d,
    count(*) FILTER (type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 14 DAY) AS n_click_14d,
    count(*) FILTER (type = 1 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 28 DAY) AS n_browse_28d,
    count(*) FILTER (type = 2 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 28 DAY) AS n_cart_28d,
    count(*) FILTER (type = 3 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 28 DAY) AS n_remove_28d,
    count(*) FILTER (type = 4 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 28 DAY) AS n_buy_28d,
    count(*) FILTER (type = 5 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 28 DAY) AS n_follow_28d,
    count(*) FILTER (type = 6 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 28 DAY) AS n_click_28d
FROM actions WHERE time >= TIMESTAMP '2016-04-11' - INTERVAL 28 DAY AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
