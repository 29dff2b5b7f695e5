-- Events of any type per category 4..11 over the history.
SELECT user_id
  , count(*) FILTER (WHERE cate = 4) AS cate_4
  , count(*) FILTER (WHERE cate = 5) AS cate_5
  , count(*) FILTER (WHERE cate = 6) AS cate_6
  , count(*) FILTER (WHERE cate = 7) AS cate_7
  , count(*) FILTER (WHERE cate = 8) AS cate_8
  , count(*) FILTER (WHERE cate = 9) AS cate_9
  , count(*) FILTER (WHERE cate = 10) AS cate_10
  , count(*) FILTER (WHERE cate = 11) AS cate_11
FROM actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
