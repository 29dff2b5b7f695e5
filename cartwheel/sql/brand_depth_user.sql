-- Category-8 brands, events and events per brand over F.
SELECT user_id, count(DISTINCT brand) AS n_brands, count(*) AS n_events,
  CAST(count(*) AS DOUBLE) / count(DISTINCT brand) AS events_per_brand
FROM actions WHERE cate = 8 AND time >= TIMESTAMP '2016-04-11' - INTERVAL 32 DAY AND time < TIMESTAMP '2016-04-11' GROUP BY user_id
