-- Clicks per page module in tumbling event-time hours; rows received more than 24 hours after
-- their event time are dropped, a missing module is its own group.
SELECT date_trunc('hour', time) AS window_start, model_id, count(*) AS clicks
FROM actions
WHERE type = 6 AND received <= time + INTERVAL 24 HOUR
GROUP BY date_trunc('hour', time), model_id
