-- Tenure in 30-day months at 2016-04-16 and its band, for every shopper row.
WITH t AS (
  SELECT user_id, user_reg_tm,
    CAST(CASE WHEN user_reg_tm < DATE '2016-04-16' THEN floor(date_diff('day', user_reg_tm, DATE '2016-04-16') / 30) ELSE -1 END AS INTEGER) AS reg_months
  FROM shoppers
)
SELECT user_id, user_reg_tm, reg_months,
  CAST(CASE WHEN reg_months < 0 THEN -1 WHEN reg_months <= 3 THEN 1 WHEN reg_months <= 6 THEN 2 WHEN reg_months <= 12 THEN 3
    WHEN reg_months <= 24 THEN 4 WHEN reg_months <= 48 THEN 5 ELSE 6 END AS INTEGER) AS reg_band
FROM t
