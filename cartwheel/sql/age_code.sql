-- Feature age code of every shopper row.
SELECT user_id, age,
  CAST(CASE age WHEN '-1' THEN 0 WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3
    WHEN '36-45岁' THEN 4 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 ELSE -1 END AS INTEGER) AS age_code
FROM shoppers
