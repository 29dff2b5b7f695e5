-- Review figures of the latest snapshot date before 2016-04-11, per item.
WITH d AS (SELECT max(dt) AS d FROM product_comments WHERE dt < DATE '2016-04-11')
SELECT DISTINCT sku_id, has_bad_comment, bad_comment_rate,
  CAST(comment_num = 1 AS INTEGER) AS cn_1, CAST(comment_num = 2 AS INTEGER) AS cn_2,
  CAST(comment_num = 3 AS INTEGER) AS cn_3, CAST(comment_num = 4 AS INTEGER) AS cn_4
FROM product_comments, d
WHERE dt >= d.d AND dt < DATE '2016-04-11'
