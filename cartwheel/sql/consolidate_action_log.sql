-- The event log plus the valid data lines of the delivered action files, parsed by the fixed seven-field schema:
-- one trailing carriage return dropped, white space around each field removed, whole-number
-- ids (a trailing .0 allowed), a real calendar time, an empty or integer module, type 1 to 6,
-- integer category and brand. Line 1 of each file is its header.
WITH body AS (
  SELECT file_name, line_no,
         string_split(regexp_replace(line, '\r$', ''), ',') AS parts
  FROM action_csv_lines
  WHERE line_no <> 1
), fields AS (
  SELECT file_name, line_no, len(parts) AS n,
    regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS f_user,
    regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS f_sku,
    regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS f_time,
    regexp_replace(parts[4], '^\s+|\s+$', '', 'g') AS f_module,
    regexp_replace(parts[5], '^\s+|\s+$', '', 'g') AS f_type,
    regexp_replace(parts[6], '^\s+|\s+$', '', 'g') AS f_cate,
    regexp_replace(parts[7], '^\s+|\s+$', '', 'g') AS f_brand
  FROM body
), typed AS (
  SELECT file_name, line_no, n, f_module,
    CASE WHEN regexp_full_match(f_user, '-?[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_replace(f_user, '\.0$', '') AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f_sku, '-?[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_replace(f_sku, '\.0$', '') AS BIGINT) END AS sku_id,
    CASE WHEN regexp_full_match(f_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f_time, '%Y-%m-%d %H:%M:%S') END AS time,
    CASE WHEN regexp_full_match(f_module, '-?[0-9]+') THEN TRY_CAST(f_module AS INTEGER) END AS model_id,
    CASE WHEN regexp_full_match(f_type, '-?[0-9]+') THEN TRY_CAST(f_type AS INTEGER) END AS type,
    CASE WHEN regexp_full_match(f_cate, '-?[0-9]+') THEN TRY_CAST(f_cate AS INTEGER) END AS cate,
    CASE WHEN regexp_full_match(f_brand, '-?[0-9]+') THEN TRY_CAST(f_brand AS INTEGER) END AS brand
  FROM fields
), valid AS (
  SELECT * FROM typed
  WHERE n = 7 AND user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL
    AND (f_module = '' OR model_id IS NOT NULL)
    AND type BETWEEN 1 AND 6 AND cate IS NOT NULL AND brand IS NOT NULL
)
SELECT user_id, sku_id, time, model_id, type, cate, brand, CAST(time AS DATE) AS date
FROM actions
UNION ALL
SELECT user_id, sku_id, time, model_id, type, cate, brand, CAST(time AS DATE) AS date
FROM valid
