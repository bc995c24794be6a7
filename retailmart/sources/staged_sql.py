"""Plain SQL statements of stage listings, for tests."""

LIST_STAGED_FILES_SQL = """
WITH a AS (
  SELECT DISTINCT 'bursts' AS stage, file_name, landed_at, line_no, line FROM staged_burst_lines
  UNION ALL SELECT DISTINCT 'customers', file_name, landed_at, line_no, line FROM staged_customer_lines
  UNION ALL SELECT DISTINCT 'stores', file_name, landed_at, line_no, line FROM staged_store_lines
  UNION ALL SELECT DISTINCT 'products', file_name, landed_at, line_no, line FROM staged_product_lines
  UNION ALL SELECT DISTINCT 'loyalty', file_name, landed_at, line_no, line FROM staged_loyalty_lines)
SELECT stage, file_name, landed_at, COUNT(*) AS line_count, CAST(SUM(strlen(line) + 1) AS BIGINT) AS byte_count
FROM a GROUP BY stage, file_name, landed_at
"""

LATE_BURST_FILES_SQL = """
WITH l AS (SELECT DISTINCT file_name, landed_at FROM staged_burst_lines),
d AS (
  SELECT file_name, landed_at,
    CAST(try_strptime(regexp_extract(file_name, '^Store_[0-9]+_([0-9]{8})\\.csv$', 1), '%Y%m%d') AS DATE) AS file_date,
    CAST(timezone('UTC', landed_at) AS DATE) AS day
  FROM l WHERE regexp_full_match(file_name, 'Store_[0-9]+_[0-9]{8}\\.csv'))
SELECT file_name, landed_at, file_date, CAST(date_diff('day', file_date, day) - 1 AS INTEGER) AS days_late
FROM d WHERE file_date IS NOT NULL AND day >= file_date + 2
"""
