"""Plain SQL statements of what the publishing jobs report, for tests.

``apply_repairs`` is stated with the library's default parameters: as of
2024-11-17, seed 42; the draws are those of :mod:`retailmart.functions.draws`.
``export_store_day_files`` is stated for the job's default range, the last
seven days up to the latest calendar day that has orders.
"""

EXPORT_STAR_CSV_SQL = """
SELECT 'dim_date' AS table_name, COUNT(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_loyalty_program', COUNT(*) FROM dim_loyalty_program
UNION ALL SELECT 'dim_customer', COUNT(*) FROM dim_customer
UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'dim_store', COUNT(*) FROM dim_store
UNION ALL SELECT 'fact_orders', COUNT(*) FROM fact_orders
"""

EXPORT_STORE_DAY_FILES_SQL = """
WITH last AS (
  SELECT MAX(f.date_id) AS hi FROM fact_orders f JOIN dim_date d ON f.date_id = d.date_id),
lo AS (
  SELECT hi, CAST(strftime(CAST(strptime(CAST(hi AS VARCHAR), '%Y%m%d') AS DATE) - INTERVAL 6 DAY, '%Y%m%d')
              AS INTEGER) AS lo FROM last)
SELECT f.store_id, f.date_id, COUNT(*) AS row_count, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS total_amount
FROM fact_orders f JOIN dim_date d ON f.date_id = d.date_id, lo
WHERE f.date_id BETWEEN lo.lo AND lo.hi
GROUP BY f.store_id, f.date_id
"""

APPLY_REPAIRS_SQL = """
WITH s AS (
  SELECT store_id, store_opening_date AS old_open,
    CASE WHEN store_id BETWEEN 91 AND 100
         THEN CAST(DATE '2024-11-16' + CAST(('0x' || substr(md5('42:recent:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 361 AS INTEGER) AS DATE)
         ELSE CAST(DATE '2014-01-01' + CAST(('0x' || substr(md5('42:open:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 3001 AS INTEGER) AS DATE)
    END AS opened
  FROM dim_store),
j AS (
  SELECT f.order_id, s.opened,
    COALESCE(d.date IS NOT NULL AND s.opened IS NOT NULL AND d.date < s.opened, false) AS needs
  FROM fact_orders f
  LEFT JOIN dim_date d ON f.date_id = d.date_id
  LEFT JOIN s ON f.store_id = s.store_id),
k AS (
  SELECT *, CASE WHEN needs THEN CAST(opened + CAST(floor(
      (date_diff('day', opened, DATE '2024-11-17')
        * (1 + ('0x' || substr(md5('42:repair:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 10) + 5) / 10)
      AS INTEGER) AS DATE) END AS new_day
  FROM j)
SELECT 'dim_store' AS table_name, COUNT(*) AS row_count,
  COUNT(*) FILTER (WHERE old_open IS DISTINCT FROM opened) AS changed_rows FROM s
UNION ALL
SELECT 'dim_customer', COUNT(*), COUNT(*) FILTER (WHERE date_of_birth > DATE '2012-11-17') FROM dim_customer
UNION ALL
SELECT 'fact_orders', COUNT(*),
  COUNT(*) FILTER (WHERE k.needs AND k.opened <= DATE '2024-11-17' AND n.date_id IS NOT NULL)
FROM k LEFT JOIN dim_date n ON n.date = k.new_day
"""
