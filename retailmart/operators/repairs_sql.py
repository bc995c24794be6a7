"""Plain SQL statements of the repairs with their default parameters, for tests.

A draw in ``lo..hi`` is ``lo + h % (hi - lo + 1)`` where ``h`` is the first
eight hex digits of ``md5('<seed>:<salt>:<key>')`` read as a number; any
engine with MD5 reproduces the library's values.
"""

RESET_OPENING_DATES_SQL = """
SELECT store_id, store_name, store_type,
  CAST(DATE '2014-01-01' + CAST(('0x' || substr(md5('42:open:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 3001 AS INTEGER) AS DATE)
    AS store_opening_date,
  address, city, state, region, manager_name
FROM dim_store
"""

MARK_RECENT_STORES_SQL = """
SELECT store_id, store_name, store_type,
  CASE WHEN store_id BETWEEN 91 AND 100
       THEN CAST(DATE '2024-11-16' + CAST(('0x' || substr(md5('42:recent:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 361 AS INTEGER) AS DATE)
       ELSE store_opening_date END AS store_opening_date,
  address, city, state, region, manager_name
FROM dim_store
"""

ENFORCE_MINIMUM_AGE_SQL = """
SELECT customer_id, first_name, last_name, gender,
  CASE WHEN date_of_birth > DATE '2012-11-17' THEN CAST(date_of_birth - INTERVAL 12 YEAR AS DATE)
       ELSE date_of_birth END AS date_of_birth,
  email, phone_number, address, city, state, postal_code, country, loyalty_program_id,
  COALESCE(date_of_birth > DATE '2012-11-17', false) AS was_under_age
FROM dim_customer
"""

REPAIR_PRE_OPENING_ORDERS_SQL = """
WITH j AS (
  SELECT f.*, d.date AS day, s.store_opening_date AS opened,
    COALESCE(d.date IS NOT NULL AND s.store_opening_date IS NOT NULL AND d.date < s.store_opening_date, false) AS needs
  FROM fact_orders f
  LEFT JOIN dim_date d ON f.date_id = d.date_id
  LEFT JOIN dim_store s ON f.store_id = s.store_id),
k AS (
  SELECT *, CASE WHEN needs THEN CAST(opened + CAST(floor(
      (date_diff('day', opened, DATE '2024-11-17')
        * (1 + ('0x' || substr(md5('42:repair:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 10) + 5) / 10)
      AS INTEGER) AS DATE) END AS new_day
  FROM j)
SELECT k.order_id,
  CAST(CASE WHEN k.needs AND k.opened <= DATE '2024-11-17' AND n.date_id IS NOT NULL THEN n.date_id
            ELSE k.date_id END AS INTEGER) AS date_id,
  k.product_id, k.store_id, k.customer_id, k.quantity_ordered, k.order_amount, k.discount_amount,
  k.shipping_cost, k.total_amount,
  CASE WHEN NOT k.needs THEN 'ok'
       WHEN k.opened <= DATE '2024-11-17' AND n.date_id IS NOT NULL THEN 'repaired'
       ELSE 'unrepairable' END AS repair_status
FROM k LEFT JOIN dim_date n ON n.date = k.new_day
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH keyed AS (
    SELECT customer_id,
           NULLIF(lower(trim(email, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS k
    FROM dim_customer
), person AS (
    SELECT customer_id,
           CASE WHEN k IS NULL THEN customer_id ELSE MIN(customer_id) OVER (PARTITION BY k) END AS survivor
    FROM keyed
), sales AS (
    SELECT p.survivor, COUNT(*) AS order_count, SUM(f.total_amount) AS total_sales
    FROM fact_orders f JOIN person p USING (customer_id)
    GROUP BY p.survivor
)
SELECT p.survivor AS customer_id, COUNT(*) - 1 AS merged_count,
       COALESCE(ANY_VALUE(s.order_count), 0) AS order_count,
       CAST(ANY_VALUE(s.total_sales) AS DECIMAL(20, 2)) AS total_sales
FROM person p LEFT JOIN sales s ON s.survivor = p.survivor
GROUP BY p.survivor
"""
