"""Plain SQL statements of table derivations with default parameters, for tests."""

DERIVE_ORDER_AMOUNTS_SQL = """
WITH r AS (
  SELECT *,
    CAST((200 + ('0x' || substr(md5('42:discount:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 1300) / 10000.0
         AS DECIMAL(6,4)) AS dr,
    CAST((500 + ('0x' || substr(md5('42:shipping:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 1000) / 10000.0
         AS DECIMAL(6,4)) AS sr
  FROM fact_orders),
m AS (
  SELECT *, CAST(ROUND(order_amount * dr, 2) AS DECIMAL(10,2)) AS d,
            CAST(ROUND(order_amount * sr, 2) AS DECIMAL(10,2)) AS s
  FROM r)
SELECT order_id, date_id, product_id, store_id, customer_id, quantity_ordered, order_amount,
  d AS discount_amount, s AS shipping_cost, CAST(order_amount - d - s AS DECIMAL(10,2)) AS total_amount
FROM m
"""

BUILD_DIM_DATE_SQL = """
SELECT date_id, date, CAST(day_of_week AS INTEGER) AS day_of_week, CAST(month AS INTEGER) AS month,
  quarter, year, is_weekend
FROM dim_date
"""

# A draw in lo..hi is lo + h % (hi - lo + 1), h the first eight hex digits of
# md5('<seed>:<salt>:<key>'); rates are drawn in basis points.
GENERATE_ORDERS_SQL = """
WITH days AS (
  SELECT date_id, ROW_NUMBER() OVER (ORDER BY date) AS idx
  FROM dim_date WHERE date >= DATE '2014-01-01' AND date < DATE '2024-07-20'),
k AS (SELECT COUNT(*) AS k FROM days),
ids AS (SELECT CAST(ROW_NUMBER() OVER () AS BIGINT) AS order_id FROM fact_orders),
h AS (
  SELECT order_id,
    1 + ('0x' || substr(md5('42:day:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % (SELECT k FROM k) AS day_idx,
    1 + ('0x' || substr(md5('42:product:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 1000 AS product_id,
    1 + ('0x' || substr(md5('42:store:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS store_id,
    1 + ('0x' || substr(md5('42:customer:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 1000 AS customer_id,
    1 + ('0x' || substr(md5('42:quantity:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 20 AS quantity_ordered,
    CAST(100 + ('0x' || substr(md5('42:amount:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 901 AS DECIMAL(10,2))
      AS order_amount,
    CAST((200 + ('0x' || substr(md5('42:discount:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 1300) / 10000.0
      AS DECIMAL(6,4)) AS dr,
    CAST((500 + ('0x' || substr(md5('42:shipping:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 1000) / 10000.0
      AS DECIMAL(6,4)) AS sr
  FROM ids),
m AS (
  SELECT h.*, d.date_id, CAST(ROUND(order_amount * dr, 2) AS DECIMAL(10,2)) AS disc,
    CAST(ROUND(order_amount * sr, 2) AS DECIMAL(10,2)) AS ship
  FROM h JOIN days d ON d.idx = h.day_idx)
SELECT order_id, CAST(date_id AS INTEGER) AS date_id, product_id, store_id, customer_id, quantity_ordered,
  order_amount, disc AS discount_amount, ship AS shipping_cost,
  CAST(order_amount - disc - ship AS DECIMAL(10,2)) AS total_amount
FROM m
"""

GENERATE_STORE_BURSTS_SQL = """
WITH c AS (SELECT 100 AS stores),
ids AS (SELECT unnest(range(1, c.stores + 1)) AS store_id FROM c),
stores AS (
  SELECT store_id,
    100 + ('0x' || substr(md5('42:burst_size:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 900 AS n
  FROM ids),
rows AS (
  SELECT store_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS line_no FROM stores),
h AS (
  SELECT store_id, line_no, CAST(store_id AS VARCHAR) || '-' || CAST(line_no AS VARCHAR) AS k FROM rows),
v AS (
  SELECT store_id, line_no,
    1 + ('0x' || substr(md5('42:burst_product:' || k), 1, 8))::BIGINT % 1000 AS product_id,
    1 + ('0x' || substr(md5('42:burst_customer:' || k), 1, 8))::BIGINT % 1000 AS customer_id,
    1 + ('0x' || substr(md5('42:burst_quantity:' || k), 1, 8))::BIGINT % 20 AS quantity_ordered,
    CAST(100 + ('0x' || substr(md5('42:burst_amount:' || k), 1, 8))::BIGINT % 900 AS DECIMAL(10,2)) AS order_amount,
    CAST((200 + ('0x' || substr(md5('42:discount:' || k), 1, 8))::BIGINT % 1300) / 10000.0 AS DECIMAL(6,4)) AS dr,
    CAST((500 + ('0x' || substr(md5('42:shipping:' || k), 1, 8))::BIGINT % 1000) / 10000.0 AS DECIMAL(6,4)) AS sr
  FROM h),
m AS (
  SELECT v.*, CAST(ROUND(order_amount * dr, 2) AS DECIMAL(10,2)) AS disc,
    CAST(ROUND(order_amount * sr, 2) AS DECIMAL(10,2)) AS ship FROM v)
SELECT store_id, line_no, (SELECT date_id FROM dim_date WHERE date = DATE '2024-07-28') AS date_id,
  product_id, customer_id, quantity_ordered, order_amount, disc AS discount_amount, ship AS shipping_cost,
  CAST(order_amount - disc - ship AS DECIMAL(10,2)) AS total_amount
FROM m
"""

GENERATE_PRODUCTS_SQL = """
WITH names AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT product_name AS value FROM dim_product
        WHERE product_name IS NOT NULL AND length(product_name) > 0)),
cats AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT category AS value FROM dim_product WHERE category IS NOT NULL AND length(category) > 0)),
brands AS (
  SELECT brand, ROW_NUMBER() OVER (ORDER BY n DESC, brand) AS idx
  FROM (SELECT brand, COUNT(*) AS n FROM dim_product WHERE brand IS NOT NULL GROUP BY brand)
  QUALIFY idx <= 5),
ids AS (SELECT CAST(ROW_NUMBER() OVER () AS BIGINT) AS product_id FROM dim_product),
h AS (
  SELECT product_id,
    1 + ('0x' || substr(md5('42:product_name:' || CAST(product_id AS VARCHAR)), 1, 8))::BIGINT
        % (SELECT COUNT(*) FROM names) AS name_idx,
    1 + ('0x' || substr(md5('42:category:' || CAST(product_id AS VARCHAR)), 1, 8))::BIGINT
        % (SELECT COUNT(*) FROM cats) AS cat_idx,
    1 + ('0x' || substr(md5('42:brand:' || CAST(product_id AS VARCHAR)), 1, 8))::BIGINT
        % (SELECT COUNT(*) FROM brands) AS brand_idx,
    CAST(100 + ('0x' || substr(md5('42:price:' || CAST(product_id AS VARCHAR)), 1, 8))::BIGINT % 901
         AS DECIMAL(10,2)) AS unit_price
  FROM ids)
SELECT h.product_id, n.value AS product_name, c.value AS category, b.brand, h.unit_price
FROM h JOIN names n ON n.idx = h.name_idx JOIN cats c ON c.idx = h.cat_idx JOIN brands b ON b.idx = h.brand_idx
"""

GENERATE_STORES_SQL = """
WITH cities AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT city AS value FROM dim_store WHERE city IS NOT NULL AND length(city) > 0)),
states AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT state AS value FROM dim_store WHERE state IS NOT NULL AND length(state) > 0)),
ids AS (SELECT CAST(ROW_NUMBER() OVER () AS BIGINT) AS store_id FROM dim_store),
h AS (
  SELECT store_id,
    1 + ('0x' || substr(md5('42:city:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % (SELECT COUNT(*) FROM cities) AS city_idx,
    1 + ('0x' || substr(md5('42:state:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % (SELECT COUNT(*) FROM states) AS state_idx,
    'The ' || ['Bright', 'Golden', 'Silver', 'Quiet', 'Rapid', 'Lucky', 'Humble', 'Royal', 'Sunny', 'Urban', 'Rustic', 'Modern', 'Friendly', 'Grand', 'Little', 'Nimble'][1 + ('0x' || substr(md5('42:adj:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 16]
      || ' ' || ['Market', 'Corner', 'Emporium', 'Depot', 'Bazaar', 'Outpost', 'Exchange', 'Arcade', 'Gallery', 'Pantry', 'Hub', 'Store', 'Shop', 'Trading Post'][1 + ('0x' || substr(md5('42:noun:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 14] AS store_name,
    ['Outlet', 'Flagship', 'Warehouse', 'Express'][1 + ('0x' || substr(md5('42:type:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 4] AS store_type,
    CAST(DATE '2014-01-01' + CAST(('0x' || substr(md5('42:open:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 4018 AS INTEGER) AS DATE) AS store_opening_date,
    regexp_replace(CAST(1 + ('0x' || substr(md5('42:house:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 9999 AS VARCHAR) || ' '
      || ['Bright', 'Golden', 'Silver', 'Quiet', 'Rapid', 'Lucky', 'Humble', 'Royal', 'Sunny', 'Urban', 'Rustic', 'Modern', 'Friendly', 'Grand', 'Little', 'Nimble'][1 + ('0x' || substr(md5('42:street_name:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 16] || ' '
      || ['Street', 'Avenue', 'Road', 'Lane', 'Court', 'Row', 'Crescent'][1 + ('0x' || substr(md5('42:street:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 7], '[,\\r\\n]+', ' ', 'g') AS address,
    ['North', 'South', 'East', 'West'][1 + ('0x' || substr(md5('42:region:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 4] AS region,
    ['Avery', 'Blake', 'Casey', 'Devon', 'Emery', 'Finley', 'Harper', 'Jordan', 'Kendall', 'Logan', 'Morgan', 'Parker', 'Quinn', 'Riley', 'Sawyer', 'Taylor'][1 + ('0x' || substr(md5('42:manager:' || CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 16] AS manager_name
  FROM ids)
SELECT h.store_id, h.store_name, h.store_type, h.store_opening_date, h.address,
  c.value AS city, s.value AS state, h.region, h.manager_name
FROM h JOIN cities c ON c.idx = h.city_idx JOIN states s ON s.idx = h.state_idx
"""

GENERATE_CUSTOMERS_SQL = """
WITH first_names AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT first_name AS value FROM dim_customer WHERE first_name IS NOT NULL AND length(first_name) > 0)),
last_names AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT last_name AS value FROM dim_customer WHERE last_name IS NOT NULL AND length(last_name) > 0)),
citys AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT city AS value FROM dim_customer WHERE city IS NOT NULL AND length(city) > 0)),
states AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT state AS value FROM dim_customer WHERE state IS NOT NULL AND length(state) > 0)),
countrys AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) AS idx
  FROM (SELECT DISTINCT country AS value FROM dim_customer WHERE country IS NOT NULL AND length(country) > 0)),
ids AS (SELECT CAST(ROW_NUMBER() OVER () AS BIGINT) AS customer_id FROM dim_customer),
h AS (
  SELECT customer_id,
    1 + ('0x' || substr(md5('42:first_name:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % (SELECT COUNT(*) FROM first_names) AS first_name_idx,
    1 + ('0x' || substr(md5('42:last_name:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % (SELECT COUNT(*) FROM last_names) AS last_name_idx,
    1 + ('0x' || substr(md5('42:city:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % (SELECT COUNT(*) FROM citys) AS city_idx,
    1 + ('0x' || substr(md5('42:state:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % (SELECT COUNT(*) FROM states) AS state_idx,
    1 + ('0x' || substr(md5('42:country:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % (SELECT COUNT(*) FROM countrys) AS country_idx,
    ['M', 'F', 'Others', 'Not Specified'][1 + ('0x' || substr(md5('42:gender:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 4] AS gender,
    CAST(DATE '1933-11-18' + CAST(('0x' || substr(md5('42:dob:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 26663 AS INTEGER) AS DATE) AS date_of_birth,
    printf('(555) %04d-%04d', ('0x' || substr(md5('42:phone1:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 10000, ('0x' || substr(md5('42:phone2:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 10000) AS phone_number,
    CAST(1 + ('0x' || substr(md5('42:house:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 9999 AS VARCHAR) AS house,
    ['Street', 'Avenue', 'Road', 'Lane', 'Court', 'Row', 'Crescent'][1 + ('0x' || substr(md5('42:street:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 7] AS street,
    CAST(1 + ('0x' || substr(md5('42:apt:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 999 AS VARCHAR) AS apt,
    lpad(CAST(('0x' || substr(md5('42:postal:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 100000 AS VARCHAR), 5, '0') AS postal_code,
    1 + ('0x' || substr(md5('42:loyalty:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 5 AS loyalty_program_id
  FROM ids),
j AS (
  SELECT h.*, f.value AS first_name, l.value AS last_name, c.value AS city, s.value AS state, k.value AS country
  FROM h JOIN first_names f ON f.idx = h.first_name_idx JOIN last_names l ON l.idx = h.last_name_idx
  JOIN citys c ON c.idx = h.city_idx JOIN states s ON s.idx = h.state_idx JOIN countrys k ON k.idx = h.country_idx)
SELECT customer_id, first_name, last_name, gender, date_of_birth,
  lower(regexp_replace(first_name, '[^\\p{L}\\p{N}]+', '', 'g')) || '.'
    || lower(regexp_replace(last_name, '[^\\p{L}\\p{N}]+', '', 'g')) || CAST(customer_id AS VARCHAR) || '@example.com' AS email,
  phone_number,
  regexp_replace(concat_ws(' ', house, last_name, street, 'Apt.', apt, city), '[,\\r\\n]+', ' ', 'g') AS address,
  city, state, postal_code, country, loyalty_program_id
FROM j
"""
