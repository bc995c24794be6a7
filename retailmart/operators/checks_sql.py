"""Plain SQL statements of the quality checks, for tests."""

CHECK_KEYS_SQL = """
SELECT 'dim_date.date_id' AS constraint_name, 'null_key' AS kind, COUNT(*) FILTER (WHERE date_id IS NULL) AS bad_rows FROM dim_date
UNION ALL
SELECT 'dim_date.date_id', 'duplicate_key', CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'dim_loyalty_program.loyalty_program_id' AS constraint_name, 'null_key' AS kind, COUNT(*) FILTER (WHERE loyalty_program_id IS NULL) AS bad_rows FROM dim_loyalty_program
UNION ALL
SELECT 'dim_loyalty_program.loyalty_program_id', 'duplicate_key', CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM dim_loyalty_program WHERE loyalty_program_id IS NOT NULL GROUP BY loyalty_program_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'dim_customer.customer_id' AS constraint_name, 'null_key' AS kind, COUNT(*) FILTER (WHERE customer_id IS NULL) AS bad_rows FROM dim_customer
UNION ALL
SELECT 'dim_customer.customer_id', 'duplicate_key', CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'dim_product.product_id' AS constraint_name, 'null_key' AS kind, COUNT(*) FILTER (WHERE product_id IS NULL) AS bad_rows FROM dim_product
UNION ALL
SELECT 'dim_product.product_id', 'duplicate_key', CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'dim_store.store_id' AS constraint_name, 'null_key' AS kind, COUNT(*) FILTER (WHERE store_id IS NULL) AS bad_rows FROM dim_store
UNION ALL
SELECT 'dim_store.store_id', 'duplicate_key', CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM dim_store WHERE store_id IS NOT NULL GROUP BY store_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'fact_orders.order_id' AS constraint_name, 'null_key' AS kind, COUNT(*) FILTER (WHERE order_id IS NULL) AS bad_rows FROM fact_orders
UNION ALL
SELECT 'fact_orders.order_id', 'duplicate_key', CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'fact_orders.date_id', 'orphan', COUNT(*) FROM fact_orders x WHERE x.date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date y WHERE y.date_id = x.date_id)
UNION ALL
SELECT 'fact_orders.product_id', 'orphan', COUNT(*) FROM fact_orders x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'fact_orders.store_id', 'orphan', COUNT(*) FROM fact_orders x WHERE x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'fact_orders.customer_id', 'orphan', COUNT(*) FROM fact_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'dim_customer.loyalty_program_id', 'orphan', COUNT(*) FROM dim_customer x WHERE x.loyalty_program_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_loyalty_program y WHERE y.loyalty_program_id = x.loyalty_program_id)
"""

CHECK_WIDTHS_SQL = """
SELECT 'dim_customer' AS table_name, 'first_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(first_name) > 100) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'last_name' AS column_name, 300 AS max_length, COUNT(*) FILTER (WHERE length(last_name) > 300) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'gender' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(gender) > 50) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'email' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(email) > 100) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'phone_number' AS column_name, 300 AS max_length, COUNT(*) FILTER (WHERE length(phone_number) > 300) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'address' AS column_name, 900 AS max_length, COUNT(*) FILTER (WHERE length(address) > 900) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'city' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(city) > 100) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'state' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(state) > 100) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'postal_code' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(postal_code) > 100) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'country' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(country) > 100) AS over_length FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, 'product_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(product_name) > 100) AS over_length FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'category' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(category) > 50) AS over_length FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'brand' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(brand) > 50) AS over_length FROM dim_product
UNION ALL
SELECT 'dim_store' AS table_name, 'store_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(store_name) > 100) AS over_length FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'store_type' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(store_type) > 50) AS over_length FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'address' AS column_name, 255 AS max_length, COUNT(*) FILTER (WHERE length(address) > 255) AS over_length FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'city' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(city) > 50) AS over_length FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'state' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(state) > 50) AS over_length FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'region' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(region) > 50) AS over_length FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'manager_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(manager_name) > 100) AS over_length FROM dim_store
UNION ALL
SELECT 'dim_loyalty_program' AS table_name, 'program_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(program_name) > 100) AS over_length FROM dim_loyalty_program
UNION ALL
SELECT 'dim_loyalty_program' AS table_name, 'program_tier' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(program_tier) > 50) AS over_length FROM dim_loyalty_program
"""

CHECK_TOTAL_IDENTITY_SQL = """
SELECT order_id,
       CAST(total_amount - (order_amount - discount_amount - shipping_cost) AS DECIMAL(13,2)) AS difference
FROM fact_orders
WHERE order_amount IS NOT NULL AND discount_amount IS NOT NULL AND shipping_cost IS NOT NULL
  AND total_amount IS NOT NULL
  AND total_amount <> order_amount - (discount_amount + shipping_cost)
"""

FIND_REPEATED_ORDERS_SQL = """
WITH g AS (
  SELECT order_id, MIN(order_id) OVER (PARTITION BY date_id, product_id, store_id, customer_id,
      quantity_ordered, order_amount, discount_amount, shipping_cost, total_amount) AS kept_order_id
  FROM fact_orders)
SELECT order_id, kept_order_id FROM g WHERE order_id <> kept_order_id
"""

FIND_DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (SELECT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS k FROM dim_customer),
m AS (SELECT k, MIN(customer_id) AS first_id FROM k WHERE k IS NOT NULL AND k <> '' GROUP BY k)
SELECT k.customer_id, m.first_id AS same_as_customer_id
FROM k JOIN m ON k.k = m.k WHERE k.customer_id <> m.first_id
"""
