"""Plain SQL statements of the exact answers the approximate aggregates return, for tests."""

APPROX_HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS est_count FROM fact_orders
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, est_count FROM c
WHERE est_count >= 0.001 * (SELECT SUM(est_count) FROM c)
"""

APPROX_DISTINCT_CUSTOMERS_BY_STORE_MONTH_SQL = """
SELECT f.store_id, d.year, CAST(d.month AS INTEGER) AS month, COUNT(DISTINCT f.customer_id) AS distinct_customers
FROM fact_orders f JOIN dim_date d ON f.date_id = d.date_id
WHERE f.customer_id IS NOT NULL
GROUP BY 1, 2, 3
"""
