"""The tables of :mod:`retailmart.operators.sales_tables` as SQL over the star."""

SALES_REPORT_TABLE_SQL = """
SELECT f.order_id, d.date, d.year, d.quarter, CAST(d.month AS INTEGER) AS month, d.is_weekend,
       p.product_name, p.category, p.brand, s.store_name, s.store_type, s.region, s.manager_name,
       f.customer_id, c.country, l.program_name, l.program_tier, f.quantity_ordered,
       f.order_amount, f.discount_amount, f.shipping_cost, f.total_amount
FROM fact_orders f
LEFT JOIN dim_date d USING (date_id)
LEFT JOIN dim_product p USING (product_id)
LEFT JOIN dim_store s USING (store_id)
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_loyalty_program l ON l.loyalty_program_id = c.loyalty_program_id
"""

REGION_SALES_RANK_BY_MONTH_SQL = """
WITH sales AS (
    SELECT d.year, CAST(d.month AS INTEGER) AS month, s.region,
           CAST(SUM(f.total_amount) AS DECIMAL(20, 2)) AS total_sales
    FROM fact_orders f JOIN dim_date d USING (date_id) JOIN dim_store s USING (store_id)
    GROUP BY ALL
)
SELECT year, month, region, total_sales,
       CAST(ROW_NUMBER() OVER (PARTITION BY year, month
            ORDER BY total_sales DESC NULLS LAST, region NULLS LAST) AS INTEGER) AS sales_rank,
       CAST(total_sales AS DOUBLE)
           / NULLIF(CAST(SUM(total_sales) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS sales_share
FROM sales
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH sales AS (
    SELECT p.product_id, CAST(COALESCE(SUM(f.total_amount), 0) AS DECIMAL(20, 2)) AS total_sales
    FROM dim_product p LEFT JOIN fact_orders f USING (product_id)
    GROUP BY p.product_id
), ranked AS (
    SELECT *, ROW_NUMBER() OVER best AS sales_rank, SUM(total_sales) OVER best AS upto,
           SUM(total_sales) OVER () AS whole
    FROM sales
    WINDOW best AS (ORDER BY total_sales DESC, product_id)
)
SELECT product_id, total_sales, CAST(sales_rank AS INTEGER) AS sales_rank,
       CAST(upto AS DOUBLE) / NULLIF(CAST(whole AS DOUBLE), 0) AS cumulative_share,
       CASE WHEN 100 * (upto - total_sales) < 80 * whole THEN 'A'
            WHEN 100 * (upto - total_sales) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
