"""Plain SQL statements of customer scores, for tests."""

CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT f.customer_id,
         CAST(date_diff('day', MAX(d.date), DATE '2024-11-17') AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS monetary
  FROM fact_orders f JOIN dim_date d ON f.date_id = d.date_id
  WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(6 - NTILE(5) OVER (ORDER BY recency_days ASC, customer_id) AS INTEGER) AS r_score,
  CAST(6 - NTILE(5) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
  CAST(6 - NTILE(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS INTEGER) AS m_score
FROM c
"""
