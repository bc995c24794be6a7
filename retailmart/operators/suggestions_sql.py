"""The suggestions of :mod:`retailmart.operators.suggestions` as SQL over the star."""

SUGGEST_PRODUCTS_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, product_id
    FROM fact_orders SEMI JOIN dim_product USING (product_id)
    WHERE customer_id IS NOT NULL
), buyers AS (
    SELECT product_id, COUNT(*) AS n FROM bought GROUP BY product_id
), common AS (
    SELECT a.product_id, b.product_id AS suggested_product_id, COUNT(*) AS common_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY ALL
), shares AS (
    SELECT c.*, CAST(common_buyers AS DOUBLE) / (x.n + y.n - common_buyers) AS similarity
    FROM common c JOIN buyers x USING (product_id) JOIN buyers y ON y.product_id = suggested_product_id
)
SELECT product_id, suggested_product_id, common_buyers, similarity,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_id
            ORDER BY similarity DESC, suggested_product_id) AS INTEGER) AS suggestion_rank
FROM shares
QUALIFY suggestion_rank <= 5
"""
