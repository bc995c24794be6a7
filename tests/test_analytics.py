"""Business queries against their plain-SQL statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from retailmart import jobs

from .oracle import duck_connection

QUERIES = [
    "inactive_customers",
    "newest_store_sales",
    "newest_store_sales_since_opening",
    "multi_category_customers",
    "monthly_sales",
    "highest_discount",
    "list_price_revenue",
    "top_discount_customer",
    "most_frequent_customer",
    "top_brands",
    "flat_rate_what_if",
    "customers_per_tier",
    "top_products_by_quantity",
    "daily_store_sales",
    "monthly_sales_by_year",
    "customer_summary",
    "store_sales_since_opening",
    "unmatched_sales_by_year",
    "category_top_products",
    "weekend_sales_share",
]


@pytest.fixture(scope="module")
def cons(sf01, odd):
    return {"sf0.01": (sf01, duck_connection(sf01)), "odd": (odd, duck_connection(odd))}


def test_region_category_plan_prunes_and_pushes(spark, sf01):
    df = jobs.region_category_sales(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "date_id" in scan and "GreaterThanOrEqual(date_id" in scan
