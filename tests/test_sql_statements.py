"""Checks, repairs, derivations and stage listings against their SQL statements."""

from __future__ import annotations

import pytest

from retailmart import jobs
from retailmart.operators import checks_sql, generate_sql, repairs_sql, sales_tables_sql, suggestions_sql
from retailmart.sources import staged_sql

from .oracle import assert_matches, duck_connection

CASES = [
    ("check_keys", checks_sql.CHECK_KEYS_SQL),
    ("check_widths", checks_sql.CHECK_WIDTHS_SQL),
    ("check_total_identity", checks_sql.CHECK_TOTAL_IDENTITY_SQL),
    ("find_repeated_orders", checks_sql.FIND_REPEATED_ORDERS_SQL),
    ("find_duplicate_customers", checks_sql.FIND_DUPLICATE_CUSTOMERS_SQL),
    ("reset_opening_dates", repairs_sql.RESET_OPENING_DATES_SQL),
    ("mark_recent_stores", repairs_sql.MARK_RECENT_STORES_SQL),
    ("enforce_minimum_age", repairs_sql.ENFORCE_MINIMUM_AGE_SQL),
    ("repair_pre_opening_orders", repairs_sql.REPAIR_PRE_OPENING_ORDERS_SQL),
    ("merge_duplicate_customers", repairs_sql.MERGE_DUPLICATE_CUSTOMERS_SQL),
    ("build_sales_report_table", sales_tables_sql.SALES_REPORT_TABLE_SQL),
    ("region_sales_rank_by_month", sales_tables_sql.REGION_SALES_RANK_BY_MONTH_SQL),
    ("product_abc_classes", sales_tables_sql.PRODUCT_ABC_CLASSES_SQL),
    ("suggest_products", suggestions_sql.SUGGEST_PRODUCTS_SQL),
    ("derive_order_amounts", generate_sql.DERIVE_ORDER_AMOUNTS_SQL),
    ("build_dim_date", generate_sql.BUILD_DIM_DATE_SQL),
    ("generate_orders", generate_sql.GENERATE_ORDERS_SQL),
    ("generate_store_bursts", generate_sql.GENERATE_STORE_BURSTS_SQL),
    ("generate_products", generate_sql.GENERATE_PRODUCTS_SQL),
    ("generate_stores", generate_sql.GENERATE_STORES_SQL),
    ("generate_customers", generate_sql.GENERATE_CUSTOMERS_SQL),
    ("list_staged_files", staged_sql.LIST_STAGED_FILES_SQL),
    ("late_burst_files", staged_sql.LATE_BURST_FILES_SQL),
]


@pytest.fixture(scope="module")
def cons(sf01, odd):
    return {"sf0.01": (sf01, duck_connection(sf01)), "odd": (odd, duck_connection(odd))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, cons, which, name, sql):
    folder, con = cons[which]
    assert_matches(getattr(jobs, name)(spark, folder), con, sql)
