"""Ready-to-run jobs: each takes a SparkSession and a warehouse folder.

A warehouse folder holds one Parquet dataset per table (``<name>.parquet``):
the six star tables and the five staged-lines tables. Every job reads what it
needs from the folder and returns a DataFrame; parameters take their business
defaults. Library functions with full parameter lists live in the
``operators``, ``sources``, ``plans`` and ``streaming`` packages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import DEFAULT_AS_OF, date_key, key_date
from .functions.ids import materialize, scratch_path, table_name
from .operators import analytics, approx, checks, customers, forecast, generate, load, repairs, sales_tables, suggestions
from .plans import incremental, sales_summary, warehouse
from .schema import STAGED_TABLES, read_star, read_table
from .sources import staged
from .streaming import merge


# ------------------------------------------------------- star business queries


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.inactive_customers(read_star(spark, folder))


def newest_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.newest_store_sales(read_star(spark, folder))


def newest_store_sales_since_opening(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.newest_store_sales(read_star(spark, folder), since_opening=True)


def multi_category_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.multi_category_customers(read_star(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_sales(read_star(spark, folder))


def highest_discount(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.highest_discount(read_star(spark, folder))


def list_price_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.list_price_revenue(read_star(spark, folder))


def top_discount_customer(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_discount_customer(read_star(spark, folder))


def most_frequent_customer(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.most_frequent_customer(read_star(spark, folder))


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_brands(read_star(spark, folder))


def flat_rate_what_if(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.flat_rate_what_if(read_star(spark, folder))


def customers_per_tier(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customers_per_tier(read_star(spark, folder))


def region_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_category_sales(read_star(spark, folder))


def top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_by_quantity(read_star(spark, folder))


def loyalty_program_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.loyalty_program_sales(read_star(spark, folder))


def loyalty_tier_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.loyalty_tier_sales(read_star(spark, folder))


def manager_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.manager_revenue(read_star(spark, folder))


def store_average_order(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_average_order(read_star(spark, folder))


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_store_sales(read_star(spark, folder))


def monthly_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_sales_by_year(read_star(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_summary(read_star(spark, folder))


def store_sales_since_opening(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_sales_since_opening(read_star(spark, folder))


def unmatched_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unmatched_sales_by_year(read_star(spark, folder))


def category_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_top_products(read_star(spark, folder))


def weekend_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekend_sales_share(read_star(spark, folder))


# ------------------------------------------------------------ quality checks


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_keys(read_star(spark, folder))


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_widths(read_star(spark, folder))


def check_total_identity(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_total_identity(read_table(spark, folder, "fact_orders"))


def find_repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    return checks.find_repeated_orders(read_table(spark, folder, "fact_orders"))


def find_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return checks.find_duplicate_customers(read_table(spark, folder, "dim_customer"))


# ------------------------------------------------------------------ repairs


def reset_opening_dates(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.reset_opening_dates(read_table(spark, folder, "dim_store"))


def mark_recent_stores(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.mark_recent_stores(read_table(spark, folder, "dim_store"))


def enforce_minimum_age(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.enforce_minimum_age(read_table(spark, folder, "dim_customer"))


def repair_pre_opening_orders(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return repairs.repair_pre_opening_orders(star.fact_orders, star.dim_store, star.dim_date)


def apply_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Repairs in order, written to a fresh folder under the checkpoint folder."""
    return warehouse.apply_repairs(read_star(spark, folder), scratch_path(spark, "repairs"))


# ------------------------------------------------------- landed raw files


def _staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return staged.read_staged(spark, folder, name)


def scan_staged_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return staged.scan_staged_bursts(_staged(spark, folder, "staged_burst_lines"))


def staged_project(spark: SparkSession, folder: str) -> DataFrame:
    return staged.staged_project(_staged(spark, folder, "staged_customer_lines"))


def staged_count(spark: SparkSession, folder: str) -> DataFrame:
    return staged.staged_count(_staged(spark, folder, "staged_customer_lines"))


def staged_filter(spark: SparkSession, folder: str) -> DataFrame:
    return staged.staged_filter(_staged(spark, folder, "staged_customer_lines"))


def staged_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return staged.staged_tier_counts(
        _staged(spark, folder, "staged_customer_lines"),
        _staged(spark, folder, "staged_loyalty_lines"),
    )


def staged_customer_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return staged.staged_customer_tiers(
        _staged(spark, folder, "staged_customer_lines"),
        _staged(spark, folder, "staged_loyalty_lines"),
    )


def list_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return staged.list_staged_files(
        {name: _staged(spark, folder, name) for name in STAGED_TABLES}
    )


def late_burst_files(spark: SparkSession, folder: str) -> DataFrame:
    return staged.late_burst_files(_staged(spark, folder, "staged_burst_lines"))


def burst_store_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return staged.burst_store_mismatch(_staged(spark, folder, "staged_burst_lines"))


def staged_burst_store_day_sales(spark: SparkSession, folder: str) -> DataFrame:
    return load.staged_burst_store_day_sales(_staged(spark, folder, "staged_burst_lines"))


def staged_new_customers_above_id(spark: SparkSession, folder: str) -> DataFrame:
    return load.staged_new_customers_above_id(_staged(spark, folder, "staged_customer_lines"))


# -------------------------------------------------------------------- loads


def split_burst_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return load.split_burst_rejects(_staged(spark, folder, "staged_burst_lines"))


def split_customer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return load.split_customer_rejects(_staged(spark, folder, "staged_customer_lines"))


def load_store_bursts(spark: SparkSession, folder: str) -> DataFrame:
    result = load.load_store_bursts(
        _staged(spark, folder, "staged_burst_lines"), read_table(spark, folder, "fact_orders")
    )
    return load.store_load(result, scratch_path(spark, "loads"), "store_bursts")


def load_customer_file(spark: SparkSession, folder: str) -> DataFrame:
    result = load.load_customer_file(
        _staged(spark, folder, "staged_customer_lines"), read_table(spark, folder, "dim_customer")
    )
    return load.store_load(result, scratch_path(spark, "loads"), "customer_file")


def load_store_file(spark: SparkSession, folder: str) -> DataFrame:
    result = load.load_store_file(
        _staged(spark, folder, "staged_store_lines"), read_table(spark, folder, "dim_store")
    )
    return load.store_load(result, scratch_path(spark, "loads"), "store_file")


def load_product_file(spark: SparkSession, folder: str) -> DataFrame:
    result = load.load_product_file(
        _staged(spark, folder, "staged_product_lines"), read_table(spark, folder, "dim_product")
    )
    return load.store_load(result, scratch_path(spark, "loads"), "product_file")


def load_loyalty_file(spark: SparkSession, folder: str) -> DataFrame:
    result = load.load_loyalty_file(_staged(spark, folder, "staged_loyalty_lines"))
    return load.store_load(result, scratch_path(spark, "loads"), "loyalty_file")


def load_new_landings(spark: SparkSession, folder: str, run_dates: list[dt.date] | None = None) -> DataFrame:
    """Nightly loads of all file sets, one per date; by default the day after each day with landings.

    The loyalty table starts empty, as its extract is complete.
    """
    star = read_star(spark, folder)
    staged_lines = {n: staged.by_landing_day(_staged(spark, folder, n)) for n in STAGED_TABLES}
    stored = scratch_path(spark, "warehouse")
    incremental.start(star.replace(dim_loyalty_program=star.dim_loyalty_program.limit(0)), stored)
    landed = materialize(incremental.landings(staged_lines), "landings")
    dates = incremental.run_dates(landed) if run_dates is None else sorted(run_dates)
    for date in dates:
        incremental.load_landings(spark, staged_lines, stored, date, landed)
    return incremental.run_report(spark, stored, dates)


def update_sales_summary(spark: SparkSession, folder: str, run_dates: list[dt.date] | None = None) -> DataFrame:
    """Sales per day, region and category after one update per date; by default the day after each day with landings."""
    star, lines = read_star(spark, folder), staged.by_landing_day(_staged(spark, folder, "staged_burst_lines"))
    stored = scratch_path(spark, "sales-summary")
    sales_summary.start(star, stored)
    landed = materialize(lines.select("file_name", "landed_at").distinct(), "landings")
    for date in incremental.run_dates(landed) if run_dates is None else sorted(run_dates):
        sales_summary.update(spark, lines, star, stored, date, landed)
    return sales_summary.sales_summary(spark, stored)


def region_category_sales_with_bursts(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    bursts = load.accepted_bursts(_staged(spark, folder, "staged_burst_lines"))
    return analytics.region_category_sales_with_orders(star, bursts)


# ------------------------------------------------------- warehouse publish


def build_sales_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales table, written and read back."""
    return materialize(sales_tables.sales_report_table(read_star(spark, folder)), "sales-report")


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer and order tables without repeated registrations, and report on them."""
    kept, orders, removed = repairs.merge_duplicate_customers(
        read_table(spark, folder, "dim_customer"), read_table(spark, folder, "fact_orders")
    )
    return repairs.merged_customer_report(materialize(kept, "customers"), materialize(orders, "orders"), removed)


def materialize_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star into a fresh database located under the checkpoint folder."""
    name = table_name("retail_star")
    return warehouse.materialize_star(
        read_star(spark, folder), name, replace=True, location=scratch_path(spark, name)
    )


def export_star_csv(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.export_star_csv(read_star(spark, folder), scratch_path(spark, "star-csv"))


def export_store_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """The last week of orders as per-store, per-day CSV outputs."""
    star = read_star(spark, folder)
    last = star.fact_orders.join(
        star.dim_date.select("date_id"), "date_id", "left_semi"
    ).agg({"date_id": "max"}).first()[0]
    if last is None:
        return warehouse.export_store_day_files(star, 0, -1, scratch_path(spark, "store-days"))
    first = date_key(key_date(last) - dt.timedelta(days=6))
    return warehouse.export_store_day_files(star, first, last, scratch_path(spark, "store-days"))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    name = table_name("retail_refresh")
    return warehouse.refresh_warehouse(
        read_star(spark, folder),
        {n: _staged(spark, folder, n) for n in STAGED_TABLES},
        name,
        scratch_path(spark, "quarantine"),
        location=scratch_path(spark, name),
    ).tables


def merge_relanded_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """First landings loaded as a stream takes them, then later landings merged in."""
    lines = _staged(spark, folder, "staged_burst_lines")
    fact = read_table(spark, folder, "fact_orders")
    first = load.load_store_bursts(lines, fact, landing="earliest").lineage
    merged = merge.merge_relanded_bursts(first, lines, fact)
    return merged.drop("landed_at")


# ---------------------------------------------------------------- generation


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar rebuilt over the stored calendar's own first and last day."""
    days = read_table(spark, folder, "dim_date")
    row = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return generate.build_dim_date(spark, row["lo"], row["hi"])


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """As many invented customers as the customer table holds."""
    customers = read_table(spark, folder, "dim_customer")
    return generate.generate_customers(customers, customers.count(), DEFAULT_AS_OF)


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """As many invented products as the product table holds, over its five main brands."""
    products = read_table(spark, folder, "dim_product")
    brands = [
        r["brand"]
        for r in products.filter(F.col("brand").isNotNull())
        .groupBy("brand").count()
        .orderBy(F.col("count").desc(), F.col("brand"))
        .limit(5)
        .collect()
    ]
    return generate.generate_products(products, products.count(), brands)


def generate_stores(spark: SparkSession, folder: str) -> DataFrame:
    stores = read_table(spark, folder, "dim_store")
    return generate.generate_stores(stores, stores.count())


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """As many invented orders as the fact holds, over the fact's own key ranges."""
    fact = read_table(spark, folder, "fact_orders")
    return generate.generate_orders(read_table(spark, folder, "dim_date"), fact.count())


def generate_store_bursts(spark: SparkSession, folder: str, stores: int = 100) -> DataFrame:
    """One day of orders for ``stores`` stores, also written as one landing file per store."""
    day = "2024-07-28"
    stored = materialize(
        generate.generate_store_bursts(read_table(spark, folder, "dim_date"), day, stores=stores), "bursts"
    )
    generate.write_store_burst_files(stored, scratch_path(spark, "burst-files"), day)
    return stored


def derive_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return generate.derive_order_amounts(read_table(spark, folder, "fact_orders"))


# ------------------------------------------------- sketches and customer models


def approx_distinct_customers_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_store_month(read_star(spark, folder))


def approx_total_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_total_quantiles_by_region(read_star(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(read_table(spark, folder, "fact_orders"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm_scores(read_star(spark, folder))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segments_kmeans(read_star(spark, folder))


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.churn_risk_scores(read_star(spark, folder))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.monthly_sales_forecast(read_star(spark, folder))


# ------------------------------------------------------------ further reports


def load_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_file_report({n: _staged(spark, folder, n) for n in STAGED_TABLES})


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_purchase_rate(read_star(spark, folder))


def store_opening_cohort_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_opening_cohort_sales(read_star(spark, folder))


def discount_rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.discount_rate_drift(read_star(spark, folder))


def customer_first_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_first_purchase_cohorts(read_star(spark, folder))


def store_day_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_day_of_week_profile(read_star(spark, folder))


def product_price_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_price_band_sales(read_star(spark, folder))


def late_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    return load.late_file_impact(_staged(spark, folder, "staged_burst_lines"))


def customer_store_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_store_loyalty(read_star(spark, folder))


def region_sales_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales_tables.region_sales_rank_by_month(read_star(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return sales_tables.product_abc_classes(read_star(spark, folder))


def suggest_products(spark: SparkSession, folder: str) -> DataFrame:
    return suggestions.suggest_products(read_star(spark, folder))
