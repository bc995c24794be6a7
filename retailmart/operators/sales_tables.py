"""Tables that sales reports and assortment decisions are made from."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import consecutive_ids
from ..schema import FACT_MEASURES, SUM_MONEY, Star, calendar
from .analytics import dated_orders

BLOCK_ROWS = 100_000


def sales_report_table(star: Star) -> DataFrame:
    """Every order with its calendar, product, store, customer and loyalty attributes.

    Orders whose ids are null or unknown stay, with nulls for what they do not reach.
    """
    days = calendar(star.dim_date).select("date_id", "date", "year", "quarter", "month", "is_weekend")
    products = star.dim_product.select("product_id", "product_name", "category", "brand")
    stores = star.dim_store.select("store_id", "store_name", "store_type", "region", "manager_name")
    programs = star.dim_loyalty_program.select("loyalty_program_id", "program_name", "program_tier")
    customers = star.dim_customer.select("customer_id", "country", "loyalty_program_id").join(
        programs, "loyalty_program_id", "left"
    )
    return (
        star.fact_orders.join(F.broadcast(days), "date_id", "left")  # one row per day
        .join(products, "product_id", "left")
        .join(stores, "store_id", "left")
        .join(customers, "customer_id", "left")
        .select(
            "order_id", "date", "year", "quarter", "month", "is_weekend", "product_name", "category", "brand",
            "store_name", "store_type", "region", "manager_name", "customer_id", "country",
            "program_name", "program_tier", "quantity_ordered", *FACT_MEASURES,
        )
    )


def region_sales_rank_by_month(star: Star) -> DataFrame:
    """Each month's store regions ranked by sales, with their share of the month."""
    sales = lambda: F.sum("total_sales").cast(SUM_MONEY).alias("total_sales")
    per_store = dated_orders(star, day_columns=("year", "month")).groupBy("year", "month", "store_id").agg(
        F.sum("total_amount").alias("total_sales")
    )
    regions = per_store.join(star.dim_store.select("store_id", "region"), "store_id").groupBy(
        "year", "month", "region"
    ).agg(sales())
    month = Window.partitionBy("year", "month")
    rank = F.row_number().over(month.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("region")))
    whole = F.sum("total_sales").over(month)
    return regions.select(
        "year", "month", "region", "total_sales", rank.alias("sales_rank"),
        F.when(whole != 0, F.col("total_sales").cast("double") / whole.cast("double")).alias("sales_share"),
    )


def product_abc_classes(star: Star, a: str = "0.80", b: str = "0.95") -> DataFrame:
    """Products ranked by sales and classed A, B or C by the share that better ones already make up.

    Ranks are given without sorting all products in one task. Running sums are taken
    within blocks of ranks, and over the blocks' totals.
    """
    sums = star.fact_orders.groupBy("product_id").agg(F.sum("total_amount").alias("s"))
    products = star.dim_product.select("product_id").join(sums, "product_id", "left").select(
        "product_id", F.coalesce("s", F.lit(0)).cast(SUM_MONEY).alias("total_sales")
    )
    ranked = consecutive_ids(products, [F.desc("total_sales"), F.asc("product_id")], 1, "sales_rank").withColumn(
        "block", F.floor((F.col("sales_rank") - 1) / BLOCK_ROWS)
    )
    order = Window.orderBy("block")
    blocks = ranked.groupBy("block").agg(F.sum("total_sales").alias("s")).select(
        "block", (F.sum("s").over(order) - F.col("s")).alias("before"),
        F.sum("s").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("whole"),
    )
    upto = F.col("before") + F.sum("total_sales").over(Window.partitionBy("block").orderBy("sales_rank"))
    summed = ranked.join(F.broadcast(blocks), "block").withColumn("upto", upto.cast("decimal(28,2)"))
    whole, better = F.col("whole").cast("decimal(28,2)"), F.col("upto") - F.col("total_sales")
    return summed.select(
        "product_id", "total_sales", F.col("sales_rank").cast("int").alias("sales_rank"),
        F.when(whole != 0, F.col("upto").cast("double") / whole.cast("double")).alias("cumulative_share"),
        F.when(better < whole * F.lit(Decimal(a)), "A").when(better < whole * F.lit(Decimal(b)), "B")
        .otherwise("C").alias("abc_class"),
    )
