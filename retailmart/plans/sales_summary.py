"""A stored summary of sales per day, region and category that follows nightly file loads.

``start`` sums the order history once. Each ``update`` reads only the files that landed since
the last one and adds what they change: their own sums, less those of earlier landings of the
same files. Reports sum these changes and read no orders.

* ``<folder>/files/batch=<n>`` holds the sums by file, and a row without a day for every landing
  taken in, so that later corrections can be taken out again;
* ``<folder>/changes/batch=<n>`` holds the same sums without the files. It follows from the first,
  so an update that was stopped between the two is completed by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, lookback_start
from ..functions.ids import materialize
from ..operators import load
from ..schema import SUM_MONEY, Star
from ..sources.staged import data_lines, landed_between, utc_day

KEYS = ["date_id", "region", "category"]
SUMS = "date_id int, region string, category string, order_count bigint, amount_count bigint, total_sales decimal(38,2)"
FILES = f"file_name string, landed_at timestamp, {SUMS}"


def _sums(orders: DataFrame, star: Star, *by: str) -> DataFrame:
    """Orders of known days, stores and products, summed per day, region and category."""
    keys = [*by, "date_id", "store_id", "product_id"]
    return _added(
        orders.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("order_count"), F.count("total_amount").alias("amount_count"),
            F.sum("total_amount").alias("total_sales"),
        )
        .join(star.dim_date.select("date_id"), "date_id", "left_semi")
        .join(star.dim_store.select("store_id", "region"), "store_id")
        .join(star.dim_product.select("product_id", "category"), "product_id"), *by,
    )


def _added(sums: DataFrame, *by: str) -> DataFrame:
    """Sums of sums; a missing amount adds nothing."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return sums.groupBy(*by, *KEYS).agg(
        *[total(name).cast("bigint").alias(name) for name in ("order_count", "amount_count")],
        total("total_sales").cast("decimal(38,2)").alias("total_sales"),
    )


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = FILES if table == "files" else SUMS
    return spark.read.schema(f"{schema}, batch int").parquet(f"{folder}/{table}")


def _write(df: DataFrame, folder: str, table: str, batch: int) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{folder}/{table}/batch={batch}")


def start(star: Star, folder: str) -> None:
    """Sum all orders so far into a new ``folder``."""
    spark = star.fact_orders.sparkSession
    _write(spark.createDataFrame([(None,) * 8], FILES), folder, "files", 0)
    # As in later batches, a row without a day stands for the batch itself.
    _write(_sums(star.fact_orders, star).union(_added(_read(spark, folder, "files"))), folder, "changes", 0)


def update(
    spark: SparkSession, lines: DataFrame, star: Star, folder: str, run_date: dt.date, landed: DataFrame | None = None
) -> None:
    """Take in the order files that landed before ``run_date`` (00:00 UTC) and that no earlier update took.

    Of several landings of a file only the latest counts. Repeating an update changes nothing.
    ``landed`` is the list of landings in ``lines``, where it is at hand. An update reads few other
    lines than its own where they are stored ``by_landing_day``.
    """
    files = _read(spark, folder, "files")
    last = files.agg(F.max("batch")).first()[0]
    if last > _read(spark, folder, "changes").agg(F.max("batch")).first()[0]:
        _write_changes(spark, folder, last)
    key = ["file_name", "landed_at"]
    taken = files.filter("date_id is null and file_name is not null").select(key)
    landed = lines.select(key).distinct() if landed is None else landed.select(key)
    new = landed.filter(utc_day(F.col("landed_at")) < F.lit(run_date)).join(taken, key, "left_anti")
    latest = new.union(taken).groupBy("file_name").agg(F.max("landed_at").alias("latest"))
    new = materialize(new.join(latest, "file_name").withColumn("counts", F.expr("landed_at = latest")), "new-landings")
    day = utc_day(F.col("landed_at"))
    span = new.agg(F.min(day), F.max(day)).first()
    if span[0] is None:
        return
    counted, new = new.filter("counts").select(key), new.select(key)
    parsed = load.parse_bursts(data_lines(landed_between(lines, *span).join(counted, key, "left_semi")))
    added = _sums(load.accepted(parsed), star, *key)
    # All that a file has added and lost so far comes to what its last landing gave.
    before = _added(files.filter("date_id is not null").join(counted, "file_name", "left_semi"), "file_name").join(counted, "file_name")
    removed = before.select(*key, *KEYS, *[(-F.col(c)).alias(c) for c in ("order_count", "amount_count", "total_sales")])
    changes = added.unionByName(removed).unionByName(new, allowMissingColumns=True)
    _write(changes, folder, "files", last + 1)
    _write_changes(spark, folder, last + 1)


def _write_changes(spark: SparkSession, folder: str, batch: int) -> None:
    _write(_added(_read(spark, folder, "files").filter(F.col("batch") == batch)), folder, "changes", batch)


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and sales per day, region and category as they stand; groups without an order are left out."""
    return _added(_read(spark, folder, "changes")).filter("order_count > 0").select(
        *KEYS, "order_count", F.when(F.col("amount_count") > 0, F.col("total_sales")).cast(SUM_MONEY).alias("total_sales")
    )


def region_category_sales(
    summary: DataFrame, dim_date: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, months: int | None = 12
) -> DataFrame:
    """Sales per region and category in the look-back, largest first, from the summary alone."""
    since = lookback_start(as_of, months)
    days = dim_date if since is None else dim_date.filter(F.col("date") >= F.lit(since))
    return (
        summary.join(days.select("date_id"), "date_id", "left_semi").groupBy("region", "category")
        .agg(F.sum("total_sales").cast(SUM_MONEY).alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("region"), F.asc_nulls_last("category"))
    )
