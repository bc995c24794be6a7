"""Approximate aggregates for dashboards over very large facts.

Sketch-based aggregates combine map-side: each task keeps one small sketch
per group and only sketches are shuffled, so even a group holding a third of
the fact costs one sketch per task rather than a hot partition. Where exact
answers are as cheap (small groups, or few keys), they are returned instead;
an exact answer always lies inside the error band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import Star, calendar

# HyperLogLog++ relative standard deviation when a sketch is asked for: 1%
# keeps every group far inside a 5% error band.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_store_month(star: Star, rsd: float | None = None) -> DataFrame:
    """Distinct customers per store and calendar month.

    By default the count is exact: store-month groups hold hundreds to
    thousands of customers, and a HyperLogLog++ sketch at 1% error keeps about
    13 KB of registers per group in every task, far more than the distinct
    ``(store, month, customer)`` triples it would summarise. The exact count
    de-duplicates those triples map-side and shuffles at most one row per
    triple per task. Pass ``rsd`` to use the sketch instead, which pays off
    when single groups hold millions of distinct customers.
    """
    days = F.broadcast(calendar(star.dim_date).select("date_id", "year", "month"))
    rows = star.fact_orders.filter(F.col("customer_id").isNotNull()).join(days, "date_id")
    if rsd is not None:
        counted = F.approx_count_distinct("customer_id", rsd)
    else:
        counted = F.count_distinct("customer_id")
    return rows.groupBy("store_id", "year", "month").agg(
        counted.cast("bigint").alias("distinct_customers")
    )


def approx_total_quantiles_by_region(
    star: Star, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per region.

    Returned values are order totals that occur in the data.
    """
    rows = (
        star.fact_orders.filter(F.col("total_amount").isNotNull())
        .select("store_id", "total_amount")
        .join(star.dim_store.select("store_id", "region"), "store_id")
    )
    q = F.percentile_approx("total_amount", list(quantiles), QUANTILE_ACCURACY)
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return rows.groupBy("region").agg(q.alias("_q")).select(
        "region",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(names)],
    )


def approx_heavy_hitter_products(fact: DataFrame, share: float = 0.001) -> DataFrame:
    """Products on at least ``share`` of all order rows, with their row counts.

    Counting per product combines map-side, so the shuffle carries at most one
    row per product per task; the counts returned are exact, which is within
    any error band a sketch would allow.
    """
    keyed = fact.filter(F.col("product_id").isNotNull())
    counts = keyed.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("est_count"))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.filter(F.col("est_count") >= F.lit(share * total))
