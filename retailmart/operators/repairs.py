"""Data repairs: each returns the whole corrected table as a new DataFrame.

Random choices use :mod:`retailmart.functions.draws`, so the same seed gives
the same repaired values for the same keys on any cluster layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, add_years, to_date
from ..functions.draws import draw
from ..functions.ids import materialize
from ..schema import CUSTOMER_COLUMNS, FACT_COLUMNS, STORE_COLUMNS, SUM_MONEY, calendar
from .checks import find_duplicate_customers

DEFAULT_SEED = 42


def reset_opening_dates(
    stores: DataFrame,
    seed: int = DEFAULT_SEED,
    start: str | dt.date = "2014-01-01",
    span: int = 3000,
) -> DataFrame:
    """Give every store an opening date ``start + 0..span`` days."""
    offset = draw(seed, "open", F.col("store_id"), 0, span).cast("int")
    new = F.date_add(F.lit(to_date(start)), offset)
    return stores.withColumn("store_opening_date", new).select(*STORE_COLUMNS)


def mark_recent_stores(
    stores: DataFrame,
    seed: int = DEFAULT_SEED,
    lo: int = 91,
    hi: int = 100,
    anchor: str | dt.date = "2024-11-16",
    span: int = 360,
) -> DataFrame:
    """Move stores ``lo..hi`` to open ``anchor + 0..span`` days; others keep their date."""
    offset = draw(seed, "recent", F.col("store_id"), 0, span).cast("int")
    new = F.date_add(F.lit(to_date(anchor)), offset)
    chosen = F.col("store_id").between(lo, hi)
    return stores.withColumn(
        "store_opening_date", F.when(chosen, new).otherwise(F.col("store_opening_date"))
    ).select(*STORE_COLUMNS)


def enforce_minimum_age(
    customers: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, years: int = 12
) -> DataFrame:
    """Move birth dates of customers younger than ``years`` on ``as_of`` back by ``years``.

    Someone turning ``years`` on ``as_of`` is old enough. A 29 February birth
    date moved to a non-leap year becomes 28 February.
    """
    cutoff = add_years(to_date(as_of), -years)
    dob = customers["date_of_birth"]
    under = dob.isNotNull() & (dob > F.lit(cutoff))
    moved = F.when(under, F.add_months(dob, -12 * years)).otherwise(dob)
    return customers.select(
        *[moved.alias(c) if c == "date_of_birth" else customers[c] for c in customers.columns],
        under.alias("was_under_age"),
    )


def repair_pre_opening_orders(
    fact: DataFrame,
    stores: DataFrame,
    dim_date: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Move orders dated before their store opened to ``k/10`` of the way to ``as_of``.

    With ``o`` the opening date and ``D`` the days from ``o`` to ``as_of``, the
    new day is ``o + (D*k + 5) div 10`` for ``k`` drawn in ``1..10`` per order.
    ``repair_status`` is ``ok`` for orders that need nothing, ``repaired``
    when the new day is a calendar day (its key replaces ``date_id``) and
    ``unrepairable`` otherwise (the store opens after ``as_of``, or the new day
    is outside the calendar); only ``date_id`` ever changes.

    One pass: the calendar is broadcast twice (by key and by day); the store
    openings are joined by key, left to AQE to broadcast or shuffle.
    """
    as_of = to_date(as_of)
    cal = calendar(dim_date)
    by_key = F.broadcast(cal.select("date_id", F.col("date").alias("_d")))
    by_day = F.broadcast(cal.select(F.col("date").alias("_new_day"), F.col("date_id").alias("_new_id")))
    openings = stores.select("store_id", F.col("store_opening_date").alias("_o")).filter(
        F.col("_o").isNotNull()
    )
    needs = F.col("_d").isNotNull() & F.col("_o").isNotNull() & (F.col("_d") < F.col("_o"))
    days_to = F.datediff(F.lit(as_of), F.col("_o"))
    k = draw(seed, "repair", F.col("order_id"), 1, 10)
    offset = F.floor((days_to * k + F.lit(5)) / F.lit(10)).cast("int")
    joined = (
        fact.join(by_key, "date_id", "left")
        .join(openings, "store_id", "left")
        .withColumn("_new_day", F.when(needs, F.date_add(F.col("_o"), offset)))
        .join(by_day, "_new_day", "left")
    )
    repaired = needs & (F.col("_o") <= F.lit(as_of)) & F.col("_new_id").isNotNull()
    status = (
        F.when(~needs, F.lit("ok"))
        .when(repaired, F.lit("repaired"))
        .otherwise(F.lit("unrepairable"))
    )
    return joined.withColumn(
        "date_id", F.when(repaired, F.col("_new_id")).otherwise(F.col("date_id")).cast("int")
    ).withColumn("repair_status", status).select(*fact.columns, "repair_status")


def merge_duplicate_customers(customers: DataFrame, fact: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge customers who registered again into their first registration.

    Registrations with the same e-mail, ignoring case and surrounding white space, are
    one person; the smallest id survives. Returns the customers left, the orders under
    the surviving ids, and the removed ``customer_id`` with its ``same_as_customer_id``.
    """
    removed = materialize(find_duplicate_customers(customers), "removed-customers")
    kept = customers.join(removed, "customer_id", "left_anti").select(*CUSTOMER_COLUMNS)
    orders = fact.join(removed, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("same_as_customer_id", "customer_id")
    ).select(*FACT_COLUMNS)
    return kept, orders, removed


def merged_customer_report(customers: DataFrame, fact: DataFrame, removed: DataFrame) -> DataFrame:
    """Per surviving customer, the registrations merged into it, and its orders and sales after that."""
    merged = removed.groupBy(F.col("same_as_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("merged_count")
    )
    orders = fact.filter("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(SUM_MONEY).alias("total_sales")
    )
    return (
        customers.select("customer_id").join(merged, "customer_id", "left").join(orders, "customer_id", "left")
        .fillna(0, ["merged_count", "order_count"])
        .select("customer_id", "merged_count", "order_count", "total_sales")
    )
