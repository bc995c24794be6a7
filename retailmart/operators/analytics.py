"""Business questions over the star schema.

Shared plan shape: the fact is filtered by calendar (a broadcast of the
selected calendar days, plus a literal ``date_id`` range that reaches the
Parquet scan), then **aggregated on the dimension keys first** and only then
joined to the dimensions. The early aggregation runs map-side, so a hot key
(store 1 holds about a tenth of all orders) is combined before any shuffle,
and each dimension join sees one row per key instead of one per order.
Dimension keys are unique, so summing partial sums gives the same answer as
joining every order row.

Look-backs are open-ended: ``date >= as_of - months`` with no upper bound.
"Sales" is the sum of ``total_amount``; nulls are ignored by every sum.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, key_bounds, lookback_start, to_date
from ..schema import SUM_MONEY, Star, calendar
from .topk import top_k, top_k_per_group


def selected_days(
    star: Star,
    since: dt.date | None = None,
    year: int | None = None,
    month: int | None = None,
    since_year: int | None = None,
) -> DataFrame:
    """Calendar days passing the given filters (all days when none is given)."""
    days = calendar(star.dim_date)
    if since is not None:
        days = days.filter(F.col("date") >= F.lit(since))
    if year is not None:
        days = days.filter(F.col("year") == F.lit(year))
    if since_year is not None:
        days = days.filter(F.col("year") >= F.lit(since_year))
    if month is not None:
        days = days.filter(F.col("month") == F.lit(month))
    return days


def dated_orders(
    star: Star,
    since: dt.date | None = None,
    year: int | None = None,
    month: int | None = None,
    since_year: int | None = None,
    day_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Fact rows whose ``date_id`` is a calendar day passing the filters.

    ``day_columns`` are calendar columns to carry along (for example ``date``
    or ``year``). The calendar has one row per day, a size fixed by its date
    range rather than by the data, so it is broadcast.
    """
    days = selected_days(star, since, year, month, since_year)
    fact = star.fact_orders
    filtered = any(v is not None for v in (since, year, month, since_year))
    if filtered:
        bounds = key_bounds(days)
        if bounds is None:
            fact = fact.filter(F.lit(False))
        else:
            fact = fact.filter(F.col("date_id").between(bounds[0], bounds[1]))
    days = days.select("date_id", *day_columns)
    return fact.join(F.broadcast(days), "date_id")


def _sales(col: str = "total_amount", name: str = "total_sales") -> Column:
    return F.sum(col).cast(SUM_MONEY).alias(name)


def _resum(col: str, name: str | None = None) -> Column:
    return F.sum(col).cast(SUM_MONEY).alias(name or col)


# ---------------------------------------------------------------- customers


def inactive_customers(
    star: Star,
    as_of: str | dt.date = DEFAULT_AS_OF,
    months: int | None = 1,
    days: int | None = None,
) -> DataFrame:
    """Customers with no order on or after ``as_of`` minus the look-back.

    Customers who never ordered are included. With ``days`` the look-back is a
    number of days instead of calendar months.
    """
    as_of = to_date(as_of)
    since = as_of - dt.timedelta(days=days) if days is not None else lookback_start(as_of, months)
    recent = (
        dated_orders(star, since=since)
        .select("customer_id")
        .filter(F.col("customer_id").isNotNull())
        .distinct()
    )
    return star.dim_customer.join(recent, "customer_id", "left_anti")


def multi_category_customers(
    star: Star,
    as_of: str | dt.date = DEFAULT_AS_OF,
    months: int | None = 12,
    more_than: int = 3,
) -> DataFrame:
    """Customers who bought from more than ``more_than`` categories in the look-back."""
    pairs = (
        dated_orders(star, since=lookback_start(as_of, months))
        .filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )
    cats = pairs.join(star.dim_product.select("product_id", "category"), "product_id")
    return (
        cats.filter(F.col("category").isNotNull())
        .select("customer_id", "category")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > more_than)
        .select("customer_id")
    )


def top_discount_customer(star: Star) -> DataFrame:
    """The customer with the largest lifetime discount; ties to the smallest id."""
    per = (
        star.fact_orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("discount_amount").alias("d"))
    )
    return top_k(per, [F.col("d").desc_nulls_last(), F.col("customer_id").asc()], 1).select(
        "customer_id"
    )


def most_frequent_customer(star: Star) -> DataFrame:
    """The customer with the most order rows and that count; ties to the smallest id."""
    per = (
        star.fact_orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"))
    )
    return top_k(per, [F.col("order_count").desc(), F.col("customer_id").asc()], 1)


def customers_per_tier(star: Star) -> DataFrame:
    """Customers per loyalty tier; unknown or missing programs drop out."""
    per_program = (
        star.dim_customer.filter(F.col("loyalty_program_id").isNotNull())
        .groupBy("loyalty_program_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_program.join(
            star.dim_loyalty_program.select("loyalty_program_id", "program_tier"),
            "loyalty_program_id",
        )
        .groupBy("program_tier")
        .agg(F.sum("n").cast("bigint").alias("customer_count"))
    )


def customer_summary(star: Star) -> DataFrame:
    """Lifetime activity of every customer, including those without orders."""
    orders = dated_orders(star, day_columns=("date",)).filter(F.col("customer_id").isNotNull())
    activity = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        _sales("total_amount", "total_sales"),
        _sales("discount_amount", "total_discount"),
        F.min("date").alias("first_order_date"),
        F.max("date").alias("last_order_date"),
    )
    cats = (
        orders.select("customer_id", "product_id")
        .filter(F.col("product_id").isNotNull())
        .distinct()
        .join(star.dim_product.select("product_id", "category"), "product_id")
        .filter(F.col("category").isNotNull())
        .select("customer_id", "category")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("category_count"))
    )
    return (
        star.dim_customer.select("customer_id")
        .join(activity, "customer_id", "left")
        .join(cats, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            "total_sales",
            "total_discount",
            F.coalesce("category_count", F.lit(0)).cast("bigint").alias("category_count"),
            "first_order_date",
            "last_order_date",
        )
    )


# ------------------------------------------------------------------- stores


def _newest_store(star: Star) -> DataFrame:
    stores = star.dim_store.filter(F.col("store_opening_date").isNotNull())
    return top_k(
        stores, [F.col("store_opening_date").desc(), F.col("store_id").asc()], 1
    )


def newest_store_sales(star: Star, since_opening: bool = False) -> DataFrame:
    """The latest-opened store with its sales; no row when it has no orders.

    By default all of the store's orders count, whatever their date. With
    ``since_opening`` only calendar days on or after the opening count.
    """
    newest = _newest_store(star)
    key = F.broadcast(newest.select("store_id", "store_opening_date"))
    if since_opening:
        orders = dated_orders(star, day_columns=("date",)).join(key, "store_id").filter(
            F.col("date") >= F.col("store_opening_date")
        )
    else:
        orders = star.fact_orders.join(key, "store_id")
    sales = orders.groupBy("store_id").agg(_sales("total_amount", "total_amount"))
    return newest.join(sales, "store_id")


def manager_revenue(star: Star, year: int = 2024, month: int = 6) -> DataFrame:
    """One month's sales per manager name, largest first.

    Managers are recorded by first name only, so namesakes merge into one row.
    """
    per_store = (
        dated_orders(star, year=year, month=month)
        .groupBy("store_id")
        .agg(F.sum("total_amount").alias("s"))
    )
    return (
        per_store.join(star.dim_store.select("store_id", "manager_name"), "store_id")
        .groupBy("manager_name")
        .agg(_resum("s", "total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("manager_name").asc_nulls_last())
    )


def store_average_order(
    star: Star, year: int = 2024, measure: str = "total_amount"
) -> DataFrame:
    """Mean order value per store name and type in one year.

    Stores sharing a name and type merge. ``measure="order_amount"`` averages
    the order amount instead of the total.
    """
    per_store = (
        dated_orders(star, year=year)
        .groupBy("store_id")
        .agg(F.sum(measure).alias("s"), F.count(measure).alias("n"))
    )
    return (
        per_store.join(
            star.dim_store.select("store_id", "store_name", "store_type"), "store_id"
        )
        .groupBy("store_name", "store_type")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .select(
            "store_name",
            "store_type",
            F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n")).alias("avg_amount"),
        )
    )


def daily_store_sales(star: Star) -> DataFrame:
    """Order count, sales and quantity per store and calendar day."""
    return dated_orders(star).groupBy("store_id", "date_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        _sales("total_amount", "total_sales"),
        F.sum("quantity_ordered").cast("bigint").alias("total_quantity"),
    )


def store_sales_since_opening(star: Star) -> DataFrame:
    """Per store, orders and sales before and since its opening date.

    Orders meet their store's opening date before they are summed, so what is
    shuffled is one row per store and task, not one per store and day.
    """
    stores = star.dim_store.select("store_id", "store_opening_date")
    orders = dated_orders(star, day_columns=("date",)).join(stores, "store_id")
    before = F.col("store_opening_date").isNotNull() & (
        F.col("date") < F.col("store_opening_date")
    )
    since = F.col("date").isNotNull() & ~before
    sums = orders.groupBy("store_id").agg(
        F.count(F.when(before, 1)).alias("orders_before"),
        F.sum(F.when(before, F.col("total_amount"))).cast(SUM_MONEY).alias("sales_before"),
        F.count(F.when(since, 1)).alias("orders_since"),
        F.sum(F.when(since, F.col("total_amount"))).cast(SUM_MONEY).alias("sales_since"),
    )
    return stores.select("store_id").distinct().join(sums, "store_id", "left").fillna(
        0, ["orders_before", "orders_since"]
    )


def weekend_sales_share(star: Star) -> DataFrame:
    """Per year and store type, weekend against weekday sales."""
    per_day = (
        star.fact_orders.groupBy("date_id", "store_id").agg(F.sum("total_amount").alias("s"))
    )
    days = F.broadcast(calendar(star.dim_date).select("date_id", "year", "is_weekend"))
    rows = per_day.join(days, "date_id").join(
        star.dim_store.select("store_id", "store_type"), "store_id"
    )
    agg = rows.groupBy("year", "store_type").agg(
        F.sum(F.when(F.col("is_weekend"), F.col("s"))).cast(SUM_MONEY).alias("weekend_sales"),
        F.sum(F.when(~F.col("is_weekend"), F.col("s"))).cast(SUM_MONEY).alias("weekday_sales"),
    )
    w = F.coalesce(F.col("weekend_sales"), F.lit(0))
    d = F.coalesce(F.col("weekday_sales"), F.lit(0))
    share = F.when(
        (F.col("weekend_sales").isNotNull() | F.col("weekday_sales").isNotNull()) & ((w + d) != 0),
        w.cast("double") / (w + d).cast("double"),
    )
    return agg.select(
        "year", "store_type", "weekend_sales", "weekday_sales", share.alias("weekend_share")
    )


# ----------------------------------------------------------------- products


def list_price_revenue(star: Star) -> DataFrame:
    """Sum of quantity times list price over orders of known products."""
    qty = (
        star.fact_orders.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity_ordered").alias("q"))
    )
    value = F.col("q").cast("decimal(28,0)") * F.col("unit_price")
    return qty.join(star.dim_product.select("product_id", "unit_price"), "product_id").agg(
        F.sum(value).cast("decimal(38,2)").alias("total_sales")
    )


def top_brands(
    star: Star,
    as_of: str | dt.date = DEFAULT_AS_OF,
    months: int | None = 60,
    k: int = 3,
) -> DataFrame:
    """The ``k`` best-selling brands in the look-back."""
    per_product = (
        dated_orders(star, since=lookback_start(as_of, months))
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("s"))
    )
    brands = (
        per_product.join(star.dim_product.select("product_id", "brand"), "product_id")
        .groupBy("brand")
        .agg(_resum("s", "total_sales"))
    )
    return top_k(
        brands, [F.col("total_sales").desc_nulls_last(), F.col("brand").asc_nulls_last()], k
    )


def top_products_by_quantity(
    star: Star,
    as_of: str | dt.date = DEFAULT_AS_OF,
    months: int | None = 36,
    k: int = 5,
) -> DataFrame:
    """The ``k`` most-ordered product ids in the look-back (unknown ids can rank)."""
    per_product = (
        dated_orders(star, since=lookback_start(as_of, months))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity_ordered").cast("bigint").alias("total_quantity"))
    )
    return top_k(
        per_product,
        [F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc()],
        k,
    )


def category_top_products(star: Star, k: int = 3) -> DataFrame:
    """Within each category, the ``k`` products with the largest all-time sales."""
    per_product = star.fact_orders.groupBy("product_id").agg(
        _sales("total_amount", "total_sales")
    )
    ranked = per_product.join(
        star.dim_product.select("product_id", "category"), "product_id"
    )
    top = top_k_per_group(
        ranked,
        ["category"],
        [F.col("total_sales").desc_nulls_last(), F.col("product_id").asc()],
        k,
        "sales_rank",
        spread_by="product_id",
    )
    return top.select("category", "product_id", "total_sales", F.col("sales_rank").cast("int"))


# ------------------------------------------------------------------- totals


def monthly_sales(star: Star, year: int = 2024) -> DataFrame:
    """Sales per month of one year, in month order; empty months are absent."""
    per_day = dated_orders(star, year=year).groupBy("date_id").agg(
        F.sum("total_amount").alias("s")
    )
    days = F.broadcast(calendar(star.dim_date).select("date_id", "month"))
    return (
        per_day.join(days, "date_id")
        .groupBy("month")
        .agg(_resum("s", "monthly_total_sales"))
        .orderBy("month")
    )


def monthly_sales_by_year(star: Star) -> DataFrame:
    """Sales and order count for every calendar year and month."""
    per_day = star.fact_orders.groupBy("date_id").agg(
        F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    days = F.broadcast(calendar(star.dim_date).select("date_id", "year", "month"))
    return (
        per_day.join(days, "date_id")
        .groupBy("year", "month")
        .agg(_resum("s", "total_sales"), F.sum("n").cast("bigint").alias("order_count"))
        .orderBy("year", "month")
    )


def highest_discount(
    star: Star, as_of: str | dt.date = DEFAULT_AS_OF, months: int | None = 12
) -> DataFrame:
    """The largest single discount in the look-back, ranked 1; no row if none."""
    best = dated_orders(star, since=lookback_start(as_of, months)).agg(
        F.max("discount_amount").alias("discount_amount")
    )
    return best.filter(F.col("discount_amount").isNotNull()).select(
        F.col("discount_amount").cast("decimal(10,2)"), F.lit(1).cast("int").alias("discount_rank")
    )


def flat_rate_what_if(
    star: Star, discount: str | Decimal = "0.05", shipping: str | Decimal = "0.08"
) -> DataFrame:
    """``'yes'`` when flat discount and shipping rates beat actual sales, else ``'no'``."""
    d = F.lit(Decimal(str(discount)))
    s = F.lit(Decimal(str(shipping)))
    amount = F.col("order_amount")
    sums = star.fact_orders.agg(
        F.sum(amount - (amount * d + amount * s)).alias("flat"),
        F.sum("total_amount").alias("actual"),
    )
    return sums.select(
        F.when(F.col("flat") > F.col("actual"), F.lit("yes")).otherwise(F.lit("no")).alias(
            "is_greater"
        )
    )


def region_category_sales(
    star: Star, as_of: str | dt.date = DEFAULT_AS_OF, months: int | None = 12
) -> DataFrame:
    """Sales per store region and product category in the look-back, largest first."""
    orders = dated_orders(star, since=lookback_start(as_of, months))
    return region_category_rollup(orders, star)


def region_category_sales_with_orders(
    star: Star,
    extra_orders: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    months: int | None = 12,
) -> DataFrame:
    """Region and category sales over the fact plus extra order rows.

    ``extra_orders`` needs ``date_id``, ``store_id``, ``product_id`` and
    ``total_amount``, for example the accepted lines of landed order files,
    giving the answer the warehouse will show once they are loaded.
    """
    cols = ["date_id", "store_id", "product_id", "total_amount"]
    combined = star.fact_orders.select(*cols).unionByName(extra_orders.select(*cols))
    return region_category_sales(star.replace(fact_orders=combined), as_of, months)


def region_category_rollup(orders: DataFrame, star: Star) -> DataFrame:
    """Group order rows (store, product, total) by store region and product category."""
    pairs = orders.groupBy("store_id", "product_id").agg(F.sum("total_amount").alias("s"))
    return (
        pairs.join(star.dim_store.select("store_id", "region"), "store_id")
        .join(star.dim_product.select("product_id", "category"), "product_id")
        .groupBy("region", "category")
        .agg(_resum("s", "total_sales"))
        .orderBy(
            F.col("total_sales").desc_nulls_last(),
            F.col("region").asc_nulls_last(),
            F.col("category").asc_nulls_last(),
        )
    )


def loyalty_program_sales(
    star: Star, since_year: int | None = 2023, by: str = "program_name"
) -> DataFrame:
    """Sales per loyalty program (or tier, with ``by="program_tier"``) from a year on."""
    per_customer = (
        dated_orders(star, since_year=since_year)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("s"))
    )
    per_program = (
        per_customer.join(
            star.dim_customer.select("customer_id", "loyalty_program_id"), "customer_id"
        )
        .groupBy("loyalty_program_id")
        .agg(F.sum("s").alias("s"))
    )
    return (
        per_program.join(
            star.dim_loyalty_program.select("loyalty_program_id", by), "loyalty_program_id"
        )
        .groupBy(by)
        .agg(_resum("s", "total_sales"))
    )


def loyalty_tier_sales(star: Star, since_year: int | None = 2023) -> DataFrame:
    """Sales per loyalty tier from a year on; programs sharing a tier add up."""
    return loyalty_program_sales(star, since_year, by="program_tier")


def unmatched_sales_by_year(star: Star) -> DataFrame:
    """Per year, orders and sales that inner star joins drop for unknown keys."""
    days = F.broadcast(calendar(star.dim_date).select("date_id", "year"))
    fact = star.fact_orders.join(days, "date_id")
    by_ps = fact.groupBy("year", "product_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")
    )
    products = star.dim_product.select("product_id", F.lit(True).alias("_p"))
    stores = star.dim_store.select("store_id", F.lit(True).alias("_st"))
    flagged = by_ps.join(products, "product_id", "left").join(stores, "store_id", "left")
    unk_p = F.col("product_id").isNotNull() & F.col("_p").isNull()
    unk_s = F.col("store_id").isNotNull() & F.col("_st").isNull()
    ps = flagged.groupBy("year").agg(
        F.sum("n").cast("bigint").alias("order_count"),
        F.sum(F.when(unk_p, F.col("n")).otherwise(0)).cast("bigint").alias("unknown_product"),
        F.sum(F.when(unk_s, F.col("n")).otherwise(0)).cast("bigint").alias("unknown_store"),
        F.sum(F.when(unk_p | unk_s, F.col("s"))).cast(SUM_MONEY).alias("unmatched_sales"),
    )
    by_c = fact.groupBy("year", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    customers = star.dim_customer.select("customer_id", F.lit(True).alias("_c"))
    cflag = by_c.join(customers, "customer_id", "left")
    unk_c = F.col("customer_id").isNotNull() & F.col("_c").isNull()
    cs = cflag.groupBy("year").agg(
        F.sum(F.when(unk_c, F.col("n")).otherwise(0)).cast("bigint").alias("unknown_customer"),
        F.sum(F.when(F.col("customer_id").isNull(), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("null_customer"),
    )
    return ps.join(cs, "year").select(
        "year",
        "order_count",
        "unknown_product",
        "unknown_store",
        "unknown_customer",
        "null_customer",
        "unmatched_sales",
    )


def repeat_purchase_rate(star: Star, within_days: int = 30) -> DataFrame:
    """Per calendar month, the share of customer order-days followed by another order soon.

    An order-day is a customer with at least one order on a calendar day; it
    repeats when the same customer orders again on a later day at most
    ``within_days`` after it. Orders are first reduced to distinct customer
    days, so each customer's window holds at most one row per calendar day,
    however many orders a busy customer places.
    """
    days = dated_orders(star, day_columns=("date",)).filter(F.col("customer_id").isNotNull())
    customer_days = days.select("customer_id", "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy("customer_id").orderBy("date"))
    flagged = customer_days.withColumn(
        "repeat", (F.datediff(nxt, F.col("date")) <= within_days).cast("int")
    )
    return (
        flagged.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("order_days"),
            F.coalesce(F.sum("repeat"), F.lit(0)).cast("bigint").alias("repeat_days"),
        )
        .withColumn("repeat_rate", F.col("repeat_days").cast("double") / F.col("order_days"))
        .orderBy("year", "month")
    )


def store_opening_cohort_sales(star: Star) -> DataFrame:
    """Sales by store opening year and calendar months since opening.

    Months since opening is the difference of calendar months between the
    order day and the opening day (negative before opening), so cohorts of
    stores opened in the same year line up month by month. Orders of stores
    with no opening date, unknown stores and non-calendar days drop out.
    """
    per_day = star.fact_orders.groupBy("store_id", "date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")
    )
    days = F.broadcast(calendar(star.dim_date).select("date_id", "date"))
    stores = star.dim_store.select("store_id", "store_opening_date").filter(
        F.col("store_opening_date").isNotNull()
    )
    opened = F.col("store_opening_date")
    months = (F.year("date") * 12 + F.month("date")) - (F.year(opened) * 12 + F.month(opened))
    return (
        per_day.join(days, "date_id")
        .join(stores, "store_id")
        .groupBy(
            F.year(opened).cast("int").alias("opening_year"),
            months.cast("int").alias("months_since_opening"),
        )
        .agg(
            F.countDistinct("store_id").cast("bigint").alias("stores"),
            F.sum("n").cast("bigint").alias("order_count"),
            _resum("s", "total_sales"),
        )
    )


def discount_rate_drift(star: Star) -> DataFrame:
    """Per store and calendar month, the discount rate and its change from the store's previous month.

    The rate is total discount over total order amount of the month (null when
    the amount is null or zero); the previous month is the store's latest
    earlier month with orders. Orders are reduced to one row per store and
    month before the per-store window, so a window holds one row per month.
    """
    per_day = star.fact_orders.groupBy("store_id", "date_id").agg(
        F.sum("discount_amount").alias("d"), F.sum("order_amount").alias("a")
    )
    days = F.broadcast(calendar(star.dim_date).select("date_id", "year", "month"))
    monthly = (
        per_day.join(days, "date_id")
        .groupBy("store_id", "year", "month")
        .agg(F.sum("d").alias("d"), F.sum("a").alias("a"))
        .withColumn(
            "discount_rate",
            F.when(F.col("a") != 0, F.col("d").cast("double") / F.col("a").cast("double")),
        )
    )
    prev = F.lag("discount_rate").over(Window.partitionBy("store_id").orderBy("year", "month"))
    return monthly.select(
        "store_id",
        "year",
        "month",
        "discount_rate",
        prev.alias("previous_rate"),
    ).withColumn("rate_change", F.col("discount_rate") - F.col("previous_rate"))


def customer_first_purchase_cohorts(star: Star) -> DataFrame:
    """Customers by month of first order, and how many order again in each later month.

    Orders are reduced to distinct customer-months (calendar days only, known
    customer ids), so each customer contributes at most one row per month; the
    first month comes from a per-customer aggregate joined back on the
    customer. ``months_since_first`` is 0 for the cohort month itself.
    """
    days = F.broadcast(calendar(star.dim_date).select("date_id", "year", "month"))
    active = (
        star.fact_orders.filter(F.col("customer_id").isNotNull())
        .join(days, "date_id")
        .select("customer_id", (F.col("year") * 12 + F.col("month") - 1).alias("m"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("m").alias("m0"))
    return (
        active.join(first, "customer_id")
        .groupBy(
            F.floor(F.col("m0") / 12).cast("int").alias("cohort_year"),
            (F.col("m0") % 12 + 1).cast("int").alias("cohort_month"),
            (F.col("m") - F.col("m0")).cast("int").alias("months_since_first"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def store_day_of_week_profile(star: Star) -> DataFrame:
    """Per store type and weekday (Monday = 0), mean sales and orders of a store-day.

    Averages run over store-days that have orders on calendar days, for known
    stores; store-days are formed first, so a busy store adds one row per day.
    """
    per_day = star.fact_orders.groupBy("store_id", "date_id").agg(
        F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    days = F.broadcast(calendar(star.dim_date).select("date_id", "day_of_week"))
    rows = per_day.join(days, "date_id").join(
        star.dim_store.select("store_id", "store_type"), "store_id"
    )
    return rows.groupBy("store_type", "day_of_week").agg(
        F.count(F.lit(1)).cast("bigint").alias("store_days"),
        (F.sum("s").cast("double") / F.count(F.lit(1))).alias("avg_daily_sales"),
        (F.sum("n").cast("double") / F.count(F.lit(1))).alias("avg_daily_orders"),
    )


def product_price_band_sales(star: Star, band: int = 100) -> DataFrame:
    """Sales and quantity per product category and list-price band.

    A band is ``band`` wide and named by its lower end (a 449.00 price is in
    band 400). Orders are summed per product before the product join; orders
    of unknown products or products without a price drop out.
    """
    per_product = star.fact_orders.groupBy("product_id").agg(
        F.sum("total_amount").alias("s"),
        F.sum("quantity_ordered").alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    priced = star.dim_product.filter(F.col("unit_price").isNotNull()).select(
        "product_id",
        "category",
        (F.floor(F.col("unit_price") / F.lit(band)) * F.lit(band)).cast("int").alias("price_band"),
    )
    return (
        per_product.join(priced, "product_id")
        .groupBy("category", "price_band")
        .agg(
            F.sum("n").cast("bigint").alias("order_count"),
            F.sum("q").cast("bigint").alias("total_quantity"),
            _resum("s", "total_sales"),
        )
    )


def customer_store_loyalty(star: Star) -> DataFrame:
    """Per customer, the most-visited store and the share of orders placed there.

    Orders with a customer and a store id count. They are first counted per
    (customer, store), then each customer's top store is picked with
    ``max_by`` on (orders, -store id), so ties go to the smaller store id and
    no window is needed.
    """
    pairs = (
        star.fact_orders.filter(F.col("customer_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("customer_id", "store_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank_key = F.struct(F.col("n"), (-F.col("store_id")).alias("neg_store"))
    per_customer = pairs.groupBy("customer_id").agg(
        F.max_by("store_id", rank_key).alias("top_store_id"),
        F.sum("n").cast("bigint").alias("order_count"),
        F.max("n").cast("bigint").alias("top_store_orders"),
    )
    return per_customer.withColumn(
        "top_store_share", F.col("top_store_orders").cast("double") / F.col("order_count")
    )
