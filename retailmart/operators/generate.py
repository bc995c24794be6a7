"""Repeatable synthetic tables, built as distributed column expressions.

Every generator starts from ``spark.range`` and fills columns with
:mod:`retailmart.functions.draws`, so the same parameters give the same rows
on any cluster layout and no row passes through Python. Text lookups (names,
cities, categories) are lists of distinct values numbered in value order; a
drawn number picks an entry by an equi-join on that number, which Spark
broadcasts when the list is small and shuffles when it is not.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import add_years, date_key_col, to_date
from ..functions.draws import draw, draw_basis_points, pick
from ..functions.ids import consecutive_ids
from ..schema import CUSTOMER_COLUMNS, FACT_COLUMNS, STORE_COLUMNS, calendar

DEFAULT_SEED = 42

GENDERS = ["M", "F", "Others", "Not Specified"]
STORE_TYPES = ["Outlet", "Flagship", "Warehouse", "Express"]
REGIONS = ["North", "South", "East", "West"]
# Word lists for invented store names and manager first names.
STORE_ADJECTIVES = [
    "Bright", "Golden", "Silver", "Quiet", "Rapid", "Lucky", "Humble", "Royal",
    "Sunny", "Urban", "Rustic", "Modern", "Friendly", "Grand", "Little", "Nimble",
]
STORE_NOUNS = [
    "Market", "Corner", "Emporium", "Depot", "Bazaar", "Outpost", "Exchange",
    "Arcade", "Gallery", "Pantry", "Hub", "Store", "Shop", "Trading Post",
]
MANAGER_NAMES = [
    "Avery", "Blake", "Casey", "Devon", "Emery", "Finley", "Harper", "Jordan",
    "Kendall", "Logan", "Morgan", "Parker", "Quinn", "Riley", "Sawyer", "Taylor",
]
STREET_KINDS = ["Street", "Avenue", "Road", "Lane", "Court", "Row", "Crescent"]


def build_dim_date(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One calendar row per day from ``start`` to ``end``, both included.

    Weekday counts from Monday = 0; the weekend is days 5 and 6.
    """
    start, end = to_date(start), to_date(end)
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, max(days, 0), numPartitions=max(1, min(8, days // 1000 + 1))).select(
        date_key_col(d).alias("date_id"),
        d.alias("date"),
        F.weekday(d).cast("int").alias("day_of_week"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def lookups(values: DataFrame, columns: list[str]) -> dict[str, tuple[DataFrame, int]]:
    """Distinct non-null, non-empty values of each column, numbered from 1 in value order.

    The distinct values of all columns are stacked as ``(column, value)`` and
    ranked together; each column's numbers are then shifted to start at 1.
    """
    stacked = values.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.col", "p.value")
    distinct = stacked.filter(F.col("value").isNotNull() & (F.length("value") > 0)).distinct()
    ranked = consecutive_ids(distinct, ["col", "value"], 0, "_rank")
    spans = {
        r["col"]: (int(r["lo"]), int(r["n"]))
        for r in ranked.groupBy("col").agg(F.min("_rank").alias("lo"), F.count(F.lit(1)).alias("n")).collect()
    }
    out = {}
    for c in columns:
        lo, n = spans.get(c, (0, 0))
        table = ranked.filter(F.col("col") == c).select(
            "value", (F.col("_rank") - F.lit(lo) + 1).alias("idx")
        )
        out[c] = (table, n)
    return out


def _attach(df: DataFrame, table: DataFrame, k: int, seed: int, salt: str, key: str, name: str) -> DataFrame:
    if k == 0:
        raise ValueError(f"lookup for {name} is empty")
    idx = draw(seed, salt, F.col(key), 1, k)
    side = table.select(F.col("idx").cast("bigint").alias(f"_i_{name}"), F.col("value").alias(name))
    return df.withColumn(f"_i_{name}", idx).join(side, f"_i_{name}").drop(f"_i_{name}")


def _no_comma(col: Column) -> Column:
    return F.regexp_replace(col, "[,\r\n]+", " ")


def generate_customers(
    customers: DataFrame,
    n: int,
    as_of: str | dt.date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``n`` invented customers with ids 1..n, aged 18 to 90 on ``as_of``.

    First and last names, city, state and country are drawn from the distinct
    values of those columns in ``customers``; the rest is composed.
    """
    spark = customers.sparkSession
    as_of = to_date(as_of)
    oldest = add_years(as_of, -91) + dt.timedelta(days=1)
    youngest = add_years(as_of, -18)
    span = (youngest - oldest).days
    key = F.col("customer_id")
    df = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    cols = ["first_name", "last_name", "city", "state", "country"]
    for col, (table, k) in lookups(customers, cols).items():
        df = _attach(df, table, k, seed, col, "customer_id", col)
    street = F.concat_ws(
        " ",
        draw(seed, "house", key, 1, 9999).cast("string"),
        F.col("last_name"),
        pick(seed, "street", key, STREET_KINDS),
        F.lit("Apt."),
        draw(seed, "apt", key, 1, 999).cast("string"),
        F.col("city"),
    )
    postal = F.lpad(draw(seed, "postal", key, 0, 99999).cast("string"), 5, "0")
    return df.select(
        "customer_id",
        "first_name",
        "last_name",
        pick(seed, "gender", key, GENDERS).alias("gender"),
        F.date_add(F.lit(oldest), draw(seed, "dob", key, 0, span).cast("int")).alias("date_of_birth"),
        F.concat(
            F.lower(F.regexp_replace(F.col("first_name"), r"[^\p{L}\p{N}]+", "")),
            F.lit("."),
            F.lower(F.regexp_replace(F.col("last_name"), r"[^\p{L}\p{N}]+", "")),
            key.cast("string"),
            F.lit("@example.com"),
        ).alias("email"),
        F.format_string(
            "(555) %04d-%04d",
            draw(seed, "phone1", key, 0, 9999),
            draw(seed, "phone2", key, 0, 9999),
        ).alias("phone_number"),
        _no_comma(street).alias("address"),
        "city",
        "state",
        postal.alias("postal_code"),
        "country",
        draw(seed, "loyalty", key, 1, 5).alias("loyalty_program_id"),
    ).select(*CUSTOMER_COLUMNS)


def generate_products(
    products: DataFrame,
    n: int,
    brands: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``n`` products: name and category sampled with replacement from ``products``."""
    spark = products.sparkSession
    key = F.col("product_id")
    df = spark.range(1, n + 1).select(F.col("id").alias("product_id"))
    for col, (table, k) in lookups(products, ["product_name", "category"]).items():
        df = _attach(df, table, k, seed, col, "product_id", col)
    return df.select(
        "product_id",
        "product_name",
        "category",
        pick(seed, "brand", key, list(brands)).alias("brand"),
        draw(seed, "price", key, 100, 1000).cast("decimal(10,2)").alias("unit_price"),
    )


def generate_stores(
    stores: DataFrame,
    n: int,
    seed: int = DEFAULT_SEED,
    adjectives: Sequence[str] = STORE_ADJECTIVES,
    nouns: Sequence[str] = STORE_NOUNS,
    store_types: Sequence[str] = STORE_TYPES,
    regions: Sequence[str] = REGIONS,
    opened_from: str | dt.date = "2014-01-01",
    opened_to: str | dt.date = "2024-12-31",
) -> DataFrame:
    """``n`` stores named ``The <adjective> <noun>``; city and state from ``stores``."""
    spark = stores.sparkSession
    lo, hi = to_date(opened_from), to_date(opened_to)
    key = F.col("store_id")
    df = spark.range(1, n + 1).select(F.col("id").alias("store_id"))
    for col, (table, k) in lookups(stores, ["city", "state"]).items():
        df = _attach(df, table, k, seed, col, "store_id", col)
    address = F.concat_ws(
        " ",
        draw(seed, "house", key, 1, 9999).cast("string"),
        pick(seed, "street_name", key, list(adjectives)),
        pick(seed, "street", key, STREET_KINDS),
    )
    return df.select(
        "store_id",
        F.concat_ws(
            " ", F.lit("The"), pick(seed, "adj", key, list(adjectives)), pick(seed, "noun", key, list(nouns))
        ).alias("store_name"),
        pick(seed, "type", key, list(store_types)).alias("store_type"),
        F.date_add(F.lit(lo), draw(seed, "open", key, 0, (hi - lo).days).cast("int")).alias(
            "store_opening_date"
        ),
        _no_comma(address).alias("address"),
        "city",
        "state",
        pick(seed, "region", key, list(regions)).alias("region"),
        pick(seed, "manager", key, MANAGER_NAMES).alias("manager_name"),
    ).select(*STORE_COLUMNS)


def _money(amount: Column, seed: int, key: Column) -> tuple[Column, Column, Column]:
    """Discount (2-15%), shipping (5-15%) rounded half-up, and the exact total."""
    d = F.round(amount * draw_basis_points(seed, "discount", key, 200, 1500), 2).cast("decimal(10,2)")
    s = F.round(amount * draw_basis_points(seed, "shipping", key, 500, 1500), 2).cast("decimal(10,2)")
    total = (amount - d - s).cast("decimal(10,2)")
    return d, s, total


def derive_order_amounts(fact: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Recompute discount, shipping and total from each order's amount.

    Rates are drawn per order id; rows without an amount get nulls.
    """
    amount = F.col("order_amount")
    d, s, total = _money(amount, seed, F.col("order_id"))
    has = amount.isNotNull()
    return fact.select(
        *[c for c in FACT_COLUMNS if c not in ("discount_amount", "shipping_cost", "total_amount")],
        F.when(has, d).alias("discount_amount"),
        F.when(has, s).alias("shipping_cost"),
        F.when(has, total).alias("total_amount"),
    ).select(*FACT_COLUMNS)


def generate_orders(
    dim_date: DataFrame,
    n: int,
    start: str | dt.date = "2014-01-01",
    end: str | dt.date = "2024-07-20",
    products: int = 1000,
    stores: int = 100,
    customers: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``n`` historical orders on uniform calendar days in ``[start, end)``."""
    spark = dim_date.sparkSession
    start, end = to_date(start), to_date(end)
    key = F.col("order_id")
    # Calendar days in range, numbered in date order, so every drawn number is
    # a real calendar day even if the calendar has gaps. The list is bounded
    # by the calendar's length, so it is broadcast.
    in_range = (
        calendar(dim_date)
        .filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
        .select("date", "date_id")
    )
    numbered = consecutive_ids(in_range, ["date"], 1, "_day")
    k = numbered.count()
    if k == 0:
        raise ValueError("no calendar day in the range")
    days = numbered.select("_day", "date_id")
    df = spark.range(1, n + 1).select(F.col("id").alias("order_id")).withColumn(
        "_day", draw(seed, "day", key, 1, k)
    )
    amount = draw(seed, "amount", key, 100, 1000).cast("decimal(10,2)")
    d, s, total = _money(F.col("order_amount"), seed, key)
    return (
        df.join(F.broadcast(days), "_day")
        .select(
            "order_id",
            F.col("date_id").cast("int"),
            draw(seed, "product", key, 1, products).alias("product_id"),
            draw(seed, "store", key, 1, stores).alias("store_id"),
            draw(seed, "customer", key, 1, customers).alias("customer_id"),
            draw(seed, "quantity", key, 1, 20).alias("quantity_ordered"),
            amount.alias("order_amount"),
        )
        .select("*", d.alias("discount_amount"), s.alias("shipping_cost"), total.alias("total_amount"))
        .select(*FACT_COLUMNS)
    )


def generate_store_bursts(
    dim_date: DataFrame,
    day: str | dt.date,
    stores: int = 100,
    products: int = 1000,
    customers: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One day's orders for stores 1..stores, 100 to 999 per store, with their real id."""
    spark = dim_date.sparkSession
    day = to_date(day)
    found = calendar(dim_date).filter(F.col("date") == F.lit(day)).select("date_id").first()
    if found is None:
        raise ValueError(f"{day} is not a calendar day")
    per_store = spark.range(1, stores + 1).select(F.col("id").alias("store_id")).withColumn(
        "_n", draw(seed, "burst_size", F.col("store_id"), 100, 999).cast("int")
    )
    rows = per_store.select(
        "store_id", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("line_no")
    ).withColumn("line_no", F.col("line_no").cast("int"))
    key = F.concat_ws("-", F.col("store_id").cast("string"), F.col("line_no").cast("string"))
    d, s, total = _money(F.col("order_amount"), seed, key)
    return rows.select(
        "store_id",
        "line_no",
        F.lit(int(found["date_id"])).cast("int").alias("date_id"),
        draw(seed, "burst_product", key, 1, products).alias("product_id"),
        draw(seed, "burst_customer", key, 1, customers).alias("customer_id"),
        draw(seed, "burst_quantity", key, 1, 20).alias("quantity_ordered"),
        draw(seed, "burst_amount", key, 100, 999).cast("decimal(10,2)").alias("order_amount"),
    ).select("*", d.alias("discount_amount"), s.alias("shipping_cost"), total.alias("total_amount"))


BURST_HEADER = (
    "DateID,ProductID,StoreID,CustomerID,QuantityOrdered,"
    "OrderAmount,DiscountAmount,Shipping Cost,TotalAmount"
)


def write_store_burst_files(bursts: DataFrame, out_folder: str, day: str | dt.date) -> list[str]:
    """Write one CSV per store, ``Store_<n>_<yyyyMMdd>.csv``, with the landing header.

    Each store's rows, led by a header row, go to one task and so to one part
    file in a staging folder of this run; the driver then renames each part
    file to the store's file name, a metadata operation that moves no data,
    and removes the staging folder it made. An existing file of the same name
    is never replaced.
    """
    spark = bursts.sparkSession
    stamp = to_date(day).strftime("%Y%m%d")
    staging = f"{out_folder.rstrip('/')}/_staging_{stamp}_{uuid.uuid4().hex[:8]}"
    fields = (
        "date_id", "product_id", "store_id", "customer_id", "quantity_ordered",
        "order_amount", "discount_amount", "shipping_cost", "total_amount",
    )
    body = bursts.select(
        F.col("store_id").alias("_store"),
        F.col("line_no").cast("int").alias("_line"),
        F.concat_ws(",", *[F.col(c).cast("string") for c in fields]).alias("value"),
    )
    headers = bursts.select(F.col("store_id").alias("_store")).distinct().select(
        "_store", F.lit(0).alias("_line"), F.lit(BURST_HEADER).alias("value")
    )
    (
        body.unionByName(headers)
        .repartition("_store")
        .sortWithinPartitions("_store", "_line")
        .select("_store", "value")
        .write.mode("errorifexists")
        .partitionBy("_store")
        .text(staging)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    root = path(staging)
    fs = root.getFileSystem(conf)
    written = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("_store="):
            continue
        parts = [p.getPath() for p in fs.listStatus(status.getPath())
                 if p.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {name}, found {len(parts)}")
        target = path(f"{out_folder.rstrip('/')}/Store_{name.split('=', 1)[1]}_{stamp}.csv")
        if fs.exists(target):
            raise FileExistsError(f"{target} already exists; write a day's files to a new folder")
        fs.rename(parts[0], target)
        written.append(target.toString())
    fs.delete(root, True)
    return sorted(written)
