"""Table schemas of the retail star and the loader for a warehouse folder.

The star has one fact (``fact_orders``) and five dimensions. Landed raw files
are kept as one row per text line (``staged_*_lines``) so that schema-on-read
queries and loads can run without touching the original file system.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(20, 2)

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType(), False),
    T.StructField("date", T.DateType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
])

DIM_LOYALTY_PROGRAM = T.StructType([
    T.StructField("loyalty_program_id", T.LongType(), False),
    T.StructField("program_name", T.StringType()),
    T.StructField("program_tier", T.StringType()),
    T.StructField("points_accrued", T.LongType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("loyalty_program_id", T.LongType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_price", MONEY),
])

DIM_STORE = T.StructType([
    T.StructField("store_id", T.LongType(), False),
    T.StructField("store_name", T.StringType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("store_opening_date", T.DateType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("manager_name", T.StringType()),
])

FACT_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("quantity_ordered", T.LongType()),
    T.StructField("order_amount", MONEY),
    T.StructField("discount_amount", MONEY),
    T.StructField("shipping_cost", MONEY),
    T.StructField("total_amount", MONEY),
])

STAGED_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])

STAR_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_loyalty_program": DIM_LOYALTY_PROGRAM,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "fact_orders": FACT_ORDERS,
}

STAR_TABLES = tuple(STAR_SCHEMAS)

STAGED_TABLES = (
    "staged_burst_lines",
    "staged_customer_lines",
    "staged_store_lines",
    "staged_product_lines",
    "staged_loyalty_lines",
)

FACT_MEASURES = ("order_amount", "discount_amount", "shipping_cost", "total_amount")
FACT_COLUMNS = tuple(f.name for f in FACT_ORDERS.fields)
CUSTOMER_COLUMNS = tuple(f.name for f in DIM_CUSTOMER.fields)
STORE_COLUMNS = tuple(f.name for f in DIM_STORE.fields)
PRODUCT_COLUMNS = tuple(f.name for f in DIM_PRODUCT.fields)


class Star:
    """The six warehouse tables as DataFrames.

    Tables can be given directly or loaded on first use by ``loader(name)``,
    so a query only opens the tables it touches.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(STAR_TABLES)
        if unknown:
            raise TypeError(f"unknown star tables {sorted(unknown)}")
        if loader is None and set(tables) != set(STAR_TABLES):
            raise TypeError("give all six tables or a loader")
        self._loader = loader
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None or name not in STAR_TABLES:
                raise KeyError(name)
            self._tables[name] = self._loader(name)
        return self._tables[name]

    dim_date = property(lambda self: self.table("dim_date"))
    dim_loyalty_program = property(lambda self: self.table("dim_loyalty_program"))
    dim_customer = property(lambda self: self.table("dim_customer"))
    dim_product = property(lambda self: self.table("dim_product"))
    dim_store = property(lambda self: self.table("dim_store"))
    fact_orders = property(lambda self: self.table("fact_orders"))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    def replace(self, **tables: DataFrame) -> "Star":
        merged = dict(self._tables)
        merged.update(tables)
        return Star(self._loader, **merged)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def calendar(df: DataFrame) -> DataFrame:
    """The calendar with weekday and month as integers.

    Stored calendars may hold weekday and month as digit text; every query
    compares them as numbers.
    """
    return df.select(
        df["date_id"].cast("int").alias("date_id"),
        df["date"].cast("date").alias("date"),
        df["day_of_week"].cast("int").alias("day_of_week"),
        df["month"].cast("int").alias("month"),
        df["quarter"].cast("int").alias("quarter"),
        df["year"].cast("int").alias("year"),
        df["is_weekend"].cast("boolean").alias("is_weekend"),
    )


def read_star(spark: SparkSession, folder: str) -> Star:
    """The six star tables of a warehouse folder, each opened on first use.

    The calendar is returned as stored; queries normalise it with
    :func:`calendar` where they need numeric months.
    """
    return Star(lambda name: read_table(spark, folder, name))


def next_month_start(star: Star) -> dt.date | None:
    """First day of the first month that the orders do not cover whole; None without orders."""
    days = calendar(star.dim_date).select("date_id", "date")
    last = star.fact_orders.join(F.broadcast(days), "date_id").agg(F.max("date")).first()[0]
    return None if last is None else (last + dt.timedelta(days=1)).replace(day=1)
