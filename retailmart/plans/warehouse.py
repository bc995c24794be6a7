"""Warehouse-level jobs: repair in order, publish, export, and the nightly refresh.

Every job writes new tables or folders and never overwrites a table it is
reading. Row counts are taken with :class:`pyspark.sql.Observation` during
the write itself, so reporting costs no second pass over the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import DEFAULT_AS_OF, to_date
from ..functions.ids import materialize
from ..operators import load, repairs
from ..schema import (
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    STAR_SCHEMAS,
    STAR_TABLES,
    STORE_COLUMNS,
    Star,
    calendar,
)
from . import publish

_COUNTS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def _write_observed(df: DataFrame, path: str, columns, changed=None) -> dict:
    """Write ``columns`` of a DataFrame as Parquet; return row and changed-row counts."""
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if changed is not None:
        df = df.withColumn("_changed", changed)
        metrics.append(F.sum(F.col("_changed").cast("bigint")).alias("changed"))
    observed = df.observe(obs, *metrics).select(*columns)
    observed.write.mode("errorifexists").parquet(path)
    got = obs.get
    return {"rows": int(got.get("rows") or 0), "changed": int(got.get("changed") or 0)}


def apply_repairs(
    star: Star,
    out_folder: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    seed: int = repairs.DEFAULT_SEED,
) -> DataFrame:
    """Run the four repairs in order and write the repaired tables under new names.

    Stores first get new opening dates, then stores 91..100 are moved into the
    recent year, then orders dated before their (repaired) store opened are
    moved; the customer age repair is independent. Returns one row per written
    table with its row count and the number of rows whose repaired column
    changed.
    """
    spark = star.dim_store.sparkSession
    stores = repairs.mark_recent_stores(repairs.reset_opening_dates(star.dim_store, seed), seed)
    stores_path = f"{out_folder.rstrip('/')}/dim_store"
    old_open = star.dim_store.select("store_id", F.col("store_opening_date").alias("_old"))
    # Opening dates are compared with the input by store id inside the write.
    with_old = stores.join(old_open, "store_id", "left").select(*STORE_COLUMNS, "_old")
    s_stats = _write_observed(
        with_old,
        stores_path,
        STORE_COLUMNS,
        changed=~F.col("store_opening_date").eqNullSafe(F.col("_old")),
    )
    # Later steps read the written stores, never the plan that produced them.
    written_stores = spark.read.parquet(stores_path)

    orders = repairs.repair_pre_opening_orders(
        star.fact_orders, written_stores, star.dim_date, as_of, seed
    )
    o_stats = _write_observed(
        orders,
        f"{out_folder.rstrip('/')}/fact_orders",
        FACT_COLUMNS,
        changed=F.col("repair_status") == "repaired",
    )

    customers = repairs.enforce_minimum_age(star.dim_customer, as_of)
    c_stats = _write_observed(
        customers,
        f"{out_folder.rstrip('/')}/dim_customer",
        CUSTOMER_COLUMNS,
        changed=F.col("was_under_age"),
    )
    rows = [
        ("dim_store", s_stats["rows"], s_stats["changed"]),
        ("dim_customer", c_stats["rows"], c_stats["changed"]),
        ("fact_orders", o_stats["rows"], o_stats["changed"]),
    ]
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, changed_rows bigint"
    )


def materialize_star(
    star: Star,
    database: str,
    replace: bool = False,
    location: str | None = None,
) -> DataFrame:
    """Publish the six star tables in a database, which is created if missing.

    With ``replace`` the published tables are replaced, all in one step (see
    :mod:`retailmart.plans.publish`); otherwise existing ones are an error. The calendar's
    weekday and month become integers. Returns one row per column with its position and type.
    """
    spark = star.dim_date.sparkSession
    publish.create(spark, database, location, replace)
    publish.publish(spark, database, star.tables() | {"dim_date": calendar(star.dim_date)})
    return describe_star(spark, database)


def describe_star(spark: SparkSession, database: str) -> DataFrame:
    """Columns of the six star tables: name, 1-based position and Spark type."""
    rows = []
    for name in STAR_TABLES:
        schema = spark.table(f"`{database}`.`{name}`").schema
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string"
    )


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # Spark trims text on write by default; values must survive unchanged.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    mode: str = "errorifexists",
) -> int:
    """Write a DataFrame as CSV with a header line and no index column.

    With ``partition_by`` each distinct value combination gets its own output
    folder, and only the folders being written are replaced
    (``mode="overwrite"`` with dynamic partition overwrite). The partition
    columns are written from copies, so every file keeps all of the
    DataFrame's own columns. Returns the number of rows written.
    """
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer_df = out
    names = []
    for c in partition_by:
        name = f"{c}_part"
        writer_df = writer_df.withColumn(name, F.col(c))
        names.append(name)
    writer = writer_df.write.mode(mode).options(**CSV_OPTIONS)
    if names:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*names)
    writer.csv(path)
    return int(obs.get.get("rows") or 0)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`export_star_csv` with its schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def export_star_csv(star: Star, out_folder: str) -> DataFrame:
    """Write each star table to ``<out_folder>/<table>`` as CSV with a header.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; nulls are empty fields. Returns the rows written per table.
    """
    spark = star.dim_date.sparkSession
    counts = [
        (name, export_csv(df, f"{out_folder.rstrip('/')}/{name}"))
        for name, df in star.tables().items()
    ]
    return spark.createDataFrame(counts, _COUNTS)


# A task writes a file per store, one after the other, which takes far longer than the few rows in it.
STORES_PER_TASK = 200
STORE_DAY_FIELDS = (
    "date_id", "product_id", "store_id", "customer_id", "quantity_ordered",
    "order_amount", "discount_amount", "shipping_cost", "total_amount",
)


def export_store_day_files(
    star: Star, first_date_id: int, last_date_id: int, out_folder: str
) -> DataFrame:
    """Write orders of a day range as CSV, one output location per store and day.

    Locations are ``<out_folder>/day=<date_id>/store=<store_id>``; rows with
    no store go to the default-partition location. Every calendar day of the range
    is replaced whole, also one that has no orders left; other days stay untouched.
    The store column is copied, so each file keeps all nine fields.
    """
    days = (
        calendar(star.dim_date)
        .filter(F.col("date_id").between(first_date_id, last_date_id))
        .select("date_id")
    )
    rows = (
        star.fact_orders.filter(F.col("date_id").between(first_date_id, last_date_id))
        .join(F.broadcast(days), "date_id", "left_semi")
    )
    # Stored, so that each day need not search all orders again.
    rows = materialize(rows.select(*STORE_DAY_FIELDS), "store-days")
    stores = rows.agg(F.countDistinct("store_id")).first()[0]
    # One calendar day is one write, which replaces that day's location only.
    for day in sorted(r["date_id"] for r in days.distinct().collect()):
        (
            rows.filter(F.col("date_id") == day)
            .select(*STORE_DAY_FIELDS, F.col("store_id").alias("store"))
            .repartition(1 + stores // STORES_PER_TASK, "store")
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .option("partitionOverwriteMode", "static")
            .partitionBy("store")
            .csv(f"{out_folder.rstrip('/')}/day={day}")
        )
    return rows.groupBy("store_id", "date_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
    )


@dataclass(frozen=True)
class RefreshResult:
    tables: DataFrame  # table_name, row_count
    steps: DataFrame  # step, accepted, rejected


def refresh_warehouse(
    star: Star,
    staged: dict[str, DataFrame],
    database: str,
    quarantine_folder: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    seed: int = repairs.DEFAULT_SEED,
    location: str | None = None,
) -> RefreshResult:
    """Nightly refresh: load landed files, repair, and publish the star.

    1. Each file's latest landing is loaded by its set's own rules, once. Rows that
       came from an earlier landing of the file go; new customers, stores, products and
       orders get consecutive ids after the largest id ever given. The loyalty table is
       rebuilt from the accepted loyalty extract.
    2. Rejected lines of every file set go to
       ``<quarantine_folder>/run=<time>-<id>/<set>``, a new folder per run.
    3. Repairs run in order: reset store openings, move stores 91..100, repair
       pre-opening orders, raise under-age birth dates.
    4. The tables and the landings they hold are published in one step; see
       :mod:`retailmart.plans.publish`. A run that is stopped changes nothing and can be repeated.

    The first run starts from ``star``, later ones from what is published. They write only
    the days that lose or gain orders; files of other days stay as they are.
    """
    spark = star.dim_date.sparkSession
    as_of = to_date(as_of)
    publish.create(spark, database, location)
    last = publish.last_run(spark, database)
    if last:
        base = {name: publish.stored_rows(spark, database, name) for name in STAR_TABLES}
    else:
        base = {name: df.withColumn("file_name", F.lit(None).cast("string")) for name, df in star.tables().items()}
        base["dim_date"] = calendar(star.dim_date)

    landed = reduce(DataFrame.union, [
        df.select(F.lit(name).alias("stage"), "file_name", "landed_at").distinct() for name, df in staged.items()
    ])
    taken = publish.loaded_landings(spark, database)
    latest = landed.union(taken).groupBy("stage", "file_name").agg(F.max("landed_at").alias("landed_at"))
    new = materialize(landed.join(taken, landed.columns, "left_anti"), "new-landings")
    files = materialize(new.join(latest, landed.columns, "left_semi"), "new-files")
    of = lambda name: files.filter(F.col("stage") == name).select("file_name", "landed_at")
    lines = {
        name: df if name == "staged_loyalty_lines" else df.join(of(name), ["file_name", "landed_at"], "left_semi")
        for name, df in staged.items()
    }

    ids = dict(last["last_ids"]) if last else {}
    first_id = lambda name, key: ids[name] + 1 if name in ids else load.next_id(base[name], key)
    start = {name: first_id(name, key) for name, key in NEW_IDS.items()}
    loads = {
        "customers": load.load_customer_file(lines["staged_customer_lines"], start["dim_customer"]),
        "stores": load.load_store_file(lines["staged_store_lines"], start["dim_store"]),
        "products": load.load_product_file(lines["staged_product_lines"], start["dim_product"]),
        "bursts": load.load_store_bursts(lines["staged_burst_lines"], start["fact_orders"]),
        "loyalty": load.load_loyalty_file(lines["staged_loyalty_lines"]),
    }
    # Each run quarantines into its own new folder; earlier runs' rejects stay.
    q = f"{quarantine_folder.rstrip('/')}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    steps = []
    for label, result in loads.items():
        obs = Observation()
        result.rejects.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{q}/{label}")
        steps.append((label, result.rows.count(), int(obs.get.get("n") or 0)))
    accepted = {label: n for label, n, _ in steps}

    def grown(name: str, stage: str, label: str) -> DataFrame:
        columns = [*STAR_SCHEMAS[name].fieldNames(), "file_name"]
        kept = base[name].select(columns).join(of(stage).select("file_name"), "file_name", "left_anti")
        return kept.select(columns).union(loads[label].rows.select(columns))

    def repaired_stores(stores: DataFrame) -> DataFrame:
        # Repairs return the table's own columns.
        fixed = repairs.mark_recent_stores(repairs.reset_opening_dates(stores, seed), seed)
        return fixed.join(stores.select("store_id", "file_name"), "store_id")

    stores = materialize(repaired_stores(grown("dim_store", "staged_store_lines", "stores")), "stores")
    orders, days = _changed_orders(
        base["fact_orders"], loads["bursts"].rows, of("staged_burst_lines"), stores,
        _moved_stores(stores, base["dim_store"], last, as_of), base["dim_date"], as_of, seed, bool(last),
    )
    counts = {"dim_customer": "customers", "dim_store": "stores", "dim_product": "products", "fact_orders": "bursts"}
    tables = {
        "dim_loyalty_program": loads["loyalty"].rows.drop("line_no"),
        "dim_customer": repairs.enforce_minimum_age(grown("dim_customer", "staged_customer_lines", "customers"), as_of),
        "dim_product": grown("dim_product", "staged_product_lines", "products"),
        "dim_store": stores,
        "fact_orders": orders,
    }
    if not last:
        tables["dim_date"] = base["dim_date"]
    publish.publish(
        spark, database, tables, days, new, as_of, seed,
        {name: start[name] + accepted[label] - 1 for name, label in counts.items()},
    )
    return RefreshResult(
        tables=publish.row_counts(spark, database),
        steps=spark.createDataFrame(steps, "step string, accepted bigint, rejected bigint"),
    )


NEW_IDS = {"dim_customer": "customer_id", "dim_store": "store_id", "dim_product": "product_id", "fact_orders": "order_id"}


def _moved_stores(stores: DataFrame, before: DataFrame, last: Row | None, as_of: dt.date) -> DataFrame:
    """Stores whose orders may need a repair since the last run.

    With another ``as_of`` these are all, as orders that could not be repaired then may be now.
    """
    if last and last["as_of"] == as_of:
        keys = ["store_id", "store_opening_date"]
        stores = stores.join(before.select(keys), keys, "left_anti")
    return stores.select("store_id").filter("store_opening_date is not null")


def _changed_orders(
    current: DataFrame, loaded: DataFrame, files: DataFrame, stores: DataFrame, moved: DataFrame,
    dim_date: DataFrame, as_of: dt.date, seed: int, published: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """All orders of the days that a run changes, and those days; without published orders, all orders and None.

    ``current`` are the orders so far, ``loaded`` the new ones from ``files``, which replace
    what an earlier landing of such a file gave. ``moved`` are the stores whose earlier orders
    may need a repair.
    """
    repair = lambda orders: repairs.repair_pre_opening_orders(orders, stores, dim_date, as_of, seed)
    columns = [*FACT_COLUMNS, "file_name"]
    replaced = files.select("file_name")
    if not published:
        return repair(current.select(columns).union(loaded.select(columns))), None
    loaded = materialize(repair(loaded.select(columns)).select(columns), "new-orders")
    # These two read a few columns of the orders, and only where a store or a file has changed.
    day = publish.day_of("fact_orders")
    days = [loaded.select(day.alias("day"))]
    if not moved.isEmpty():
        late = repair(current.withColumn("old_day", day).join(moved, "store_id", "left_semi")).filter("repair_status = 'repaired'")
        days.append(late.select(F.explode(F.array("old_day", day)).alias("day")))
    if not replaced.isEmpty():
        days.append(current.join(replaced, "file_name", "left_semi").select(day.alias("day")))
    days = materialize(reduce(DataFrame.union, days).distinct(), "changed-days")
    kept = current.withColumn("day", day).join(days, "day", "left_semi").join(replaced, "file_name", "left_anti")
    return repair(kept.select(columns)).select(columns).union(loaded), days
