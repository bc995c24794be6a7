"""Grow stored tables night after night from the files that landed since.

``start`` writes the tables once. Each ``load_landings`` then adds one batch:

* ``<folder>/<table>/batch=<n>/status=accepted`` holds the new rows and
  ``status=rejected`` the quarantined lines with their reason;
* ``<folder>/landings/batch=<n>`` lists the landings that the batch took. It is
  written last, and rows of a batch without it do not count, so a run that failed
  can simply be repeated.

Rows of a file that lands again are replaced: ``current_rows`` shows only those of
each file's latest landing. Always read the tables through it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import materialize
from ..operators import load
from ..schema import STAR_SCHEMAS, Star
from ..sources.staged import data_lines, landed_between, utc_day

# Table: its landed lines, their fields, and the id that new rows are given.
FILE_SETS = {
    "dim_loyalty_program": ("staged_loyalty_lines", load.LOYALTY_SPEC, None),
    "dim_customer": ("staged_customer_lines", load.CUSTOMER_SPEC, "customer_id"),
    "dim_product": ("staged_product_lines", load.PRODUCT_SPEC, "product_id"),
    "dim_store": ("staged_store_lines", load.STORE_SPEC, "store_id"),
    "fact_orders": ("staged_burst_lines", load.BURST_SPEC, "order_id"),
}
SOURCE = "file_name string, landed_at timestamp, line_no int, line string, reason string"
LOG = (
    "table_name string, file_name string, landed_at timestamp, run_date date, loaded boolean, "
    "accepted bigint, rejected bigint, last_id bigint"
)


def _columns(table: str) -> list[str]:
    return STAR_SCHEMAS[table].fieldNames()


def _rows(spark: SparkSession, folder: str, table: str, batch: int | None = None) -> DataFrame:
    """All stored rows and rejected lines of a table, or those that one batch wrote."""
    schema = T.StructType(STAR_SCHEMAS[table].fields + T.StructType.fromDDL(SOURCE).fields)
    schema = schema.add("batch", T.IntegerType()).add("status", T.StringType())
    path = f"{folder}/{table}"
    return spark.read.schema(schema).option("basePath", path).parquet(path if batch is None else f"{path}/batch={batch}")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{LOG}, batch int").parquet(f"{folder}/landings")


def start(star: Star, folder: str) -> None:
    """Store the tables that files are loaded into, as batch 0 of a new ``folder``."""
    spark = star.fact_orders.sparkSession
    counts = []
    for table, (_, _, key) in FILE_SETS.items():
        rows = star.table(table).select(*[F.col(f.name).cast(f.dataType) for f in STAR_SCHEMAS[table]])
        rows.write.parquet(f"{folder}/{table}/batch=0/status=accepted")
        last = F.max(key) if key else F.lit(None).cast("bigint")
        n, last_id = _rows(spark, folder, table).agg(F.count(F.lit(1)), last).first()
        counts.append((table, None, None, None, True, n, 0, last_id or 0))
    spark.createDataFrame(counts, LOG).write.parquet(f"{folder}/landings/batch=0")


def landings(staged: dict[str, DataFrame]) -> DataFrame:
    """Every landing of every file, with the number of its last line."""
    return reduce(DataFrame.union, [
        staged[lines].groupBy("file_name", "landed_at").agg(F.max("line_no").alias("last_line"))
        .select(F.lit(table).alias("table_name"), "file_name", "landed_at", "last_line")
        for table, (lines, _, _) in FILE_SETS.items()
    ])


def run_dates(landed: DataFrame) -> list[dt.date]:
    """The day after each UTC day on which a file of the ``landings`` landed."""
    days = landed.select(F.date_add(utc_day(F.col("landed_at")), 1).alias("day")).distinct()
    return sorted(r["day"] for r in days.collect())


def _new_landings(log: DataFrame, landed: DataFrame, run_date: dt.date) -> DataFrame:
    """Landings before ``run_date`` that no batch took; only a file's latest one is to be ``loaded``.

    ``first_id`` is set so that adding the line number gives each row an id of its own.
    """
    key = ["table_name", "file_name", "landed_at"]
    new = landed.filter(utc_day(F.col("landed_at")) < F.lit(run_date)).join(log, key, "left_anti")
    latest = new.select(key).union(log.filter("batch > 0").select(key)).groupBy("table_name", "file_name").agg(
        F.max("landed_at").alias("latest")
    )
    # One row per new file, not per line.
    earlier = Window.partitionBy("table_name").orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    last = log.groupBy("table_name").agg(F.max("last_id").alias("last_id"))
    return new.join(latest, ["table_name", "file_name"]).join(F.broadcast(last), "table_name").select(
        *key, "last_line", (F.col("landed_at") == F.col("latest")).alias("loaded"),
        (F.col("last_id") + F.coalesce(F.sum("last_line").over(earlier), F.lit(0))).alias("first_id"),
    )


def load_landings(
    spark: SparkSession, staged: dict[str, DataFrame], folder: str, run_date: dt.date, landed: DataFrame | None = None
) -> None:
    """Load what landed before ``run_date`` (00:00 UTC) and no earlier run took.

    New rows get ids above all earlier ones, in the order of landing, file and line,
    with gaps where lines were rejected. Repeating a run changes nothing. ``landed`` is
    the list of ``landings``, where it is at hand. A run reads few other lines than its own
    where they are stored ``by_landing_day``.
    """
    landed = landings(staged) if landed is None else landed
    log = _log(spark, folder)
    new = materialize(_new_landings(log, landed, run_date), "new-landings")
    day = utc_day(F.col("landed_at"))
    tables = new.groupBy("table_name").agg(F.min(day).alias("first"), F.max(day).alias("last")).collect()
    if not tables:
        return
    batch = log.agg(F.max("batch")).first()[0] + 1
    counts = []
    for table, first, last in tables:
        lines, spec, key = FILE_SETS[table]
        taken = new.filter((F.col("table_name") == table) & F.col("loaded")).select("file_name", "landed_at", "first_id")
        recent = landed_between(staged[lines], first, last)
        found = data_lines(recent.join(taken.drop("first_id"), ["file_name", "landed_at"], "left_semi"))
        parsed = load.parse_bursts(found) if table == "fact_orders" else load.parse_lines(found, spec)
        if key:
            parsed = parsed.join(taken, ["file_name", "landed_at"]).withColumn(key, F.col("first_id") + F.col("line_no"))
        parsed.select(
            *_columns(table), *T.StructType.fromDDL(SOURCE).fieldNames(),
            F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        ).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status").parquet(
            f"{folder}/{table}/batch={batch}"
        )
        counts.append(
            _rows(spark, folder, table, batch).groupBy("file_name", "landed_at").agg(
                F.count_if(F.col("status") == "accepted").alias("accepted"),
                F.count_if(F.col("status") == "rejected").alias("rejected"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    none = F.lit(0).cast("bigint")
    new.join(reduce(DataFrame.union, counts), ["table_name", "file_name", "landed_at"], "left").select(
        "table_name", "file_name", "landed_at", F.lit(run_date).alias("run_date"), "loaded",
        F.coalesce("accepted", none).alias("accepted"), F.coalesce("rejected", none).alias("rejected"),
        (F.col("first_id") + F.col("last_line")).alias("last_id"),
    ).write.mode("overwrite").parquet(f"{folder}/landings/batch={batch}")


def current_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table as it stands: its first rows and those of each file's latest landing."""
    rows = _rows(spark, folder, table).filter("status = 'accepted'")
    files = (
        _log(spark, folder).filter((F.col("table_name") == table) & F.col("loaded") & (F.col("batch") > 0))
        .groupBy("file_name").agg(F.max(F.struct("landed_at", "batch")).alias("latest")).select("file_name", "latest.*")
    )
    loaded = rows.filter("batch > 0").join(files, ["file_name", "landed_at", "batch"], "left_semi")
    return rows.filter("batch = 0").select(_columns(table)).union(loaded.select(_columns(table)))


def run_report(spark: SparkSession, folder: str, dates: list[dt.date]) -> DataFrame:
    """Per run and table: files loaded, rows added, rejected and removed, and the rows after it."""
    log = _log(spark, folder).filter("loaded")
    before = F.lag("accepted").over(Window.partitionBy("table_name", "file_name").orderBy("landed_at"))
    runs = (
        log.filter("batch > 0").withColumn("removed", before).groupBy("run_date", "table_name").agg(
            F.count(F.lit(1)).alias("files_loaded"), F.sum("accepted").alias("rows_added"),
            F.sum("rejected").alias("rows_rejected"), F.sum("removed").alias("rows_removed"),
        )
    )
    every = spark.createDataFrame([(d, t) for d in dates for t in FILE_SETS], "run_date date, table_name string").join(
        log.filter("batch = 0").select("table_name", F.col("accepted").alias("first_rows")), "table_name"
    )
    counts = ["files_loaded", "rows_added", "rows_rejected", "rows_removed"]
    filled = every.join(runs, ["run_date", "table_name"], "left").fillna(0, counts)
    grown = F.sum(F.col("rows_added") - F.col("rows_removed")).over(Window.partitionBy("table_name").orderBy("run_date"))
    return filled.select("run_date", "table_name", *counts, (F.col("first_rows") + grown).alias("row_count"))
