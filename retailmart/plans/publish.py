"""A star in a database that changes in one step and keeps the files of days that did not change.

Rows of each table are stored in ``<table>_rows``, in a partition for the run that wrote them.
Views named for the six tables show, for each day of orders, the rows of the last finished run
that wrote it; the other tables are written whole. A run is finished once it is listed in
``runs``, which is written last: until then readers see the star as it was, and from then on the
whole new one. What a run that was stopped has left behind is never read.

``loaded_landings`` lists the file landings that each run took in, so they count exactly when
its rows do. Earlier versions of a day stay in their run's files; publishing whole tables makes
all older partitions free to drop. Only one run may write to a database at a time.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..schema import STAR_SCHEMAS, STAR_TABLES

# Orders without a date are a day of their own.
NO_DAY = -(2**31)


def day_of(table: str) -> Column:
    """The part of a table that is written whole: a day of orders, or all of another table."""
    return F.coalesce(F.col("date_id"), F.lit(NO_DAY)) if table == "fact_orders" else F.lit(0)


def _plain_tables(spark: SparkSession, database: str) -> list[str]:
    """Which of the six names belong to a table and not to a view."""
    found = [t for t in STAR_TABLES if spark.catalog.tableExists(f"{database}.{t}")]
    return [t for t in found if spark.catalog.getTable(f"{database}.{t}").tableType != "VIEW"]


def _create_view(spark: SparkSession, database: str, table: str) -> None:
    day = f"coalesce(date_id, {NO_DAY})" if table == "fact_orders" else "0"
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS `{database}`.`{table}` AS
        SELECT {", ".join(STAR_SCHEMAS[table].fieldNames())} FROM `{database}`.`{table}_rows` AS stored
        LEFT SEMI JOIN ({_last_written(database, table)}) AS last ON stored.run = last.run AND {day} = last.day
    """)


def create(spark: SparkSession, database: str, location: str | None = None, replace: bool = True) -> None:
    """Create the database, its tables and its views where they are missing.

    Without ``replace``, a published star or plain tables under the six names are an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))
    make = lambda name, columns, by="": spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet {by}"
    )
    make("runs", "run bigint, as_of date, seed bigint, last_ids map<string, bigint>")
    plain = _plain_tables(spark, database)
    if not replace and (plain or last_run(spark, database)):
        raise ValueError(f"database {database} holds {plain or 'a published star'} and replace is off")
    by_run = "PARTITIONED BY (run)"
    make("written_days", "table_name string, day int, row_count bigint, run bigint", by_run)
    make("loaded_landings", "stage string, file_name string, landed_at timestamp, run bigint", by_run)
    for table in STAR_TABLES:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAR_SCHEMAS[table])
        make(f"{table}_rows", f"{columns}, file_name string, run bigint", by_run)
        if table not in plain:
            _create_view(spark, database, table)


def _last_written(database: str, table: str) -> str:
    return (f"SELECT day, max(run) AS run FROM `{database}`.written_days WHERE table_name = '{table}' "
            f"AND run IN (SELECT run FROM `{database}`.runs) GROUP BY day")


def last_run(spark: SparkSession, database: str) -> Row | None:
    """The last finished run: its number, ``as_of``, ``seed`` and the largest id given so far by table."""
    return spark.table(f"`{database}`.runs").orderBy(F.desc("run")).first()


def stored_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The table as published, with the ``file_name`` each row was loaded from."""
    rows = spark.table(f"`{database}`.`{table}_rows`").withColumn("day", day_of(table))
    last = spark.sql(_last_written(database, table))
    return rows.join(last, ["day", "run"], "left_semi").select(*STAR_SCHEMAS[table].fieldNames(), "file_name")


def loaded_landings(spark: SparkSession, database: str) -> DataFrame:
    """Landings that finished runs took in."""
    done = spark.table(f"`{database}`.runs").select("run")
    return spark.table(f"`{database}`.loaded_landings").join(done, "run", "left_semi").drop("run")


def row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows of each published table, summed from what runs recorded."""
    last = spark.table(f"`{database}`.written_days").join(spark.table(f"`{database}`.runs").select("run"), "run", "left_semi")
    days = last.groupBy("table_name", "day").agg(F.max_by("row_count", "run").alias("n"))
    return days.groupBy("table_name").agg(F.sum("n").alias("row_count"))


def publish(
    spark: SparkSession, database: str, tables: dict[str, DataFrame], days: DataFrame | None = None,
    landings: DataFrame | None = None, as_of=None, seed: int | None = None, last_ids: dict[str, int] | None = None,
) -> None:
    """Write a run and show it, all tables at once.

    Each table replaces the one before; with ``days`` (column ``day``), orders replace those
    days only. Tables that are not given stay as they are. A column ``file_name`` is kept
    where a table has one. Plain tables under the six names go last, so the new ones may be
    made from them.
    """
    before = last_run(spark, database)
    run = max(time.time_ns() // 1000, before["run"] + 1 if before else 0)
    written = spark.table(f"`{database}`.written_days")
    counts = []
    for table, df in tables.items():
        rows = df if "file_name" in df.columns else df.withColumn("file_name", F.lit(None).cast("string"))
        rows = rows.select(*STAR_SCHEMAS[table].fieldNames(), "file_name", F.lit(run))
        if table == "fact_orders":
            # Days go to tasks by size: small ones share a task and a busy one is split. Sorted
            # files let filters on the date skip most of them.
            rows = rows.hint("rebalance", "date_id").sortWithinPartitions("date_id", "order_id")
        rows.write.insertInto(f"`{database}`.`{table}_rows`")
        new = spark.table(f"`{database}`.`{table}_rows`").filter(F.col("run") == run)
        new = new.groupBy(day_of(table).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
        # Days that have lost all their rows are listed too.
        replaced = days if table == "fact_orders" and days is not None else written.filter(F.col("table_name") == table)
        counts.append(replaced.select("day").distinct().join(new, "day", "full").select(
            F.lit(table).alias("table_name"), "day", F.coalesce("row_count", F.lit(0).cast("bigint")), F.lit(run)
        ))
    reduce(DataFrame.union, counts).coalesce(1).write.insertInto(f"`{database}`.written_days")
    if landings is not None:
        landings.select("stage", "file_name", "landed_at", F.lit(run)).write.insertInto(f"`{database}`.loaded_landings")
    spark.createDataFrame(
        [(run, as_of, seed, last_ids or {})], spark.table(f"`{database}`.runs").schema
    ).coalesce(1).write.insertInto(f"`{database}`.runs")
    for table in _plain_tables(spark, database):
        spark.sql(f"DROP TABLE `{database}`.`{table}`")
        _create_view(spark, database, table)
