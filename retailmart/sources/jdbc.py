"""Whole-table extracts from a relational database, read in parallel.

The loyalty program table comes from an operational database. Spark's JDBC
source splits the read into ``partitions`` range queries on a numeric key
(rows with a null key come with the first range), so the extract is parallel
and needs no single cursor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_range(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest key, read with one aggregate query."""
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int = 4,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole table, split into ``partitions`` reads by ranges of ``key``.

    The number of reads does not change the rows returned.
    """
    properties = properties or {}
    lo, hi = key_range(spark, url, table, key, properties)
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, partitions))
        .options(**properties)
        .load()
    )


def write_extract_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an extract as CSV with a header line and no index column."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
