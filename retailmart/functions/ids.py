"""Consecutive surrogate keys in a global order, without a single-task sort.

Loads number their accepted rows ``start, start+1, ...`` in a fixed order
(for example landing time, file name, line number). A window with no partition
would move every row into one task, so instead:

1. range-partition the rows on the order columns and sort inside each
   partition (Spark samples the keys, so a hot file is split by line number);
2. tag each row with its partition and its position inside it, and write
   the tagged rows once as Parquet under the shared checkpoint folder, so the
   tags cannot change between the two passes and a lost executor only
   re-reads files;
3. count rows per partition (one row per partition, a proven small bound),
   turn the counts into start offsets on the driver, and broadcast them back.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach; the library never
    invents a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running loads"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, for job outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/retailmart-scratch/{name}-{uuid.uuid4().hex[:12]}"


def consecutive_ids(
    df: DataFrame,
    order: list[str | Column],
    start: int,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + the row's 0-based rank in ``order``.

    ``order`` must be a total order of the rows (ties are numbered in an
    unspecified but fixed way).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning first samples its input and then reads it again;
    # keep the input so it is computed once.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id_part", F.spark_partition_id())
        .withColumn("_id_pos", F.monotonically_increasing_id())
    )
    stored = scratch_path(spark, "ids")
    tagged.write.parquet(stored)
    df.unpersist()
    ranged = spark.read.parquet(stored)
    counts = ranged.groupBy("_id_part").count().collect()
    shift_rows = []
    running = start
    for row in sorted(counts, key=lambda r: r["_id_part"]):
        part = int(row["_id_part"])
        shift_rows.append((part, running - (part << 33)))
        running += int(row["count"])
    shifts = spark.createDataFrame(
        shift_rows,
        T.StructType([
            T.StructField("_id_part", T.IntegerType()),
            T.StructField("_id_shift", T.LongType()),
        ]),
    )
    return (
        ranged.join(F.broadcast(shifts), "_id_part")
        .withColumn(name, (F.col("_id_pos") + F.col("_id_shift")).cast("bigint"))
        .drop("_id_part", "_id_pos", "_id_shift")
    )


def table_name(prefix: str) -> str:
    """A unique table-safe name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back.

    Spark then knows its size in bytes and broadcasts it in a join only where it is small.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    stored = scratch_path(spark, name)
    df.write.parquet(stored)
    return spark.read.schema(df.schema).parquet(stored)  # a known schema spares a job that looks for it
