"""Structured Streaming over a landing folder of per-store order files.

The source is Spark's file stream over text lines, with files taken in modification-time
order; a large file is read by many tasks. Each micro-batch runs in ``foreachBatch`` and is
**replay-safe**: everything a batch writes goes to a ``batch_id=<n>`` partition that is
overwritten if the batch runs again after a failure, and everything it reads about the past
comes from earlier batches only. Progress (which files were taken) is kept by the stream
checkpoint.

What a batch must know of the past is small and is handed on from batch to batch (the last
order id, the newest day seen) or stored by day (the file names taken), so a batch costs the
same however long the stream has run.

A file name is taken once: the first landing of a name wins, and later
landings of the same name are left for :mod:`retailmart.streaming.merge`.

Jobs:

* :func:`ingest_store_bursts` - append accepted lines to the fact with new
  order ids, and quarantine rejected lines;
* :func:`stream_store_day_totals` - running line counts and sales per store
  and day;
* :func:`stream_reject_monitor` - accepted and rejected lines per file;
* :func:`stream_late_files` - files landing after a file for a later day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import csvline
from ..functions.ids import materialize
from ..operators import load
from ..schema import FACT_COLUMNS
from ..sources.staged import TEXT_OPTIONS, burst_file_date, source_lines, store_file_lines, with_line_numbers

BATCH = "batch_id"
LANDING_FOLDER_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSSX"


def landed_files(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int = 1000,
    landed_at_from: str = "mtime",
) -> DataFrame:
    """Stream of the lines of landed files, in the columns of :func:`retailmart.sources.staged.source_lines`.

    ``landed_at_from="mtime"`` takes the landing time from the file's
    modification time. ``"folder"`` reads it from the name of the folder the
    file landed in, written ``yyyyMMdd'T'HHmmss.SSSSSS'Z'`` in UTC as
    arrival-partitioned landing zones do, which keeps microseconds.
    """
    raw = (
        spark.readStream.format("text")
        .schema("value string")
        .options(**TEXT_OPTIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # Files may keep an old modification time when they are copied in; by
        # default the source skips those a week older than the newest one.
        .option("maxFileAge", "36500d")
        .load(landing)
    )
    if landed_at_from == "mtime":
        return source_lines(raw)
    if landed_at_from == "folder":
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return source_lines(raw, F.to_timestamp(folder, LANDING_FOLDER_FORMAT))
    raise ValueError(f"unknown landed_at_from {landed_at_from!r}")


def _handed_on(spark: SparkSession, state: str, batch_id: int, schema: str) -> DataFrame | None:
    """What the batch before left; None for the first one."""
    return spark.read.schema(schema).parquet(f"{state}/batch_id={batch_id - 1}") if batch_id else None


def _hand_on(df: DataFrame, state: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{state}/batch_id={batch_id}")


def _write_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, BATCH)
        .parquet(path)
    )


def new_files(files: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Those of a batch's files whose name was not taken before; the first landing wins.

    ``files`` has ``file_name`` and ``landed_at``, and must be stored, as it is read several times.
    Taken names are recorded under ``<state>/taken`` by the day they cover, and only those of
    the batch's own days are read.
    """
    spark = files.sparkSession
    day = F.coalesce(F.date_format(burst_file_date(F.col("file_name")), "yyyyMMdd").cast("int"), F.lit(0))
    first = files.groupBy("file_name").agg(F.min("landed_at").alias("landed_at")).withColumn("day", day)
    days = ",".join(str(r["day"]) for r in files.select(day.alias("day")).distinct().collect())
    try:
        taken = (
            spark.read.schema(f"file_name string, day int, {BATCH} long")
            .option("basePath", f"{state}/taken")
            .parquet(f"{state}/taken/day={{{days}}}")
        )
        first = first.join(taken.filter(F.col(BATCH) < batch_id).select("file_name"), "file_name", "left_anti")
    except AnalysisException:  # no file of these days yet
        pass
    first = materialize(first, "new-files")
    _write_batch(first.select("file_name", "day"), f"{state}/taken", batch_id, "day")
    return first.select("file_name", "landed_at")


def new_lines(batch: DataFrame, batch_id: int, state: str) -> tuple[DataFrame, DataFrame]:
    """The new files of a batch, and their data lines checked against the burst load's rules.

    Lines are checked while their files are read, and stored once. Which files are new, and the
    numbers of their lines, then follow from one row per file split. As in
    :func:`retailmart.operators.load.parse_once`, only rejected lines keep their text.
    """
    found = batch.withColumn("text", csvline.strip_cr(F.col("line")))
    checked = load.without_accepted_text(load.parse_bursts(found, keep=batch.columns))
    stored, splits = store_file_lines(checked)
    files = new_files(splits, batch_id, state)
    lines = with_line_numbers(stored, splits.join(files, ["file_name", "landed_at"], "left_semi"))
    # A blank line has too few fields, so it is among the rejected ones.
    blank = F.col("reason").isNotNull() & csvline.is_blank(F.col("line"))
    return files, lines.filter((F.col("line_no") > 1) & ~blank)


def _run(
    files: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_caught_up: bool = True,
):
    writer = files.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def ingest_store_bursts(
    spark: SparkSession,
    landing: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    fact: DataFrame,
    max_files_per_trigger: int = 1000,
    landed_at_from: str = "mtime",
    until_caught_up: bool = True,
):
    """Append accepted order lines of newly landed files to ``target``.

    New order ids follow the larger of the fact's largest id when the run starts and every
    id of earlier batches, numbered by landing time, file name and line. Rejected
    lines go to ``quarantine`` with their reason. Target rows keep
    ``file_name``, ``line_no`` and ``landed_at`` for lineage.
    """
    state = f"{checkpoint.rstrip('/')}/_files"
    after_fact = load.next_id(fact, "order_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, parsed = new_lines(batch, batch_id, state)
        good = load.accepted(parsed).select(*load.BURST_COLUMNS, "landed_at")
        last = _handed_on(spark, f"{state}/next_id", batch_id, "next_id long")
        start = max(after_fact, last.first()["next_id"] if last else 0)
        rows = load.number_lines(good, start, "order_id")
        _write_batch(
            rows.select("file_name", "line_no", "landed_at", *FACT_COLUMNS), target, batch_id
        )
        _write_batch(load.rejects(parsed), quarantine, batch_id)
        following = good.agg((F.count(F.lit(1)) + start).alias("next_id"))
        _hand_on(following, f"{state}/next_id", batch_id)

    files = landed_files(spark, landing, max_files_per_trigger, landed_at_from)
    return _run(files, handle, checkpoint, until_caught_up)


def stream_store_day_totals(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    landed_at_from: str = "mtime",
    until_caught_up: bool = True,
):
    """Keep per-batch line counts and sales per store and day under ``output``.

    :func:`store_day_totals` sums them into the running totals, so late files
    simply add to earlier days.
    """
    state = f"{checkpoint.rstrip('/')}/_files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, parsed = new_lines(batch, batch_id, state)
        part = load.accepted(parsed).groupBy("store_id", "date_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("line_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        _write_batch(part, output, batch_id)

    files = landed_files(spark, landing, max_files_per_trigger, landed_at_from)
    return _run(files, handle, checkpoint, until_caught_up)


def store_day_totals(spark: SparkSession, output: str) -> DataFrame:
    """Running totals per store and day from the per-batch parts."""
    return (
        spark.read.parquet(output)
        .groupBy("store_id", "date_id")
        .agg(
            F.sum("line_count").cast("bigint").alias("line_count"),
            F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
        )
    )


def stream_reject_monitor(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    landed_at_from: str = "mtime",
    until_caught_up: bool = True,
):
    """Per newly landed file, accepted and rejected data lines by reason."""
    state = f"{checkpoint.rstrip('/')}/_files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files, parsed = new_lines(batch, batch_id, state)
        report = load.load_report(parsed).drop("too_long")
        # Files with a header only still get a row of zeros.
        out = files.join(report, ["file_name", "landed_at"], "left").select(
            "file_name",
            "landed_at",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("data_lines", "accepted", "field_count", "bad_value", "overflow")
            ],
        )
        _write_batch(out, output, batch_id)

    files = landed_files(spark, landing, max_files_per_trigger, landed_at_from)
    return _run(files, handle, checkpoint, until_caught_up)


def stream_late_files(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    landed_at_from: str = "mtime",
    until_caught_up: bool = True,
):
    """Flag files landing after a file for a later day has already landed.

    The newest day seen before a file is the newest among all files that landed
    strictly earlier, whichever batch took them. Batches hand on when each newest day was
    first seen, which is at most one row per day.
    """
    state = f"{checkpoint.rstrip('/')}/_files"
    # One row per file of a batch and per newest day, never per line.
    earlier = Window.orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = materialize(batch.select("file_name", "landed_at").distinct(), "batch-files")
        files = new_files(landed, batch_id, state)
        files = files.withColumn("file_date", burst_file_date(F.col("file_name"))).filter("file_date is not null")
        known = _handed_on(spark, f"{state}/newest", batch_id, "file_date date, landed_at timestamp")
        if known:
            files = files.unionByName(known, allowMissingColumns=True)
        seen = materialize(files.withColumn("newest_seen_date", F.max("file_date").over(earlier)), "seen-files")
        newest = seen.filter("newest_seen_date is null or file_date > newest_seen_date")
        _hand_on(newest.groupBy("file_date").agg(F.min("landed_at").alias("landed_at")), f"{state}/newest", batch_id)
        out = seen.filter("file_name is not null and newest_seen_date > file_date")
        _write_batch(out, output, batch_id)

    files = landed_files(spark, landing, max_files_per_trigger, landed_at_from)
    return _run(files, handle, checkpoint, until_caught_up)
