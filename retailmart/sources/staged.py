"""The file stage: landed CSV files kept as one row per text line.

Each staged table has ``file_name``, ``line_no`` (1-based, line 1 is the
header), ``line`` and ``landed_at``. A file landing again under the same name
appears again with a later ``landed_at``; one landing is the pair
``(file_name, landed_at)``.

The functions here select landings and data lines and answer schema-on-read
questions straight from the raw text, without a load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import csvline
from ..functions.ids import materialize, scratch_path
from ..schema import STAGED_TABLES, read_table

LANDED_DAY = "landed_day"
BURST_NAME_RE = r"^Store_([0-9]+)_([0-9]{8})\.csv$"

STAGE_OF_TABLE = {
    "staged_burst_lines": "bursts",
    "staged_customer_lines": "customers",
    "staged_store_lines": "stores",
    "staged_product_lines": "products",
    "staged_loyalty_lines": "loyalty",
}


TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def source_lines(read: DataFrame, landed_at: Column | None = None) -> DataFrame:
    """Lines of the text source (read with ``TEXT_OPTIONS``) with what :func:`number_file_lines` needs.

    ``landed_at`` is the file's modification time unless given.
    """
    return read.select(
        F.col("_metadata.file_name").alias("file_name"),
        (F.col("_metadata.file_modification_time") if landed_at is None else landed_at).alias("landed_at"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


SPLIT = ["path", "split_start"]


def store_file_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the lines of files, and one row per split of a file, for :func:`with_line_numbers`.

    Spark splits a large file among tasks. A line's number is its place in its split plus the
    lines of the file's earlier splits, so only one count per split is brought together. The lines
    are stored first: read twice, a file might be split in another way. The counts are stored too,
    so that Spark sees how few they are and leaves the lines where they are.

    ``lines`` has the columns of :func:`source_lines`, and may have more.
    """
    stored = materialize(lines.withColumn("row", F.monotonically_increasing_id()), "landed-lines")
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(*SPLIT, "file_name", "landed_at").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    splits = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return stored, materialize(splits, "splits")


def with_line_numbers(stored: DataFrame, splits: DataFrame) -> DataFrame:
    """The stored lines of the given splits with their number in the file, from 1, as ``line_no``."""
    number = (F.col("before") + F.col("row") - F.col("first_row") + 1).cast("int")
    found = stored.join(splits.select(*SPLIT, "first_row", "before"), SPLIT)
    return found.withColumn("line_no", number).drop(*SPLIT, "row", "first_row", "before")


def number_file_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, in the columns of the staged tables."""
    return with_line_numbers(*store_file_lines(lines)).select("file_name", "line_no", "line", "landed_at")


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under a landing folder into staged lines.

    ``landed_at`` is the file's modification time. The result has the staged tables' columns
    and feeds every query and load in this library.
    """
    return number_file_lines(source_lines(spark.read.format("text").options(**TEXT_OPTIONS).load(path)))


def list_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under a landing folder with their size and modification time.

    Only file metadata is read; the binary-file source does not load contents
    that are not selected.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            F.col("path"),
            F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
            F.col("length").alias("byte_count"),
            F.col("modificationTime").alias("landed_at"),
        )
    )


def read_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a staged-lines table, which holds every landed line once."""
    return read_table(spark, folder, name)


def by_landing_day(lines: DataFrame) -> DataFrame:
    """Staged lines stored in a folder per UTC day of landing, so that :func:`landed_between` reads few of them."""
    stored = scratch_path(lines.sparkSession, "lines-by-day")
    ordered = lines.repartitionByRange("landed_at", "file_name", "line_no").withColumn(LANDED_DAY, utc_day(F.col("landed_at")))
    ordered.write.partitionBy(LANDED_DAY).parquet(stored)
    schema = T.StructType([*lines.schema.fields, T.StructField(LANDED_DAY, T.DateType())])
    return lines.sparkSession.read.schema(schema).parquet(stored)


def landed_between(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines that landed on the UTC days from ``first`` to ``last``."""
    day = F.col(LANDED_DAY) if LANDED_DAY in lines.columns else utc_day(F.col("landed_at"))
    return lines.filter(day.between(F.lit(first), F.lit(last)))


def _pick_landing(lines: DataFrame, latest: bool) -> DataFrame:
    agg = F.max if latest else F.min
    chosen = lines.groupBy("file_name").agg(agg("landed_at").alias("landed_at"))
    # The landing table has one row per file: AQE broadcasts it when it is
    # small and falls back to a shuffle join (with skew splitting) when not.
    return lines.join(chosen, ["file_name", "landed_at"], "left_semi")


def latest_landing(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest landing."""
    return _pick_landing(lines, latest=True)


def earliest_landing(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's first landing."""
    return _pick_landing(lines, latest=False)


def data_lines(lines: DataFrame, blank: str = "trim") -> DataFrame:
    """Lines after the header, with one trailing carriage return dropped.

    Adds ``text``. ``blank="trim"`` drops lines that are empty once white space
    is trimmed; ``blank="empty"`` drops only lines that are empty.
    """
    text = csvline.strip_cr(F.col("line"))
    out = lines.filter(F.col("line_no") > 1).withColumn("text", text)
    if blank == "trim":
        return out.filter(~csvline.is_blank(F.col("text")))
    if blank == "empty":
        return out.filter(F.length("text") > 0)
    raise ValueError(f"unknown blank rule {blank!r}")


def burst_store_id(file_name: Column) -> Column:
    """Store id ``n`` from a file name ``Store_<n>_<yyyyMMdd>.csv``."""
    return F.when(
        file_name.rlike(BURST_NAME_RE),
        F.regexp_extract(file_name, BURST_NAME_RE, 1).try_cast("bigint"),
    )


def burst_file_date(file_name: Column) -> Column:
    """The day ``yyyyMMdd`` named in ``Store_<n>_<yyyyMMdd>.csv``."""
    return F.when(
        file_name.rlike(BURST_NAME_RE),
        F.try_to_date(F.regexp_extract(file_name, BURST_NAME_RE, 2), "yyyyMMdd"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _positional(df: DataFrame, positions: Sequence[int], trim: bool = False) -> DataFrame:
    return csvline.with_fields(df, F.col("text"), trim=trim, name="_fields").select(
        "file_name",
        "line_no",
        "landed_at",
        *[csvline.field(F.col("_fields"), p).alias(f"c{p}") for p in positions],
    )


def scan_staged_bursts(lines: DataFrame) -> DataFrame:
    """Per-store order files as positional text fields ``c1..c9``.

    Every landing is shown; the header and empty lines are left out. Fields are
    unquoted but not trimmed; missing and empty fields are null.
    """
    return _positional(data_lines(lines, blank="empty"), range(1, 10))


def scan_landing(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Every CSV file under a landing folder as positional text fields ``c1..cn``.

    Schema-on-read: no types, no load. The header line and empty lines are
    left out; quoted fields are unquoted.
    """
    lines = read_landed_lines(spark, path)
    return _positional(data_lines(lines, blank="empty"), range(1, n_fields + 1))


def staged_project(
    lines: DataFrame, positions: Sequence[int] = (1, 2, 4), limit: int | None = None
) -> DataFrame:
    """Chosen 1-based fields of every data line of a file set, as text.

    With ``limit`` only that many lines are returned, as a preview.
    """
    out = _positional(data_lines(lines, blank="empty"), positions)
    return out.limit(limit) if limit is not None else out


def staged_count(lines: DataFrame, position: int = 1) -> DataFrame:
    """Number of data lines whose field at ``position`` is present and non-empty."""
    text = data_lines(lines, blank="empty")
    value = csvline.field(csvline.fields(F.col("text")), position)
    return text.agg(F.count(value).cast("bigint").alias("record_count"))


def staged_filter(lines: DataFrame, after: str = "2000-01-01") -> DataFrame:
    """First six customer fields of lines whose birth-date field sorts after a text.

    The comparison is on the raw text, as a schema-on-read filter sees it.
    """
    rows = _positional(data_lines(lines, blank="empty"), range(1, 7))
    return rows.filter(F.col("c4") > F.lit(after))


def _customer_loyalty_keys(customers: DataFrame, loyalty: DataFrame):
    c = csvline.with_fields(data_lines(customers, blank="empty"), F.col("text"))
    l = csvline.with_fields(data_lines(loyalty, blank="empty"), F.col("text"))
    return c, l


def staged_tier_counts(customers: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Customer lines per loyalty tier, joining raw field 12 to loyalty field 1.

    Both sides are reduced to counts per join key before the join, so a
    loyalty id shared by a third of all customers costs one row, not a hot
    join partition.
    """
    c, l = _customer_loyalty_keys(customers, loyalty)
    ckeys = (
        c.select(csvline.field(F.col("_f"), 12).alias("k"))
        .filter(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    lkeys = (
        l.select(
            csvline.field(F.col("_f"), 1).alias("k"),
            csvline.field(F.col("_f"), 3).alias("program_tier"),
        )
        .filter(F.col("k").isNotNull())
        .groupBy("k", "program_tier")
        .agg(F.count(F.lit(1)).alias("n_programs"))
    )
    return (
        ckeys.join(lkeys, "k")
        .groupBy("program_tier")
        .agg(F.sum(F.col("n_customers") * F.col("n_programs")).cast("bigint").alias("total_count"))
    )


def staged_customer_tiers(customers: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Each customer line's first name with the loyalty tier its field 12 points to."""
    c, l = _customer_loyalty_keys(customers, loyalty)
    cl = c.select(
        "file_name",
        "line_no",
        "landed_at",
        csvline.field(F.col("_f"), 1).alias("first_name"),
        csvline.field(F.col("_f"), 12).alias("k"),
    ).filter(F.col("k").isNotNull())
    ll = l.select(
        csvline.field(F.col("_f"), 1).alias("k"),
        csvline.field(F.col("_f"), 3).alias("program_tier"),
        F.col("file_name").alias("loyalty_file"),
        F.col("landed_at").alias("loyalty_landed_at"),
    ).filter(F.col("k").isNotNull())
    return cl.join(ll, "k").select(
        "file_name",
        "line_no",
        "landed_at",
        "first_name",
        "program_tier",
        "loyalty_file",
        "loyalty_landed_at",
    )


def list_staged_files(tables: dict[str, DataFrame]) -> DataFrame:
    """Every landed file of every stage with its landing time, lines and bytes."""
    parts = []
    for name in STAGED_TABLES:
        if name not in tables:
            continue
        parts.append(
            tables[name].select(
                F.lit(STAGE_OF_TABLE[name]).alias("stage"),
                "file_name",
                "landed_at",
                (F.octet_length("line") + F.lit(1)).alias("_bytes"),
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("stage", "file_name", "landed_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum("_bytes").cast("bigint").alias("byte_count"),
    )


def late_burst_files(lines: DataFrame, min_days: int = 2) -> DataFrame:
    """Landings of per-store files that arrived ``min_days`` or more after their day."""
    landings = lines.select("file_name", "landed_at").distinct()
    file_date = burst_file_date(F.col("file_name"))
    day = utc_day(F.col("landed_at"))
    return (
        landings.withColumn("file_date", file_date)
        .filter(F.col("file_date").isNotNull())
        .filter(day >= F.date_add(F.col("file_date"), min_days))
        .select(
            "file_name",
            "landed_at",
            "file_date",
            (F.datediff(day, F.col("file_date")) - F.lit(1)).cast("int").alias("days_late"),
        )
    )


def burst_store_mismatch(lines: DataFrame) -> DataFrame:
    """Per file (latest landing), data lines whose store field contradicts the name."""
    latest = latest_landing(lines)
    text = csvline.strip_cr(F.col("line"))
    is_data = (F.col("line_no") > 1) & ~csvline.is_blank(text)
    store_field = csvline.field(csvline.fields(text, trim=True), 3)
    n = burst_store_id(F.col("file_name"))
    mismatch = is_data & store_field.isNotNull() & (
        n.isNull() | (store_field != n.cast("string"))
    )
    return latest.groupBy("file_name").agg(
        F.first(n, ignorenulls=True).alias("store_id"),
        F.sum(is_data.cast("bigint")).cast("bigint").alias("data_lines"),
        F.sum(mismatch.cast("bigint")).cast("bigint").alias("mismatched_lines"),
    ).select(
        "file_name",
        F.col("store_id").cast("bigint").alias("store_id"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("mismatched_lines", F.lit(0)).cast("bigint").alias("mismatched_lines"),
    )
