"""Loads of landed CSV files into typed warehouse rows, with rejects.

Each file set has a :class:`FileSpec`: its fields by position, each with a
kind (text with a width, integer, ISO date, money). A line is checked in a
fixed order and gets at most one reason:

* ``field_count`` - not exactly the expected number of fields;
* ``bad_value`` - a non-empty integer, date or number field does not parse;
* ``overflow`` - a number does not fit ``decimal(10,2)`` once rounded to cents;
* ``too_long`` - a text is longer than its declared width.

Only each file's latest landing is loaded. Accepted rows get consecutive new
ids after the table's largest id, in the order landing time, file name, line
number (see :func:`number_lines`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import csvline
from ..functions.ids import consecutive_ids, materialize
from ..schema import FACT_COLUMNS
from ..sources.staged import (
    burst_file_date,
    burst_store_id,
    data_lines,
    earliest_landing,
    latest_landing,
    utc_day,
)


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # text | int | bigint | date | money | price | bool
    width: int | None = None
    required: bool = False  # an empty field is a bad value


@dataclass(frozen=True)
class FileSpec:
    fields: tuple[Field, ...]
    trim: bool  # white space around every field is ignored

    @property
    def n(self) -> int:
        return len(self.fields)


BURST_SPEC = FileSpec(
    fields=(
        Field("date_id", "int"),
        Field("product_id", "bigint"),
        Field("file_store_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("quantity_ordered", "bigint"),
        Field("order_amount", "money"),
        Field("discount_amount", "money"),
        Field("shipping_cost", "money"),
        Field("total_amount", "money"),
    ),
    trim=True,
)

CUSTOMER_SPEC = FileSpec(
    fields=(
        Field("first_name", "text", 100),
        Field("last_name", "text", 300),
        Field("gender", "text", 50),
        Field("date_of_birth", "date"),
        Field("email", "text", 100),
        Field("phone_number", "text", 300),
        Field("address", "text", 900),
        Field("city", "text", 100),
        Field("state", "text", 100),
        Field("postal_code", "text", 100),
        Field("country", "text", 100),
        Field("loyalty_program_id", "bigint"),
    ),
    trim=False,
)

STORE_SPEC = FileSpec(
    fields=(
        Field("store_name", "text", 100),
        Field("store_type", "text", 50),
        Field("store_opening_date", "date"),
        Field("address", "text", 255),
        Field("city", "text", 50),
        Field("state", "text", 50),
        Field("region", "text", 50),
        Field("manager_name", "text", 100),
    ),
    trim=False,
)

PRODUCT_SPEC = FileSpec(
    fields=(
        Field("product_name", "text", 100),
        Field("category", "text", 50),
        Field("brand", "text", 50),
        Field("unit_price", "price"),
    ),
    trim=False,
)

LOYALTY_SPEC = FileSpec(
    fields=(
        Field("loyalty_program_id", "bigint"),
        Field("program_name", "text"),
        Field("program_tier", "text"),
        Field("points_accrued", "bigint"),
    ),
    trim=False,
)

CALENDAR_SPEC = FileSpec(
    fields=(
        Field("date_id", "int", required=True),
        Field("date", "date"),
        Field("day_of_week", "text", 10),
        Field("month", "text", 10),
        Field("quarter", "int"),
        Field("year", "int"),
        Field("is_weekend", "bool"),
    ),
    trim=False,
)


READERS = {
    "int": lambda text: csvline.parse_int(text, "int"),
    "bigint": csvline.parse_int,
    "date": csvline.parse_iso_date,
    "money": csvline.parse_money,
    "price": lambda text: csvline.parse_money(text, csvline.PLAIN_DECIMAL_RE),
}
FIELDS_AT_ONCE = 3
LINE_COLUMNS = ("file_name", "line_no", "landed_at", "line")


def parse_lines(lines: DataFrame, spec: FileSpec, keep: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Check and type data lines (with a ``text`` column) against a spec.

    Adds ``reason`` (null for accepted lines) and one typed column per field to the columns
    ``keep``. Each field is read once, a few fields at a time: Java runs the code made for all
    of them together uncompiled, as it is too long, which takes twice the time.
    """
    df = csvline.with_fields(lines, F.col("text"), trim=spec.trim).withColumn("_n", F.size("_f"))
    read = [
        READERS[fld.kind](csvline.field(F.col("_f"), i)).alias(f"_v{i}")
        for i, fld in enumerate(spec.fields, start=1)
        if fld.kind in READERS
    ]
    for i in range(0, len(read), FIELDS_AT_ONCE):
        df = csvline.with_values(df, *read[i : i + FIELDS_AT_ONCE])
    bad: list[Column] = []
    over: list[Column] = []
    long: list[Column] = []
    typed: list[Column] = []
    for i, fld in enumerate(spec.fields, start=1):
        raw = csvline.field(F.col("_f"), i)
        if fld.required:
            bad.append(raw.isNull())
        if fld.kind in ("int", "bigint", "date"):
            value = F.col(f"_v{i}")
            bad.append(raw.isNotNull() & value.isNull())
        elif fld.kind == "bool":
            value = F.when(F.lower(raw) == "true", True).when(F.lower(raw) == "false", False)
            bad.append(raw.isNotNull() & value.isNull())
        elif fld.kind in ("money", "price"):
            value = F.col(f"_v{i}")
            pattern = csvline.DECIMAL_RE if fld.kind == "money" else csvline.PLAIN_DECIMAL_RE
            bad.append(raw.isNotNull() & value.isNull() & ~csvline.is_number(raw, pattern))
            over.append(raw.isNotNull() & value.isNull())  # of those that are not bad
        else:
            value = raw
            if fld.width is not None:
                long.append(F.length(raw) > F.lit(fld.width))
        typed.append(value.alias(fld.name))

    def any_of(conds: list[Column]) -> Column:
        return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds]) if conds else F.lit(False)

    reason = (
        F.when(F.col("_n") != spec.n, F.lit("field_count"))
        .when(any_of(bad), F.lit("bad_value"))
        .when(any_of(over), F.lit("overflow"))
        .when(any_of(long), F.lit("too_long"))
    )
    return df.select(*keep, reason.alias("reason"), *typed)


def load_lines(lines: DataFrame, landing: str = "latest") -> DataFrame:
    """The lines a load reads: one landing per file, header and blank lines out.

    ``landing="latest"`` is the batch load's rule; ``"earliest"`` is what a
    stream that never rereads a file name takes.
    """
    pick = latest_landing if landing == "latest" else earliest_landing
    return data_lines(pick(lines), blank="trim")


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their raw text and reason (the quarantine)."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def parse_once(parsed: DataFrame) -> DataFrame:
    """Store checked lines, so that rows, rejects and counts need not parse them again.

    Only rejected lines keep their text.
    """
    return materialize(without_accepted_text(parsed), "parsed-lines")


def without_accepted_text(parsed: DataFrame) -> DataFrame:
    """Checked lines of which only the rejected ones keep their text."""
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


STRETCH = ["landed_at", "file_name", "_stretch"]


def count_lines(rows: DataFrame, *by: str) -> DataFrame:
    """How many rows there are per file, stretch of lines and ``by``, as ``_n``."""
    return rows.withColumn("_stretch", F.shiftright("line_no", 16)).groupBy(*STRETCH, *by).agg(F.count(F.lit(1)).alias("_n"))


def number_lines(rows: DataFrame, start: int, key: str, counts: DataFrame | None = None) -> DataFrame:
    """Add ``key``: ``start``, ``start + 1``, ... in the order of landing, file name and line.

    Rows are counted per file and stretch of lines. A row's number follows from the counts of
    all stretches before its own and its place there, so lines are never sorted as a whole, and
    a huge file is spread over many tasks. ``rows`` must be stored: they are read once more to be
    counted, unless ``counts`` of :func:`count_lines` are given.
    """
    counts = (count_lines(rows) if counts is None else counts).withColumn("_day", utc_day(F.col("landed_at")))
    rows = rows.withColumn("_stretch", F.shiftright("line_no", 16))
    # One row per day of landing.
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = counts.groupBy("_day").agg(F.sum("_n").alias("_n")).select("_day", F.sum("_n").over(earlier_days).alias("_before"))
    earlier = Window.partitionBy("_day").orderBy(*STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    first = counts.withColumn("_here", F.sum("_n").over(earlier)).join(days, "_day").select(
        *STRETCH, (F.coalesce("_before", none) + F.coalesce("_here", none) + F.lit(start - 1)).alias("_first")
    )
    place = F.row_number().over(Window.partitionBy(*STRETCH).orderBy("line_no"))
    return rows.withColumn("_place", place).join(first, STRETCH).withColumn(key, F.col("_first") + F.col("_place")).drop(
        "_stretch", "_place", "_first"
    )


def load_report(parsed: DataFrame, lines: Column | None = None) -> DataFrame:
    """Accepted and rejected line counts per file, by reason.

    ``lines`` tells how many lines a row stands for, where it is not one.
    """
    r = F.col("reason")
    n = F.lit(1) if lines is None else lines
    return parsed.groupBy("file_name", "landed_at").agg(
        F.sum(n).cast("bigint").alias("data_lines"),
        F.sum(r.isNull().cast("bigint") * n).cast("bigint").alias("accepted"),
        F.sum((r == "field_count").cast("bigint") * n).cast("bigint").alias("field_count"),
        F.sum((r == "bad_value").cast("bigint") * n).cast("bigint").alias("bad_value"),
        F.sum((r == "overflow").cast("bigint") * n).cast("bigint").alias("overflow"),
        F.sum((r == "too_long").cast("bigint") * n).cast("bigint").alias("too_long"),
    )


def next_id(table: DataFrame | int, key: str) -> int:
    """One more than the largest id of a table (1 for an empty table), or the id that was given instead."""
    if isinstance(table, int):
        return table
    row = table.agg(F.max(key).alias("m")).first()
    return int(row["m"]) + 1 if row is not None and row["m"] is not None else 1


LOAD_ORDER = ["landed_at", "file_name", "line_no"]


@dataclass(frozen=True)
class LoadResult:
    """Rows a load accepts (with new ids), the quarantine, and per-file counts."""

    rows: DataFrame
    rejects: DataFrame
    report: DataFrame
    lineage: DataFrame | None = None


# ---------------------------------------------------------------- bursts


def parse_bursts(lines: DataFrame, keep: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Check per-store order lines; the store comes from the file name.

    The store field inside the file is checked as an integer but otherwise
    ignored: many files carry the flagship store's id whatever store they
    come from.
    """
    parsed = parse_lines(lines, BURST_SPEC, keep)
    return parsed.withColumn("store_id", burst_store_id(F.col("file_name")))


BURST_COLUMNS = (
    "file_name", "line_no", "date_id", "product_id", "store_id", "customer_id",
    "quantity_ordered", "order_amount", "discount_amount", "shipping_cost", "total_amount",
)


def accepted_bursts(lines: DataFrame) -> DataFrame:
    """Accepted order lines of each file's latest landing, without order ids."""
    return accepted(parse_bursts(load_lines(lines))).select(*BURST_COLUMNS, "landed_at")


def split_burst_rejects(lines: DataFrame) -> DataFrame:
    """Order-file lines the batch load rejects, each with one reason."""
    return rejects(parse_bursts(load_lines(lines)))


def load_store_bursts(lines: DataFrame, fact: DataFrame | int, landing: str = "latest") -> LoadResult:
    """Turn landed per-store files into new fact rows with new order ids.

    ``fact`` is the order table or its next free id. Rows keep ``file_name``, ``line_no`` (and, in ``lineage``, ``landed_at``)
    so that a later landing of the same file can replace them.
    """
    parsed = parse_once(parse_bursts(load_lines(lines, landing)))
    good = accepted(parsed).select(*BURST_COLUMNS, "landed_at")
    rows = number_lines(good, next_id(fact, "order_id"), "order_id")
    lineage = rows.select("file_name", "line_no", "landed_at", *FACT_COLUMNS)
    return LoadResult(lineage.drop("landed_at"), rejects(parsed), load_report(parsed), lineage)


def load_order_history(lines: DataFrame, start: int = 1) -> LoadResult:
    """Turn whole-company order files, whose store is a column, into fact rows.

    Lines are accepted as in the per-store files. Order ids count from ``start``
    in the order of file name and line, whenever the files landed.
    """
    # Stored, so that Spark sees how few landings there are and does not shuffle the lines to find the latest.
    latest = materialize(lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")), "latest-landings")
    found = data_lines(lines.join(latest, ["file_name", "landed_at"], "left_semi"))
    parsed = parse_once(parse_lines(found, BURST_SPEC)).withColumnRenamed("file_store_id", "store_id")
    # Both the order ids and the report follow from these counts, so the lines are counted once.
    counts = materialize(count_lines(parsed, "reason"), "line-counts")
    one_day = F.timestamp_seconds(F.lit(0))
    good, of_good = (accepted(df).withColumn("landed_at", one_day) for df in (parsed, counts))
    rows = number_lines(good, start, "order_id", of_good)
    return LoadResult(rows.select("file_name", "line_no", *FACT_COLUMNS), rejects(parsed), load_report(counts, F.col("_n")))


def staged_burst_store_day_sales(lines: DataFrame) -> DataFrame:
    """Sales per store and day straight from landed order files, before any load."""
    return accepted_bursts(lines).groupBy("store_id", "date_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
    )


# ------------------------------------------------------------- dimensions


def _parsed(lines: DataFrame, spec: FileSpec) -> DataFrame:
    return parse_lines(load_lines(lines), spec)


def _columns(spec: FileSpec) -> list[str]:
    return [f.name for f in spec.fields]


def split_customer_rejects(lines: DataFrame) -> DataFrame:
    """Customer-file lines the customer load rejects, each with one reason."""
    return rejects(_parsed(lines, CUSTOMER_SPEC))


def _load_dimension(lines: DataFrame, table: DataFrame | int, spec: FileSpec, key: str) -> LoadResult:
    parsed = parse_once(_parsed(lines, spec))
    good = accepted(parsed).select("file_name", "line_no", "landed_at", *_columns(spec))
    rows = number_lines(good, next_id(table, key), key)
    rows = rows.select("file_name", "line_no", key, *_columns(spec))
    return LoadResult(rows, rejects(parsed), load_report(parsed))


def load_customer_file(lines: DataFrame, customers: DataFrame | int) -> LoadResult:
    """New-customer files into customer rows with consecutive new ids."""
    return _load_dimension(lines, customers, CUSTOMER_SPEC, "customer_id")


def load_store_file(lines: DataFrame, stores: DataFrame | int) -> LoadResult:
    """New-store files into store rows with consecutive new ids."""
    return _load_dimension(lines, stores, STORE_SPEC, "store_id")


def load_product_file(lines: DataFrame, products: DataFrame | int) -> LoadResult:
    """New-product files into product rows with consecutive new ids."""
    return _load_dimension(lines, products, PRODUCT_SPEC, "product_id")


def load_loyalty_file(lines: DataFrame) -> LoadResult:
    """The loyalty extract into typed program rows; ids come from the file."""
    parsed = parse_once(_parsed(lines, LOYALTY_SPEC))
    rows = accepted(parsed).select("file_name", "line_no", *_columns(LOYALTY_SPEC))
    return LoadResult(rows, rejects(parsed), load_report(parsed))


def load_calendar_file(lines: DataFrame) -> LoadResult:
    """A calendar file into calendar rows; weekday and month stay text, as stored calendars hold them."""
    parsed = _parsed(lines, CALENDAR_SPEC)
    rows = accepted(parsed).select("file_name", "line_no", *_columns(CALENDAR_SPEC))
    return LoadResult(rows, rejects(parsed), load_report(parsed))


def staged_new_customers_above_id(lines: DataFrame, min_id: int = 960) -> DataFrame:
    """Number accepted raw customer lines 1, 2, ... in file order; keep ids above ``min_id``.

    The raw customer files carry no id; numbering them the way a load would
    lets an id filter run on the files directly.
    """
    parsed = _parsed(lines, CUSTOMER_SPEC)
    good = accepted(parsed).select(
        "file_name", "line_no", "landed_at",
        "first_name", "last_name", "email", "phone_number",
        csvline.field(csvline.fields(F.col("line")), 4).alias("dob_text"),
    )
    numbered = consecutive_ids(good, LOAD_ORDER, 1, "customer_id")
    return numbered.filter(F.col("customer_id") > min_id).select(
        "customer_id",
        "first_name",
        "last_name",
        F.col("dob_text").alias("date_of_birth"),
        "email",
        "phone_number",
    )


def write_load(result: LoadResult, target: str, quarantine: str, columns: list[str]) -> None:
    """Append accepted rows (``columns``) to a table folder and rejects to a quarantine."""
    result.rows.select(*columns).write.mode("append").parquet(target)
    result.rejects.write.mode("append").parquet(quarantine)


def store_load(result: LoadResult, folder: str, run: str) -> DataFrame:
    """Write a load's ``rows``, ``rejects`` and ``report`` under ``folder`` and read the rows back.

    Each goes to a partition ``run=<run>`` of its own table, and a load that is
    repeated under the same name replaces what it wrote before, so a retry adds
    nothing twice.
    """
    spark = result.rows.sparkSession
    for name in ("rows", "rejects", "report"):
        getattr(result, name).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}/run={run}")
    return spark.read.parquet(f"{folder.rstrip('/')}/rows/run={run}")


STAGE_SPECS = {
    "bursts": ("staged_burst_lines", BURST_SPEC),
    "customers": ("staged_customer_lines", CUSTOMER_SPEC),
    "stores": ("staged_store_lines", STORE_SPEC),
    "products": ("staged_product_lines", PRODUCT_SPEC),
    "loyalty": ("staged_loyalty_lines", LOYALTY_SPEC),
}


def load_file_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Per landed file of every stage (latest landing): data lines, accepted, rejects by reason.

    This is what an operator checks after a nightly load; files holding only
    a header appear with zeros.
    """
    parts = []
    for stage, (table, spec) in STAGE_SPECS.items():
        if table not in staged:
            continue
        latest = latest_landing(staged[table])
        files = latest.select("file_name", "landed_at").distinct()
        report = load_report(parse_lines(data_lines(latest, blank="trim"), spec))
        counts = ("data_lines", "accepted", "field_count", "bad_value", "overflow", "too_long")
        parts.append(
            files.join(report, ["file_name", "landed_at"], "left").select(
                F.lit(stage).alias("stage"),
                "file_name",
                "landed_at",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def late_file_impact(lines: DataFrame, min_days: int = 2) -> DataFrame:
    """Per day covered by per-store order files, how much of its landed sales came late.

    Sales are the accepted lines of each file's latest landing (the batch
    load's rules); a file is late when that landing's UTC day is at least
    ``min_days`` after the day named in the file. Lines are summed per file
    first, so the day roll-up sees one row per file.
    """
    sums = accepted_bursts(lines).groupBy("file_name").agg(F.sum("total_amount").alias("s"))
    # Files without an accepted line count as files, with no sales.
    landed = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    per_file = landed.join(sums, "file_name", "left")
    file_date = burst_file_date(F.col("file_name"))
    late = utc_day(F.col("landed_at")) >= F.date_add(file_date, min_days)
    rows = per_file.withColumn("file_date", file_date).filter(F.col("file_date").isNotNull())
    return (
        rows.withColumn("late", late)
        .groupBy("file_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum(F.col("late").cast("bigint")).cast("bigint").alias("late_files"),
            F.sum("s").cast("decimal(20,2)").alias("landed_sales"),
            F.sum(F.when(F.col("late"), F.col("s"))).cast("decimal(20,2)").alias("late_sales"),
        )
        .withColumn(
            "late_share",
            F.when(
                F.col("landed_sales") != 0,
                F.coalesce(F.col("late_sales"), F.lit(0)).cast("double") / F.col("landed_sales").cast("double"),
            ),
        )
    )
