"""Publishing jobs: round trips, partial replacement, replace semantics, idempotence."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path
from retailmart.operators import load, repairs
from retailmart.plans import warehouse
from retailmart.schema import STAR_SCHEMAS, STAR_TABLES, Star, calendar, read_star
from retailmart.sources.staged import read_staged
from retailmart.streaming import merge


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_star_csv_round_trip(spark, odd):
    star = read_star(spark, odd)
    out = tempfile.mkdtemp(prefix="run-csv-")
    counts = {r.table_name: r.row_count for r in warehouse.export_star_csv(star, out).collect()}
    for name in STAR_TABLES:
        df = star.table(name)
        assert counts[name] == df.count()
        schema = df.schema
        back = warehouse.read_csv_table(spark, os.path.join(out, name), schema)
        # Empty strings may come back as null.
        norm = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string"
                else F.col(f.name) for f in schema.fields]
        assert _same(df.select(norm), back.select(norm))
        with open(sorted(
            os.path.join(out, name, f) for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")
        )[0], encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == ",".join(schema.names)


def test_store_day_files_replace_only_written_days(spark, sf01):
    star = read_star(spark, sf01)
    out = tempfile.mkdtemp(prefix="run-days-")
    first = warehouse.export_store_day_files(star, 20240101, 20240110, out)
    days_before = sorted(os.listdir(out))
    again = warehouse.export_store_day_files(star, 20240105, 20240112, out)
    days_after = sorted(os.listdir(out))
    assert set(days_before) <= set(days_after)
    back = (
        spark.read.option("header", "true").schema(
            "date_id int, product_id bigint, store_id bigint, customer_id bigint, quantity_ordered bigint, "
            "order_amount decimal(10,2), discount_amount decimal(10,2), shipping_cost decimal(10,2), "
            "total_amount decimal(10,2)"
        ).csv(out)
    )
    expect = star.fact_orders.filter(F.col("date_id").between(20240101, 20240112)).join(
        calendar(star.dim_date).select("date_id"), "date_id", "left_semi"
    ).drop("order_id")
    assert _same(back.select(*expect.columns), expect)
    assert first.count() > 0 and again.count() > 0


def test_store_day_without_orders_left_loses_its_file(spark, sf01):
    star = read_star(spark, sf01)
    day = star.fact_orders.filter("date_id between 20240101 and 20240105 and store_id is not null")
    gone = day.groupBy("date_id", "store_id").count().orderBy("count", "date_id", "store_id").first()
    out = tempfile.mkdtemp(prefix="run-stale-")
    warehouse.export_store_day_files(star, 20240101, 20240106, out)
    place = os.path.join(out, f"day={gone.date_id}", f"store={gone.store_id}")
    assert os.path.isdir(place)
    rest = star.fact_orders.filter(f"not (date_id = {gone.date_id} and store_id = {gone.store_id})")
    less = Star(**{n: rest if n == "fact_orders" else t for n, t in star.tables().items()})
    warehouse.export_store_day_files(less, 20240101, 20240105, out)
    assert not os.path.exists(place) and os.path.isdir(os.path.join(out, "day=20240106"))


def test_refresh_adds_each_landing_once(spark, odd, scratch):
    from retailmart.schema import STAGED_TABLES

    db = f"nightly_{uuid.uuid4().hex[:8]}"
    staged = {name: read_staged(spark, odd, name) for name in STAGED_TABLES}
    quarantine = os.path.join(scratch, db + "-rejects")
    first = warehouse.refresh_warehouse(read_star(spark, odd), staged, db, quarantine)
    counts = {r.table_name: r.row_count for r in first.tables.collect()}
    published = Star(**{name: spark.table(f"{db}.{name}") for name in STAR_TABLES})
    again = warehouse.refresh_warehouse(published, staged, db, quarantine)
    assert {r.table_name: r.row_count for r in again.tables.collect()} == counts


def test_materialize_star_replace(spark, odd, scratch):
    star = read_star(spark, odd)
    db = f"star_{uuid.uuid4().hex[:8]}"
    loc = os.path.join(scratch, db)
    cols = warehouse.materialize_star(star, db, replace=False, location=loc)
    types = {(r.table_name, r.column_name): r.data_type for r in cols.collect()}
    assert types[("dim_date", "month")] == "int"
    assert types[("fact_orders", "total_amount")] == "decimal(10,2)"
    assert len(types) == sum(len(s.fields) for s in STAR_SCHEMAS.values())
    for name in STAR_TABLES:
        assert spark.table(f"{db}.{name}").count() == star.table(name).count()
    with pytest.raises(ValueError):
        warehouse.materialize_star(star, db, replace=False, location=loc)
    warehouse.materialize_star(star, db, replace=True, location=loc)
    assert spark.table(f"{db}.fact_orders").count() == star.fact_orders.count()


def test_apply_repairs_counts(spark, sf01):
    star = read_star(spark, sf01)
    out = tempfile.mkdtemp(prefix="run-repairs-")
    result = {r.table_name: r for r in warehouse.apply_repairs(star, os.path.join(out, "r")).collect()}
    assert result["dim_store"].row_count == star.dim_store.count()
    assert result["fact_orders"].row_count == star.fact_orders.count()
    stores = repairs.mark_recent_stores(repairs.reset_opening_dates(star.dim_store))
    fixed = repairs.repair_pre_opening_orders(star.fact_orders, stores, star.dim_date)
    assert result["fact_orders"].changed_rows == fixed.filter(F.col("repair_status") == "repaired").count()
    under = repairs.enforce_minimum_age(star.dim_customer).filter("was_under_age").count()
    assert result["dim_customer"].changed_rows == under
    written = spark.read.parquet(os.path.join(out, "r", "fact_orders"))
    assert written.columns == star.fact_orders.columns


def test_repair_status_rules(spark, sf01):
    star = read_star(spark, sf01)
    fixed = repairs.repair_pre_opening_orders(star.fact_orders, star.dim_store, star.dim_date)
    days = calendar(star.dim_date).select("date_id", "date")
    joined = fixed.join(days, "date_id", "left").join(
        star.dim_store.select("store_id", "store_opening_date"), "store_id", "left"
    )
    # A repaired order is dated on or after its store's opening, never after as_of's window.
    bad = joined.filter(
        (F.col("repair_status") == "repaired") & (F.col("date") < F.col("store_opening_date"))
    )
    assert bad.count() == 0
    # Only date_id changes.
    cols = [c for c in star.fact_orders.columns if c != "date_id"]
    assert _same(fixed.select(cols), star.fact_orders.select(cols))


def test_merge_relanded_is_idempotent(spark, odd):
    lines = read_staged(spark, odd, "staged_burst_lines")
    fact = read_star(spark, odd).fact_orders
    first = load.load_store_bursts(lines, fact, landing="earliest").lineage
    merged = merge.merge_relanded_bursts(first, lines, fact)
    latest = load.accepted_bursts(lines)
    keys = ["file_name", "line_no"]
    assert _same(merged.select(*keys), latest.select(*keys))
    again = merge.merge_relanded_bursts(merged, lines, fact)
    assert _same(again, merged)
    ids = [r[0] for r in merged.select("order_id").collect()]
    assert len(ids) == len(set(ids))
    # Files landed once keep the ids they were first given.
    once = lines.groupBy("file_name").agg(F.countDistinct("landed_at").alias("n")).filter("n = 1")
    kept_first = first.join(once, "file_name", "left_semi").select("file_name", "line_no", "order_id")
    kept_now = merged.join(once, "file_name", "left_semi").select("file_name", "line_no", "order_id")
    assert _same(kept_first, kept_now)


def test_refresh_twice_gives_same_tables(spark, sf001, scratch):
    star = read_star(spark, sf001)
    staged = {n: read_staged(spark, sf001, n) for n in (
        "staged_burst_lines", "staged_customer_lines", "staged_store_lines",
        "staged_product_lines", "staged_loyalty_lines",
    )}
    db = f"refresh_{uuid.uuid4().hex[:8]}"
    q = os.path.join(scratch, "quarantine-" + db)
    first = warehouse.refresh_warehouse(star, staged, db, q, location=os.path.join(scratch, db))
    counts = {r.table_name: r.row_count for r in first.tables.collect()}
    steps = {r.step: r for r in first.steps.collect()}
    assert counts["fact_orders"] == star.fact_orders.count() + steps["bursts"].accepted
    assert counts["dim_customer"] == star.dim_customer.count() + steps["customers"].accepted
    assert counts["dim_loyalty_program"] == steps["loyalty"].accepted
    assert counts["dim_date"] == star.dim_date.count()
    fact_before = spark.table(f"{db}.fact_orders").collect()
    second = warehouse.refresh_warehouse(star, staged, db, q, location=os.path.join(scratch, db))
    assert {r.table_name: r.row_count for r in second.tables.collect()} == counts
    assert sorted(spark.table(f"{db}.fact_orders").collect()) == sorted(fact_before)


def test_export_csv_partitions_keep_fields(spark, sf001):
    star = read_star(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-export-")
    some = star.dim_store.select("store_id", "store_type", "region")
    n = warehouse.export_csv(some, out, partition_by=("store_type",), mode="overwrite")
    assert n == some.count()
    back = spark.read.option("header", "true").csv(out).drop("store_type_part")
    assert sorted(back.columns) == sorted(some.columns)
    assert back.count() == n


def test_write_load_appends_and_quarantines(spark, odd):
    from retailmart.schema import FACT_COLUMNS
    from retailmart.sources.jdbc import write_extract_csv

    lines = read_staged(spark, odd, "staged_burst_lines")
    fact = read_star(spark, odd).fact_orders
    result = load.load_store_bursts(lines, fact)
    out = tempfile.mkdtemp(prefix="run-load-")
    target, quarantine = os.path.join(out, "fact"), os.path.join(out, "quarantine")
    fact.write.parquet(target)
    load.write_load(result, target, quarantine, list(FACT_COLUMNS))
    grown = spark.read.parquet(target)
    assert grown.count() == fact.count() + result.rows.count()
    assert grown.select("order_id").distinct().count() == grown.count()
    assert spark.read.parquet(quarantine).count() == result.rejects.count()
    report = result.report.agg(F.sum("data_lines"), F.sum("accepted")).first()
    assert report[1] == result.rows.count()
    extract = os.path.join(out, "loyalty_csv")
    programs = read_star(spark, odd).dim_loyalty_program
    write_extract_csv(programs, extract)
    back = spark.read.option("header", "true").schema(programs.schema).csv(extract)
    assert _same(back, programs)


def test_files_of_many_stores_are_written_by_several_tasks(spark, sf01):
    star = read_star(spark, sf01)
    order = star.fact_orders.filter("date_id = 20240102").limit(1).drop("store_id")
    orders = order.crossJoin(spark.range(900).withColumnRenamed("id", "store_id")).select(star.fact_orders.columns)
    out = scratch_path(spark, "many-stores")
    assert warehouse.export_store_day_files(star.replace(fact_orders=orders), 20240102, 20240102, out).count() == 900
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(out).select("path").collect()
    tasks = {re.search(r"part-(\d+)", r["path"]).group(1) for r in files}
    assert len(files) == 900 and len(tasks) > 3
