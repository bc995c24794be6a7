"""Publishing in one step, and nightly refreshes with corrected files and runs that are stopped."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from retailmart.plans import publish, warehouse
from retailmart.schema import STAGED_TABLES, STAR_TABLES, calendar, read_star, read_table

HEADER = "DateID,ProductID,StoreID,CustomerID,QuantityOrdered,OrderAmount,DiscountAmount,Shipping Cost,TotalAmount"


@pytest.fixture
def database():
    return f"nightly_{uuid.uuid4().hex[:8]}"


def _staged(spark, sf001, files):
    """No landed files but for order files made up for the test: name, August day of landing, customers."""
    rows = [
        (name, n, line, dt.datetime(2024, 8, day, 5, tzinfo=dt.timezone.utc))
        for name, day, customers in files
        for n, line in enumerate([HEADER, *(f"20240801,1,1,{c},1,100,10,5,85" for c in customers)], start=1)
    ]
    tables = {n: read_table(spark, sf001, n).limit(0) for n in STAGED_TABLES}
    lines = tables["staged_burst_lines"]
    return tables | {
        "staged_burst_lines": spark.createDataFrame(rows, lines.schema),
        "staged_loyalty_lines": read_table(spark, sf001, "staged_loyalty_lines"),
    }


def _new_orders(spark, database):
    rows = spark.table(f"{database}.fact_orders").filter("customer_id >= 900000").collect()
    assert len({r.order_id for r in rows}) == len(rows)
    return sorted(r.customer_id for r in rows)


def _stop_at(monkeypatch, step):
    """Let the ``step``-th write into the database fail."""
    whole, calls = DataFrameWriter.insertInto, []

    def insert(self, *args, **kwargs):
        calls.append(args)
        if len(calls) == step:
            raise OSError("stopped")
        return whole(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert)
    return calls


def test_corrected_file_replaces_its_orders_and_other_days_keep_their_files(spark, sf001, database, scratch):
    star, quarantine = read_star(spark, sf001), os.path.join(scratch, database)
    files = [("Store_1_20240801.csv", 2, [900001, 900002]), ("Store_2_20240801.csv", 2, [900003])]
    refresh = lambda files: warehouse.refresh_warehouse(star, _staged(spark, sf001, files), database, quarantine)
    refresh(files)
    assert _new_orders(spark, database) == [900001, 900002, 900003]
    stored = lambda: {f: os.stat(f.removeprefix("file:")).st_mtime_ns for f in spark.table(f"{database}.fact_orders_rows").inputFiles()}
    before, first = stored(), spark.table(f"{database}.fact_orders").collect()
    files += [("Store_1_20240801.csv", 3, [900002, 900004])]
    counts = {r.table_name: r.row_count for r in refresh(files).tables.collect()}
    assert _new_orders(spark, database) == [900002, 900003, 900004]
    assert counts["fact_orders"] == star.fact_orders.count() + 3
    # Only the day of the corrected file was written again.
    after = stored()
    assert before.items() <= after.items()
    added = spark.read.parquet(*(after.keys() - before.keys()))
    changed = {r.date_id for r in first if r.customer_id and r.customer_id >= 900000}
    assert {r.date_id for r in added.select("date_id").distinct().collect()} == changed
    others = lambda rows: sorted(r for r in rows if r.date_id and r.date_id not in changed)
    assert others(spark.table(f"{database}.fact_orders").collect()) == others(first)
    refresh(files)
    assert _new_orders(spark, database) == [900002, 900003, 900004]


def test_stopped_refresh_changes_nothing_and_is_repeated(spark, sf001, database, scratch, monkeypatch):
    star, quarantine = read_star(spark, sf001), os.path.join(scratch, database)
    files = [("Store_1_20240801.csv", 2, [900001, 900002])]
    refresh = lambda: warehouse.refresh_warehouse(star, _staged(spark, sf001, files), database, quarantine)
    refresh()
    files += [("Store_1_20240801.csv", 3, [900005]), ("Store_3_20240801.csv", 3, [900006])]
    with monkeypatch.context() as patch:
        _stop_at(patch, 8)  # the last write: rows and landings are there, the run is not finished
        with pytest.raises(OSError):
            refresh()
    assert _new_orders(spark, database) == [900001, 900002]
    refresh()
    assert _new_orders(spark, database) == [900005, 900006]


def test_star_is_whole_wherever_publishing_stops(spark, database, monkeypatch, sf001):
    star = read_star(spark, sf001)
    star = star.replace(dim_date=calendar(star.dim_date))
    small = lambda n: {name: star.table(name).orderBy(star.table(name).columns[0]).limit(n) for name in STAR_TABLES}
    sizes = lambda: {name: spark.table(f"{database}.{name}").count() for name in STAR_TABLES}
    publish.create(spark, database)
    publish.publish(spark, database, small(3))
    whole = sizes()
    assert whole["fact_orders"] == whole["dim_store"] == 3
    for step in range(1, 9):
        with monkeypatch.context() as patch:
            _stop_at(patch, step)
            with pytest.raises(OSError):
                publish.publish(spark, database, small(2))
        assert sizes() == whole
    with monkeypatch.context() as patch:
        assert len(_stop_at(patch, 0)) == 0
        publish.publish(spark, database, small(2))
    assert set(sizes().values()) == {2}
    assert {r.row_count for r in publish.row_counts(spark, database).collect()} == {2}


def test_plain_tables_are_replaced_by_a_star_made_from_them(spark, database, sf001):
    star = read_star(spark, sf001)
    spark.sql(f"CREATE DATABASE {database}")
    star.dim_store.write.saveAsTable(f"{database}.dim_store")
    with pytest.raises(ValueError):
        warehouse.materialize_star(star, database)
    warehouse.materialize_star(star.replace(dim_store=spark.table(f"{database}.dim_store")), database, replace=True)
    assert spark.table(f"{database}.dim_store").exceptAll(star.dim_store).count() == 0
    assert spark.table(f"{database}.dim_store").count() == star.dim_store.count()
    # A day without any order left is empty, and an order without a date is kept.
    days = spark.createDataFrame([(publish.NO_DAY,), (20240101,)], "day int")
    undated = star.fact_orders.limit(1).withColumn("date_id", F.lit(None).cast("int"))
    publish.publish(spark, database, {"fact_orders": undated}, days)
    left = spark.table(f"{database}.fact_orders")
    assert left.filter("date_id = 20240101").count() == 0 and left.filter("date_id is null").count() == 1
