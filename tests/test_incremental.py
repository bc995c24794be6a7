"""Nightly loads into stored tables: new landings once, corrected files replaced, failures repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailmart import jobs
from retailmart.functions.ids import scratch_path
from retailmart.plans import incremental
from retailmart.schema import STAGED_TABLES, read_star, read_table
from retailmart.sources.staged import by_landing_day, landed_between

DAYS = [dt.date(2024, 8, d) for d in (2, 3, 4)]


@pytest.fixture
def staged(spark, sf001):
    """No landed files but for product files made up for the test."""
    day = lambda d: dt.datetime(2024, 8, d, 5, tzinfo=dt.timezone.utc)
    files = [
        ("a.csv", day(1), ["name,category,brand,price", "Lamp,Home,Acme,5", "Chair,Home,Acme,x"]),
        ("b.csv", day(2), ["name,category,brand,price", "Desk,Home,Acme,7"]),
        ("a.csv", day(3), ["name,category,brand,price", "Lamp,Home,Acme,6", "Chair,Home,Acme,9"]),
    ]
    rows = [(name, n, line, at) for name, at, lines in files for n, line in enumerate(lines, start=1)]
    tables = {n: read_table(spark, sf001, n).limit(0) for n in STAGED_TABLES}
    return tables | {"staged_product_lines": spark.createDataFrame(rows, tables["staged_product_lines"].schema)}


@pytest.fixture
def folder(spark, sf001):
    path = scratch_path(spark, "nightly")
    incremental.start(read_star(spark, sf001), path)
    return path


def _added(spark, folder, sf001):
    known = read_table(spark, sf001, "dim_product").select("product_id")
    rows = incremental.current_rows(spark, folder, "dim_product").join(known, "product_id", "left_anti").collect()
    assert len({r["product_id"] for r in rows}) == len(rows)
    return sorted((r["product_name"], int(r["unit_price"])) for r in rows)


def test_each_run_adds_new_landings_and_replaces_corrected_files(spark, sf001, staged, folder):
    seen = []
    for day in DAYS:
        incremental.load_landings(spark, staged, folder, day)
        incremental.load_landings(spark, staged, folder, day)
        seen.append(_added(spark, folder, sf001))
    assert seen == [[("Lamp", 5)], [("Desk", 7), ("Lamp", 5)], [("Chair", 9), ("Desk", 7), ("Lamp", 6)]]
    products = read_table(spark, sf001, "dim_product").count()
    report = incremental.run_report(spark, folder, DAYS).filter("table_name = 'dim_product'").orderBy("run_date")
    assert [tuple(r)[2:] for r in report.collect()] == [
        (1, 1, 1, 0, products + 1), (1, 1, 0, 0, products + 2), (1, 2, 0, 1, products + 3),
    ]


def test_a_failed_run_is_repeated_without_loss_or_repeats(spark, sf001, staged, folder, monkeypatch):
    whole = incremental._rows

    def fail(*args):
        raise OSError("stopped after the rows were written")

    monkeypatch.setattr(incremental, "_rows", fail)
    with pytest.raises(OSError):
        incremental.load_landings(spark, staged, folder, DAYS[1])
    monkeypatch.setattr(incremental, "_rows", whole)
    assert _added(spark, folder, sf001) == []
    incremental.load_landings(spark, staged, folder, DAYS[2])
    assert _added(spark, folder, sf001) == [("Chair", 9), ("Desk", 7), ("Lamp", 6)]


def test_all_runs_end_with_every_latest_landing(spark, sf01):
    last = jobs.load_new_landings(spark, sf01).groupBy("table_name").agg(F.max_by("row_count", "run_date")).collect()
    expected = {
        "dim_loyalty_program": jobs.load_loyalty_file(spark, sf01).count(),
        "dim_customer": jobs.load_customer_file(spark, sf01).count() + read_table(spark, sf01, "dim_customer").count(),
        "dim_product": jobs.load_product_file(spark, sf01).count() + read_table(spark, sf01, "dim_product").count(),
        "dim_store": jobs.load_store_file(spark, sf01).count() + read_table(spark, sf01, "dim_store").count(),
        "fact_orders": jobs.load_store_bursts(spark, sf01).count() + read_table(spark, sf01, "fact_orders").count(),
    }
    assert dict(map(tuple, last)) == expected


def test_a_night_reads_only_the_days_that_landed(spark):
    lines = spark.createDataFrame(
        [("a.csv", n, f"line {n}", dt.datetime(2024, 8, day, 12)) for day in (1, 2, 3) for n in (1, 2)],
        "file_name string, line_no int, line string, landed_at timestamp",
    )
    stored = by_landing_day(lines)
    night = landed_between(stored, dt.date(2024, 8, 2), dt.date(2024, 8, 2))
    expected = lines.filter("day(landed_at) = 2").collect()
    assert sorted(night.select(lines.columns).collect()) == sorted(expected)
    assert "PartitionFilters: [isnotnull(landed_day" in night._jdf.queryExecution().toString()
    assert sorted(landed_between(lines, dt.date(2024, 8, 2), dt.date(2024, 8, 2)).collect()) == sorted(expected)
