"""The stored sales summary equals one computed afresh, whatever landed when and wherever an update stopped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailmart import jobs
from retailmart.functions.ids import scratch_path
from retailmart.operators import analytics, load
from retailmart.plans import incremental, sales_summary
from retailmart.schema import read_star, read_table
from retailmart.sources.staged import landed_between


def _afresh(star, lines):
    columns = ["date_id", "store_id", "product_id", "total_amount"]
    orders = star.fact_orders.select(columns).union(load.accepted_bursts(lines).select(columns))
    return (
        orders.join(star.dim_date.select("date_id"), "date_id").join(star.dim_store, "store_id").join(star.dim_product, "product_id")
        .groupBy("date_id", "region", "category")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(20,2)").alias("total_sales"))
    )


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_summary_after_all_updates(spark, request, name):
    folder = request.getfixturevalue(name)
    star, lines = read_star(spark, folder), read_table(spark, folder, "staged_burst_lines")
    days = [r[0] for r in lines.select(F.date_add(F.to_date("landed_at"), 1)).distinct().collect()]
    got = jobs.update_sales_summary(spark, folder, sorted(days)[:: max(1, len(days) // 4)] + [max(days)])
    assert _same(got, _afresh(star, lines))
    report = sales_summary.region_category_sales(got, star.dim_date)
    assert report.collect() == analytics.region_category_sales_with_orders(star, load.accepted_bursts(lines)).collect()


def test_corrected_files_and_stopped_updates(spark, sf001, monkeypatch):
    star = read_star(spark, sf001)
    store, product = (star.table(t).select(k).first()[0] for t, k in (("dim_store", "store_id"), ("dim_product", "product_id")))
    header, name = "DateID,...", f"Store_{store}_20240801.csv"
    # Made-up lines: a file is corrected twice, the second time to nothing but its header.
    landed = {2: ["100", "", "50"], 3: ["70"], 4: []}
    rows = [
        (name, n, line, dt.datetime(2024, 8, day, 5, tzinfo=dt.timezone.utc)) for day, amounts in landed.items()
        for n, line in enumerate([header, *(f"20240801,{product},1,5,1,,,,{a}" for a in amounts)], start=1)
    ]
    lines = spark.createDataFrame(rows, read_table(spark, sf001, "staged_burst_lines").schema)
    folder = scratch_path(spark, "sales-summary")
    sales_summary.start(star.replace(fact_orders=star.fact_orders.limit(0)), folder)
    update = lambda day: sales_summary.update(spark, lines, star, folder, dt.date(2024, 8, day))
    sales = lambda: [(r.order_count, int(r.total_sales)) for r in sales_summary.sales_summary(spark, folder).collect()]
    update(3)
    update(3)
    assert sales() == [(3, 150)]
    with monkeypatch.context() as patch:
        patch.setattr(sales_summary, "_write_changes", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update(4)
    assert sales() == [(3, 150)]
    update(4)
    assert sales() == [(1, 70)]
    update(5)
    assert sales() == []


def test_an_update_reads_only_the_days_that_landed(spark, sf001, monkeypatch):
    spans = []

    def record(lines, first, last):
        spans.append((first, last))
        return landed_between(lines, first, last)

    monkeypatch.setattr(sales_summary, "landed_between", record)
    landed = read_table(spark, sf001, "staged_burst_lines").select("file_name", "landed_at").distinct()
    dates = incremental.run_dates(landed)[:3]
    jobs.update_sales_summary(spark, sf001, dates)
    assert spans == [(date - dt.timedelta(days=1),) * 2 for date in dates] and spans
