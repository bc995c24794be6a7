"""Reports added on top of the listed questions."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailmart import jobs


def test_load_file_report_agrees_with_loads(spark, odd):
    report = jobs.load_file_report(spark, odd)
    sums = report.groupBy("stage").agg(
        *[F.sum(c).alias(c) for c in
          ("data_lines", "accepted", "field_count", "bad_value", "overflow", "too_long")]
    )
    for r in sums.collect():
        assert r.data_lines == r.accepted + r.field_count + r.bad_value + r.overflow + r.too_long
    by_stage = {r.stage: r for r in sums.collect()}
    assert by_stage["bursts"].accepted == jobs.load_store_bursts(spark, odd).count()
    assert by_stage["customers"].accepted == jobs.load_customer_file(spark, odd).count()
    bursts_rejected = jobs.split_burst_rejects(spark, odd).count()
    b = by_stage["bursts"]
    assert b.field_count + b.bad_value + b.overflow + b.too_long == bursts_rejected
