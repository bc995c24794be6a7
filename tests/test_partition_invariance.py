"""Results, including assigned ids, do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from retailmart import jobs

NAMES = ["region_category_sales", "load_store_bursts", "customer_rfm_scores", "category_top_products",
         "repair_pre_opening_orders"]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_with_other_partition_counts(spark, odd, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = [tuple(r) for r in getattr(jobs, name)(spark, odd).collect()]
            results.append(sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
