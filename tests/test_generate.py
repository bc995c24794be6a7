"""Generators: value ranges, exact money identities and repeatability."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from retailmart import jobs
from retailmart.operators import generate
from retailmart.schema import calendar, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_build_dim_date_equals_stored_calendar(spark, sf01):
    built = jobs.build_dim_date(spark, sf01)
    stored = calendar(read_table(spark, sf01, "dim_date"))
    assert built.columns == stored.columns
    assert built.count() == 4018
    assert built.exceptAll(stored).count() == 0 and stored.exceptAll(built).count() == 0


def test_customers_ranges_and_repeatability(spark, sf01):
    as_of = dt.date(2024, 11, 17)
    src = read_table(spark, sf01, "dim_customer")
    a = generate.generate_customers(src, 300, as_of, seed=7)
    rows = a.collect()
    assert [r.customer_id for r in sorted(rows, key=lambda r: r.customer_id)] == list(range(1, 301))
    for r in rows:
        assert r.gender in generate.GENDERS
        assert 1 <= r.loyalty_program_id <= 5
        age = as_of.year - r.date_of_birth.year - (
            (as_of.month, as_of.day) < (r.date_of_birth.month, r.date_of_birth.day)
        )
        assert 18 <= age <= 90
        for v in r:
            assert v is not None and v != ""
        assert "," not in r.address and "\n" not in r.address
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_customers(src, 300, as_of, seed=7)
        assert _rows(b) == _rows(a)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    c = generate.generate_customers(src, 300, as_of, seed=8)
    assert _rows(c) != _rows(a)


def test_orders_money_identity(spark, sf01):
    orders = generate.generate_orders(read_table(spark, sf01, "dim_date"), 2000, seed=3)
    rows = orders.collect()
    assert len(rows) == 2000
    for r in rows:
        assert 20140101 <= r.date_id < 20240720
        assert 1 <= r.product_id <= 1000 and 1 <= r.store_id <= 100 and 1 <= r.customer_id <= 1000
        assert 1 <= r.quantity_ordered <= 20
        assert Decimal(100) <= r.order_amount <= Decimal(1000)
        assert r.order_amount * Decimal("0.02") - Decimal("0.005") <= r.discount_amount
        assert r.discount_amount <= r.order_amount * Decimal("0.15") + Decimal("0.005")
        assert r.order_amount * Decimal("0.05") - Decimal("0.005") <= r.shipping_cost
        assert r.total_amount == r.order_amount - r.discount_amount - r.shipping_cost


def test_derive_order_amounts_keeps_keys(spark, odd):
    fact = read_table(spark, odd, "fact_orders")
    derived = generate.derive_order_amounts(fact, seed=5)
    assert derived.count() == fact.count()
    bad = derived.filter(
        F.col("order_amount").isNotNull()
        & (F.col("total_amount") != F.col("order_amount") - F.col("discount_amount") - F.col("shipping_cost"))
    )
    assert bad.count() == 0
    nulls = derived.filter(F.col("order_amount").isNull() & F.col("total_amount").isNotNull())
    assert nulls.count() == 0


def test_store_bursts_sizes_and_files(spark, sf01):
    bursts = generate.generate_store_bursts(read_table(spark, sf01, "dim_date"), "2024-07-28", stores=12)
    per = {r.store_id: r.n for r in bursts.groupBy("store_id").agg(F.count("*").alias("n")).collect()}
    assert sorted(per) == list(range(1, 13))
    assert all(100 <= n <= 999 for n in per.values())
    out = tempfile.mkdtemp(prefix="run-bursts-")
    files = generate.write_store_burst_files(bursts, out, "2024-07-28")
    assert len(files) == 12
    with open(os.path.join(out, "Store_3_20240728.csv"), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == generate.BURST_HEADER
    assert len(lines) == per[3] + 1
    assert all(line.split(",")[2] == "3" for line in lines[1:])
