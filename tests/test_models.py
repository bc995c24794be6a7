"""Sketches within their error bands; customer scores and models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailmart import jobs
from retailmart.functions.dates import add_months
from retailmart.operators import approx_sql, customers, customers_sql
from retailmart.schema import calendar, read_star

from .oracle import assert_matches, duck_connection


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_within_band(spark, folder):
    star = read_star(spark, folder)
    got = jobs.approx_distinct_customers_by_store_month(spark, folder)
    days = calendar(star.dim_date).select("date_id", "year", "month")
    exact = (
        star.fact_orders.filter(F.col("customer_id").isNotNull())
        .join(days, "date_id")
        .groupBy("store_id", "year", "month")
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    e, g = exact.alias("e"), got.alias("g")
    cond = [F.col(f"e.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ("store_id", "year", "month")]
    both = e.join(g, cond, "full_outer").select("exact", "distinct_customers").collect()
    for r in both:
        assert r.exact is not None and r.distinct_customers is not None
        if r.exact < 20:
            assert abs(r.distinct_customers - r.exact) <= 1
        else:
            assert abs(r.distinct_customers - r.exact) <= 0.05 * r.exact


def test_quantiles_rank_error(spark, folder):
    star = read_star(spark, folder)
    got = {r.region: r for r in jobs.approx_total_quantiles_by_region(spark, folder).collect()}
    rows = (
        star.fact_orders.filter(F.col("total_amount").isNotNull())
        .join(star.dim_store.select("store_id", "region"), "store_id")
        .select("region", "total_amount")
        .collect()
    )
    groups = {}
    for r in rows:
        groups.setdefault(r.region, []).append(r.total_amount)
    assert set(groups) == set(got)
    for region, values in groups.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[region], name)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(i - q * n) for i in positions) <= 0.01 * n + 1


def test_distinct_customers_match_sql(spark, folder):
    con = duck_connection(folder)
    assert_matches(
        jobs.approx_distinct_customers_by_store_month(spark, folder), con,
        approx_sql.APPROX_DISTINCT_CUSTOMERS_BY_STORE_MONTH_SQL,
    )


def test_heavy_hitters(spark, folder):
    con = duck_connection(folder)
    assert_matches(
        jobs.approx_heavy_hitter_products(spark, folder), con,
        approx_sql.APPROX_HEAVY_HITTER_PRODUCTS_SQL,
    )


def test_rfm_scores_match_sql(spark, folder):
    con = duck_connection(folder)
    assert_matches(jobs.customer_rfm_scores(spark, folder), con, customers_sql.CUSTOMER_RFM_SCORES_SQL)


def test_segments_cover_every_customer(spark, sf01):
    seg = jobs.customer_segments_kmeans(spark, sf01)
    rows = seg.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.segment for r in rows} <= {1, 2, 3, 4}
    means = (
        seg.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()
    )
    assert [r.m for r in means] == sorted((r.m for r in means), reverse=True)


def test_churn_model_beats_chance_on_held_out_month(spark, sf01):
    star = read_star(spark, sf01)
    cutoff = add_months(customers.last_month_start(star), -2)
    scores = customers.churn_risk_scores(star, cutoff=cutoff, train_months=3)
    actual = customers.ordered_in(star, cutoff, add_months(cutoff, 1))
    labelled = scores.join(actual, "customer_id", "left").select(
        "churn_risk", F.when(F.col("ordered").isNull(), 1).otherwise(0).alias("churned")
    ).collect()
    pos = [r.churn_risk for r in labelled if r.churned == 1]
    neg = [r.churn_risk for r in labelled if r.churned == 0]
    assert pos and neg
    # Probability that a churner scores above a non-churner (AUC), by pairs.
    import bisect

    neg.sort()
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.6


def test_forecast_shapes(spark, sf01):
    fc = jobs.monthly_sales_forecast(spark, sf01).collect()
    regions = {r.region for r in fc}
    assert len(fc) == 3 * len(regions)
    assert all(r.forecast_sales >= 0 and r.history_months > 0 for r in fc)


def test_distinct_customers_sketch_within_band(spark, sf01):
    from retailmart.operators import approx

    star = read_star(spark, sf01)
    exact = {(r.store_id, r.year, r.month): r.distinct_customers
             for r in approx.approx_distinct_customers_by_store_month(star).collect()}
    sketch = approx.approx_distinct_customers_by_store_month(star, rsd=approx.DISTINCT_RSD).collect()
    assert len(sketch) == len(exact)
    for r in sketch:
        e = exact[(r.store_id, r.year, r.month)]
        assert abs(r.distinct_customers - e) <= (1 if e < 20 else 0.05 * e)


def test_training_rows_are_dealt_out_by_number(spark):
    rows = spark.range(1000).withColumnRenamed("id", "customer_id").coalesce(1)
    sizes = customers.dealt_out(rows, per_task=100).rdd.glom().map(len).collect()
    assert sum(sizes) == 1000 and max(sizes) < 250
    assert customers.dealt_out(rows).rdd.getNumPartitions() == 1
