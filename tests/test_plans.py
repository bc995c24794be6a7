"""Physical plans: no nested-loop or cartesian joins, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from retailmart import jobs
from retailmart.operators import load
from retailmart.sources.staged import read_staged

# Jobs that write outputs or train models when called; their plans are
# covered by the library functions they call.
SIDE_EFFECTS = {
    "apply_repairs", "materialize_star", "export_star_csv", "export_store_day_files",
    "refresh_warehouse", "churn_risk_scores", "customer_segments_kmeans",
}

JOB_NAMES = sorted(
    n for n, f in vars(jobs).items()
    if callable(f) and getattr(f, "__module__", "") == jobs.__name__
    and not n.startswith("_") and n not in SIDE_EFFECTS
)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_shape(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name != "monthly_sales_forecast":
        assert "FlatMapGroupsInPandas" not in plan and "ArrowEvalPython" not in plan


def test_fact_scan_prunes_columns(spark, sf001):
    df = jobs.top_products_by_quantity(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    fact_scans = [line for line in plan.splitlines() if "fact_orders" in line and "ReadSchema" in line]
    assert fact_scans
    for line in fact_scans:
        assert "total_amount" not in line and "customer_id" not in line


@pytest.mark.parametrize("name", [
    "region_category_sales", "top_brands", "manager_revenue", "store_average_order",
    "loyalty_program_sales", "daily_store_sales", "monthly_sales_by_year",
])
def test_fact_is_aggregated_before_its_first_shuffle(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = max(i for i, line in enumerate(lines) if "fact_orders" in line)
    # Walking up from the fact scan, a partial aggregate comes before any exchange.
    above = lines[:scan][::-1]
    first_exchange = next(i for i, line in enumerate(above) if "Exchange" in line and "Broadcast" not in line)
    partial = next(i for i, line in enumerate(above) if "HashAggregate" in line and "partial_" in line)
    assert partial < first_exchange


def test_orders_before_opening_are_not_shuffled_by_day(spark, sf001):
    plan = jobs.store_sales_since_opening(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("date_id" in line for line in shuffles)


def test_each_amount_of_an_order_line_is_read_once(spark, sf001):
    report = load.load_report(load.parse_bursts(load.load_lines(read_staged(spark, sf001, "staged_burst_lines"))))
    amounts = [f for f in load.BURST_SPEC.fields if f.kind == "money"]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("as decimal(38,18)") == len(amounts)
