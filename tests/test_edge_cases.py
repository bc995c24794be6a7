"""Edge cases on a tiny star built by the test (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from retailmart.operators import analytics, generate, repairs
from retailmart.schema import (
    DIM_CUSTOMER,
    DIM_LOYALTY_PROGRAM,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_ORDERS,
    Star,
)

AS_OF = dt.date(2024, 3, 31)


def _calendar(spark):
    return generate.build_dim_date(spark, "2023-01-01", "2024-12-31")


def _star(spark, orders):
    customers = [
        (1, "Ann", "A", "F", dt.date(2012, 3, 31), "a@x.test", None, None, None, None, None, None, 1),
        (2, "Ben", "B", "M", dt.date(2012, 4, 1), "b@x.test", None, None, None, None, None, None, 2),
        (3, "Cy", "C", "M", None, None, None, None, None, None, None, None, 99),
        (4, "Di", "D", "F", dt.date(2016, 2, 29), None, None, None, None, None, None, None, None),
    ]
    programs = [(1, "Gold Club", "Gold", 100), (2, "Gold Plus", "Gold", 200), (3, "Bronze", "Bronze", 10)]
    products = [(1, "P1", "Toys", "Acme", D("10.00")), (2, "P2", "Food", "Best", D("5.00")),
                (3, "P3", "Food", "Acme", None)]
    stores = [
        (1, "S1", "Outlet", dt.date(2024, 1, 10), None, None, None, "North", "Sam"),
        (2, "S2", "Outlet", dt.date(2023, 1, 1), None, None, None, "South", "Sam"),
        (3, "S3", "Mall", dt.date(2024, 6, 1), None, None, None, "North", "Kim"),
    ]
    return Star(
        dim_date=_calendar(spark),
        dim_loyalty_program=spark.createDataFrame(programs, DIM_LOYALTY_PROGRAM),
        dim_customer=spark.createDataFrame(customers, DIM_CUSTOMER),
        dim_product=spark.createDataFrame(products, DIM_PRODUCT),
        dim_store=spark.createDataFrame(stores, DIM_STORE),
        fact_orders=spark.createDataFrame(orders, FACT_ORDERS),
    )


def _o(oid, date_id, product, store, customer, qty, amount, disc, ship, total):
    return (oid, date_id, product, store, customer, qty,
            None if amount is None else D(amount), None if disc is None else D(disc),
            None if ship is None else D(ship), None if total is None else D(total))


ORDERS = [
    # On the one-month cutoff day (29 February 2024 is 31 March minus a month).
    _o(1, 20240229, 1, 1, 1, 2, "100.00", "5.00", "5.00", "90.00"),
    # The day before the cutoff.
    _o(2, 20240228, 2, 2, 2, 1, "50.00", "5.00", "5.00", "40.00"),
    # After as_of: still counts in an open-ended look-back.
    _o(3, 20240415, 1, 2, 2, 3, "100.00", "9.00", "1.00", "90.00"),
    # Unknown product and a date that is not a calendar day.
    _o(4, 20240301, 9, 1, 1, 5, "10.00", "1.00", "1.00", "8.00"),
    _o(5, 20240230, 1, 1, 1, 1, "10.00", "1.00", "1.00", "8.00"),
    # Null measures and null customer.
    _o(6, 20240105, 2, 1, None, None, "20.00", None, None, "20.00"),
    _o(7, 20230105, 3, 3, 4, 1, "30.00", "9.00", "1.00", "20.00"),
]


@pytest.fixture(scope="module")
def star(spark):
    return _star(spark, ORDERS)


def test_lookback_cutoff_is_calendar_month_and_open_ended(star):
    inactive = {r.customer_id for r in analytics.inactive_customers(star, AS_OF, months=1).collect()}
    # Customer 1 ordered on the cutoff day, customer 2 after as_of.
    assert inactive == {3, 4}


def test_ties_at_k_and_null_measures(star):
    top = analytics.top_products_by_quantity(star, AS_OF, months=36, k=2).collect()
    # Product 1: 2+3+1 (the non-calendar day drops) = 5; unknown product 9: 5; tie -> smaller id.
    assert [(r.product_id, r.total_quantity) for r in top] == [(1, 5), (9, 5)]
    best = analytics.top_discount_customer(star).collect()
    assert [r.customer_id for r in best] == [2]


def test_namesake_managers_merge_and_tiers_add_up(star):
    rows = {r.manager_name: r.total_sales for r in analytics.manager_revenue(star, 2024, 2).collect()}
    assert rows == {"Sam": D("130.00")}
    tiers = {r.program_tier: r.customer_count for r in analytics.customers_per_tier(star).collect()}
    assert tiers == {"Gold": 2}
    by_tier = {r.program_tier: r.total_sales for r in analytics.loyalty_tier_sales(star, 2024).collect()}
    assert by_tier == {"Gold": D("228.00")}


def test_minimum_age_birthday_on_as_of_and_leap_day(star):
    rows = {r.customer_id: r for r in repairs.enforce_minimum_age(star.dim_customer, AS_OF).collect()}
    assert rows[1].was_under_age is False and rows[1].date_of_birth == dt.date(2012, 3, 31)
    assert rows[2].was_under_age is True and rows[2].date_of_birth == dt.date(2000, 4, 1)
    assert rows[3].was_under_age is False and rows[3].date_of_birth is None
    assert rows[4].was_under_age is True and rows[4].date_of_birth == dt.date(2004, 2, 29)


def test_repair_status(star):
    fixed = {r.order_id: r for r in repairs.repair_pre_opening_orders(
        star.fact_orders, star.dim_store, star.dim_date, AS_OF).collect()}
    # Store 1 opened 2024-01-10: order 6 (2024-01-05) is moved on or after opening.
    assert fixed[6].repair_status == "repaired"
    assert dt.date(2024, 1, 10) <= dt.datetime.strptime(str(fixed[6].date_id), "%Y%m%d").date() <= AS_OF
    # Store 3 opens after as_of: its early order cannot be repaired and keeps its day.
    assert fixed[7].repair_status == "unrepairable" and fixed[7].date_id == 20230105
    # A non-calendar day is never repaired.
    assert fixed[5].repair_status == "ok" and fixed[5].date_id == 20240230


def test_empty_fact(spark):
    empty = _star(spark, [])
    assert analytics.inactive_customers(empty, AS_OF).count() == 4
    assert analytics.highest_discount(empty, AS_OF).count() == 0
    assert analytics.list_price_revenue(empty).collect()[0].total_sales is None
    assert analytics.flat_rate_what_if(empty).collect()[0].is_greater == "no"
    assert analytics.newest_store_sales(empty).count() == 0
    assert analytics.most_frequent_customer(empty).count() == 0


def test_star_reports_worked_by_hand(star):
    # From 29 February on, orders 1, 3 and 4; order 4's product is unknown.
    rows = {(r.region, r.category): r.total_sales
            for r in analytics.region_category_sales(star, AS_OF, months=1).collect()}
    assert rows == {("North", "Toys"): D("90.00"), ("South", "Toys"): D("90.00")}
    # In 2024 customer 1 spent 90 + 8 (its other 8 is on no calendar day);
    # customer 2 spent 40 + 90.
    programs = {r.program_name: r.total_sales for r in analytics.loyalty_program_sales(star, 2024).collect()}
    assert programs == {"Gold Club": D("98.00"), "Gold Plus": D("130.00")}
    means = {(r.store_name, r.store_type): r.avg_amount for r in analytics.store_average_order(star, 2024).collect()}
    assert means == {("S1", "Outlet"): pytest.approx((90 + 8 + 20) / 3), ("S2", "Outlet"): pytest.approx(65.0)}


def test_only_the_stated_stores_count_as_recent(spark):
    old = dt.date(2001, 5, 6)
    stores = spark.createDataFrame(
        [(i, f"S{i}", "Mall", old, None, None, None, "North", "Kim") for i in range(90, 103)], DIM_STORE
    )
    moved = {r.store_id for r in repairs.mark_recent_stores(stores).collect() if r.store_opening_date != old}
    assert moved == set(range(91, 101))


def test_sales_since_opening_of_odd_stores(spark):
    orders = [
        _o(1, 20240109, 1, 1, 1, 1, "1.00", None, None, "1.00"),
        _o(2, 20240110, 1, 1, 1, 1, "2.00", None, None, "2.00"),
        _o(3, 20240111, 1, 1, 1, 1, None, None, None, None),
        _o(4, 20240110, 1, 4, 1, 1, "4.00", None, None, "4.00"),
        _o(5, 20240110, 1, 5, 1, 1, "5.00", None, None, "5.00"),
        _o(6, 20240110, 1, None, 1, 1, "6.00", None, None, "6.00"),  # no store
        _o(7, 20240110, 1, 77, 1, 1, "7.00", None, None, "7.00"),  # unknown store
        _o(8, None, 1, 1, 1, 1, "8.00", None, None, "8.00"),
        _o(9, 19990101, 1, 1, 1, 1, "9.00", None, None, "9.00"),  # not in the calendar
    ]
    opened = [(1, dt.date(2024, 1, 10)), (2, dt.date(2024, 1, 1)), (4, None), (None, dt.date(2024, 1, 1)),
              (5, dt.date(2024, 1, 1)), (5, dt.date(2024, 2, 1))]  # store 5 comes twice
    stores = spark.createDataFrame([(i, None, None, day, *[None] * 5) for i, day in opened], "store_id long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in DIM_STORE.fields[1:]
    ))
    got = analytics.store_sales_since_opening(_star(spark, orders).replace(dim_store=stores)).collect()
    assert {tuple(r) for r in got} == {
        (1, 1, D("1.00"), 2, D("2.00")), (2, 0, None, 0, None), (4, 0, None, 1, D("4.00")),
        (None, 0, None, 0, None), (5, 1, D("5.00"), 1, D("5.00")),
    }
    assert len(got) == 5
