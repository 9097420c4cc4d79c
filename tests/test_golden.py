"""Reports on the hand-built fixture, with results worked out by hand.

Facts are orders 1-6 (order 2's later line is a duplicate, order 7 waits for a
customer delivered too late, orders 8 and 9 are rejected, order 10's product is
unknown). Prices: product 9 = 10.00, product 10 = 2.50, product 42 = 20.00.
"""

import datetime as dt
from decimal import Decimal

import pytest

from martwise.plans import fact as fact_plans
from martwise.plans import reports
from martwise.plans.dimensions import Dimensions
from tests import fixtures


@pytest.fixture(scope="module")
def fact(spark):
    dims = Dimensions.from_masters(fixtures.customers(spark, late=False), fixtures.products(spark))
    return fact_plans.transaction_fact(fixtures.feed(spark), dims).cache()


def _d(x):
    return None if x is None else Decimal(x)


def test_fact_rows_and_weekends(fact):
    rows = {r["id"]: r for r in fact.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert sorted(i for i, r in rows.items() if r["is_weekend"]) == [2, 4, 6]
    assert rows[2]["quantity"] == 2 and rows[2]["date"] == dt.date(2020, 2, 29)


def test_grand_totals(fact):
    assert [r for r in reports.price_rollup(fact).collect() if r["month"] is None and r["year"] is None][0][
        "sum_price"] == Decimal("72.50")
    grand = [r for r in reports.demographic_rollup(fact).collect() if r["city_category"] is None
             and r["gender"] is None and r["age"] is None]
    assert grand[0]["purchase_amount"] == Decimal("240.00")
    units = [r for r in reports.category_occupation_units(fact).collect()
             if r["product_category"] is None and r["occupation"] is None]
    assert units[0]["total_sales"] == 23


def test_average_by_stay(fact):
    got = {(r[0], r[1]): r[2] for r in reports.avg_purchase_by_stay(fact).collect()}
    assert got == {(1, "F"): 50.0, (3, "M"): 30.0}


def test_monthly_growth_does_not_bridge_gaps(fact):
    got = [tuple(r) for r in reports.category_monthly_growth(fact).collect()]
    assert got == [("Grocery", 1, _d("10.00"), None, None), ("Grocery", 2, _d("20.00"), _d("10.00"), 100.0),
                   ("Grocery", 4, _d("120.00"), None, None), ("Grocery", 7, _d("10.00"), None, None)]


def test_quarterly_growth(fact):
    got = [tuple(r) for r in reports.store_quarterly_growth(fact).collect()]
    assert got == [(2, 1, _d("20.00"), None, None), (2, 2, _d("60.00"), _d("20.00"), 200.0)]


def test_affinity_and_half_years(fact):
    assert [tuple(r) for r in reports.product_affinity(fact).collect()] == [("9", "9", 3), ("42", "42", 2),
                                                                           ("10", "10", 1)]
    got = [tuple(r) for r in reports.half_year_sales(fact).collect()]
    assert got == [("9", _d("150.00"), 15, _d("0.00"), 0, _d("150.00"), 15),
                   ("10", _d("0.00"), 0, _d("10.00"), 4, _d("10.00"), 4)]


def test_spikes_and_quarter_labels(fact):
    spikes = reports.daily_revenue_spikes(fact).collect()
    assert len(spikes) == 6
    assert [(r["product_id"], r["date"]) for r in spikes if r["status"] == "Potential Spike"] == \
        [("9", dt.date(2020, 4, 1))]
    got = [tuple(r) for r in reports.store_quarterly_sales(fact).collect()]
    assert got == [(1, "Q1", _d("30.00")), (1, "Q2", _d("120.00")), (1, "Q3", _d("10.00")),
                   (2, "Q1", _d("20.00")), (2, "Q2", _d("60.00"))]
