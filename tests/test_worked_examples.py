"""Small inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhall.plans import analytics as A
from tallyhall.plans import quality as Q
from tallyhall.plans import reports as R
from tallyhall.schemas import BRONZE

D = dt.date


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def star(spark):
    # made-up fact lines for the test: order, product, customer, date, amount, quantity, price
    lines = [
        ("o1", 1, 1, D(2022, 1, 5), 100, 1, 100),
        ("o1", 2, 1, D(2022, 1, 5), 50, 2, 25),
        ("o2", 1, 2, D(2022, 3, 1), 200, 2, 100),
        ("o3", 1, 1, D(2023, 1, 9), 90, 1, 90),
        ("o3", 1, 1, D(2023, 1, 9), 90, 1, 90),  # a repeated line
        ("o4", 3, None, D(2023, 1, 31), 10, 1, 10),
        ("o5", None, 2, None, 60, 1, 60),  # no date, unknown product
    ]
    f = spark.createDataFrame(
        lines, "order_num string, product_key long, customer_key long, order_date date, sales_amount int, quantity int, price int"
    )
    p = spark.createDataFrame(
        [(1, 11, "Bike", "Cycles", "Road", 40), (2, 12, "Cap", "Gear", "Caps", 5), (3, 13, "Bell", "Gear", "Bells", 1)],
        "product_key long, product_id long, product_name string, category string, subcategory string, cost int",
    )
    c = spark.createDataFrame(
        [(1, "C1", "Ann", "Lee", D(1990, 5, 5)), (2, "C2", "Bo", None, None)],
        "customer_key long, customer_number string, first_name string, last_name string, birthdate date",
    )
    return f, p, c


def test_running_totals(star):
    f, _, _ = star
    jan, mar, later = D(2022, 1, 1), D(2022, 3, 1), D(2023, 1, 1)
    assert _rows(A.running_monthly_sales(f)) == [(jan, 150, 150), (mar, 200, 350), (later, 190, 540)]
    # Mean prices 125 / 2 = 62, 100 and 190 / 3 = 63, truncated; their means 62, 81 and 225 / 3 = 75.
    assert _rows(A.running_sales_and_price(f)) == [(jan, 150, 150, 62, 62), (mar, 200, 350, 100, 81), (later, 190, 540, 63, 75)]


def test_yearly_performance_and_shares(star):
    f, p, _ = star
    assert _rows(A.product_yearly_performance(f, p)) == [
        (2023, "Bell", 10, 10, 0, "Avg", None, None),
        (2022, "Bike", 300, 240, 60, "Above Avg", None, None),
        (2023, "Bike", 180, 240, -60, "Below Avg", 300, -120),
        (2022, "Cap", 50, 50, 0, "Avg", None, None),
    ]
    shares = {r.category: tuple(r)[1:] for r in A.category_share(f, p).collect()}
    assert shares == {"Cycles": (480, 600, 80.0), "Gear": (60, 600, 10.0), None: (60, 600, 10.0)}


def test_rankings(star):
    f, p, c = star
    assert _rows(A.top_products(f, p, 2)) == [(11, "Bike", 480), (None, None, 60)]
    assert _rows(A.bottom_products(f, p, 2)) == [(13, "Bell", 10), (12, "Cap", 50)]
    assert _rows(A.ranked_products(f, p, 3)) == [("Bike", 480, 1), (None, 60, 2), ("Cap", 50, 3)]
    assert _rows(A.top_customers(f, c, 2)) == [(1, "Ann", "Lee", 330), (2, "Bo", None, 260)]
    assert _rows(A.fewest_orders_customers(f, c, 2)) == [(None, None, None, 1), (1, "Ann", "Lee", 2)]


def test_fact_measures(star):
    f, _, _ = star
    assert _rows(A.fact_measures(f)) == [(600, 9, 85, 7, 5, 2)]
    assert _rows(A.fact_measures(f.limit(0))) == [(None, None, None, 0, 0, 0)]


def test_product_and_customer_reports(star):
    f, p, c = star
    products = sorted(_rows(R.report_products(f, p, "2025-01-01")), key=lambda r: r[0] or 0)
    assert products == [
        (None, None, None, None, None, 60, 1, 1, 1, None, None, 60, None),
        (1, 11, "Bike", "Cycles", "Road", 480, 3, 5, 2, 12, 24, 160, 40),
        (2, 12, "Cap", "Gear", "Caps", 50, 1, 2, 1, 0, 36, 50, 50),
        (3, 13, "Bell", "Gear", "Bells", 10, 1, 1, 0, 0, 24, 10, 10),
    ]
    customers = sorted(_rows(R.report_customers(f, c, "2025-01-01")), key=lambda r: r[0] or 0)
    assert customers == [
        (None, None, " ", None, "50 or Above", "New", 24, 1, 10, 1, 1, 0, 10, 10),
        (1, "C1", "Ann Lee", 35, "30-39", "Regular", 24, 2, 330, 2, 5, 12, 165, 27),
        (2, "C2", "Bo ", None, "50 or Above", "New", 34, 1, 200, 1, 2, 0, 200, 200),
    ]


def test_margin_uses_the_cost_in_force(spark):
    # made-up product versions and sales lines for the test
    versions = [
        ("P", 1, 4, D(2020, 1, 1)),
        ("P", 2, 5, D(2021, 1, 1)),
        ("P", 1, 9, D(2021, 1, 1)),  # same start: the higher id counts
        ("P", 3, 7, None),
    ]
    products = spark.createDataFrame(versions, "prd_key string, prd_id long, prd_cost int, prd_start_dt date")
    lines = [
        ("P", D(2020, 12, 31), 20, 2),
        ("P", D(2021, 1, 1), 20, 2),
        ("P", D(2021, 6, 1), 20, 2),
        ("P", D(2021, 6, 1), 20, 2),
        ("P", D(2021, 6, 1), None, 2),
        ("P", D(2019, 1, 1), 20, 2),  # before the first version
        (None, D(2021, 1, 1), 5, 1),
        ("P", None, 20, 2),
    ]
    sales = spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    got = sorted(_rows(A.product_margin_by_year(sales, products)), key=str)
    assert got == [
        (2019, "P", 0, 0, 0, 0, 1),
        (2020, "P", 2, 20, 8, 12, 0),
        (2021, "P", 6, 60, 30, 30, 1),
        (2021, None, 0, 0, 0, 0, 1),
    ]


def test_forecast_follows_season_and_growth_and_ignores_the_future(spark):
    # made-up sales: twice as much in December as in other months, and twice as much each year
    months = [(y, m) for y in (2021, 2022, 2023, 2024) for m in range(1, 13)]
    lines = [(k, D(y, m, 3), k * 2 ** (y - 2021) * (200 if m == 12 else 100)) for y, m in months for k in (1, 2)]
    fact = "product_key long, order_date date, sales_amount int"
    p = spark.createDataFrame([(1, "A")], "product_key long, category string")
    got = A.forecast_category_sales(spark.createDataFrame(lines, fact), p, D(2024, 1, 1)).collect()
    assert len(got) == 24 and {r.category for r in got} == {"A", None}
    assert all(r.forecast_sales == pytest.approx(r.actual_sales) for r in got)
    past = [line for line in lines if line[1] < D(2024, 1, 1)]
    blind = A.forecast_category_sales(spark.createDataFrame(past, fact), p, D(2024, 1, 1)).collect()
    assert {r[:3] for r in got} == {r[:3] for r in blind} and {r.actual_sales for r in blind} == {0}
    # A category whose sales ended years ago is expected to sell nothing.
    old = A.forecast_category_sales(spark.createDataFrame([(1, D(2019, 1, 1), 5)], fact), p, D(2024, 1, 1)).collect()
    assert len(old) == 12 and {r.forecast_sales for r in old} == {0.0}


def test_quarantine_names_every_reason(spark, tmp_path):
    good = ("a", "P1", 1, 20230101, 20230102, 20230103, 20, 2, 10.0)
    # deliberately corrupted lines, made up for the test
    bad = {
        ("b", "P1", 1, 20230231, None, None, 20, 2, 10.0): ["order_date"],
        ("c", "P1", 1, 20230105, 20230102, None, 20, 2, 10.0): ["date_order"],
        ("d", "P1", 1, 20230101, None, None, 20, 0, 10.0): ["amounts"],
        ("e", "P1", None, 20230101, None, None, 20, 2, 10.0): ["customer"],
        ("f", "p1", 1, 20230101, None, None, 20, 2, 10.0): ["product"],
        ("g", "OLD", 9, 0, None, None, None, None, None): ["order_date", "amounts", "customer", "product"],
    }
    repaired = ("h", "P1", 1, 20230101, None, None, 99, 2, 10.0)  # cleaning corrects its amount
    raw = spark.createDataFrame([good, good, repaired, *bad, *bad], BRONZE["crm_sales_details"])
    customers = spark.createDataFrame([(1,), (1,)], "cst_id long")
    products = spark.createDataFrame([("P1", None), ("P1", None), ("OLD", D(2020, 1, 1))], "prd_key string, prd_end_dt date")
    accepted, held = Q.quarantine_sales(raw, customers, products, str(tmp_path / "split"))
    assert sorted(_rows(accepted)) == [good, good, repaired]
    assert held.count() == 2 * len(bad) and {r[:-1]: r[-1] for r in _rows(held)} == bad
    none = Q.quarantine_sales(raw.limit(0), customers, products, str(tmp_path / "empty"))
    assert [df.count() for df in none] == [0, 0]
