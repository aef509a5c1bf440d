"""Dense surrogate keys and the hand-worked cleansing cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhall.functions.exprs import months, parse_yyyymmdd, years
from tallyhall.operators.keys import dense_key, global_row_number
from tallyhall.plans import silver as S
from tallyhall.schemas import BRONZE


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_key_equals_global_numbering_with_hot_keys_and_copies(spark, partitions):
    # a third of the rows share one leading value, and many rows are exact copies
    rows = [(7, "hot", i % 5) for i in range(300)] + [(i, f"k{i % 13}", None) for i in range(600)]
    rows += [(None, None, None)] * 40 + [(3, "copy", 1)] * 60
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    keyed = dense_key(df, ["a", "b", "c"], "k", partitions=partitions)
    got = keyed.collect()
    assert sorted(r.k for r in got) == list(range(1, len(rows) + 1))
    by_row = {}
    for r in global_row_number(df, ["a", "b", "c"], "k").collect():
        by_row.setdefault((r.a, r.b, r.c), set()).add(r.k)
    # each row's key is one the single-task numbering gives an identical row
    for r in got:
        assert r.k in by_row[(r.a, r.b, r.c)]


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert dense_key(df, ["a"], "k").count() == 0


def test_date_parsing_rejects_impossible_days(spark):
    df = spark.createDataFrame([(v,) for v in [20130228, 0, 5489, None, 20130231, 20240229, 20230229, -2013022]], "v int")
    got = [r.d for r in df.select(parse_yyyymmdd("v").alias("d")).collect()]
    assert got == [dt.date(2013, 2, 28), None, None, None, None, dt.date(2024, 2, 29), None, None]


def test_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 2, 1)), (dt.date(2020, 12, 31), dt.date(2021, 1, 1))], "a date, b date")
    got = df.select(months("a", "b").alias("m"), years("a", "b").alias("y")).collect()
    assert [(r.m, r.y) for r in got] == [(1, 0), (1, 1)]
    ends = spark.createDataFrame([(19000229,), (20000229,), (20240229,), (20230431,), (20231231,)], "v int")
    got = [r.d for r in ends.select(parse_yyyymmdd("v").alias("d")).collect()]
    assert got == [None, dt.date(2000, 2, 29), dt.date(2024, 2, 29), None, dt.date(2023, 12, 31)]


@pytest.mark.parametrize(
    "raw,clean",
    [
        ((20, 2, 10.0), (20, 10)),
        ((None, 2, 10.0), (20, 10)),
        ((0, 2, 10.0), (20, 10)),
        ((25, 2, 10.0), (20, 10)),
        ((20, 2, -10.0), (20, 10)),
        ((25, 2, None), (25, 12)),
        ((25, 2, -10.0), (20, 12)),
        ((None, 2, -10.0), (20, None)),
        ((20, 2, 0.0), (0, 10)),
        ((20, 0, None), (20, None)),
        ((31, 3, 10.5), (31, 10)),
    ],
)
def test_sales_repair_reads_raw_values(spark, raw, clean):
    s, q, p = raw
    df = spark.createDataFrame([("SO1", "P1", 1, 20200101, 20200102, 20200103, s, q, p)], BRONZE["crm_sales_details"])
    r = S.silver_crm_sales_details(df).collect()[0]
    assert (r.sls_sales, r.sls_price) == clean


def test_customer_cleaning_rules(spark):
    d = dt.date
    # made-up customers for the test
    rows = [
        (1, "CX1", " Ann ", "Lee ", "M", "F", d(2020, 1, 1)),
        (1, "CX1", "Ann", "Old", "S", "F", d(2019, 1, 1)),
        (1, "CX1", "Ann", "Undated", "S", "F", None),
        (None, "CX0", "No", "Id", "S", "M", d(2021, 1, 1)),
        (2, "CX2", "Bo", None, None, "M", d(2020, 1, 1)),
        (3, "CX3", "Cy", "Ng", " s", "Female", d(2020, 1, 1)),
    ]
    out = {r.cst_id: r for r in S.silver_crm_cust_info(spark.createDataFrame(rows, BRONZE["crm_cust_info"])).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].cst_firstname, out[1].cst_lastname, out[1].cst_marital_status, out[1].cst_gndr) == ("Ann", "Lee", "Married", "Female")
    assert (out[2].cst_marital_status, out[2].cst_gndr) == ("n/a", "Male")
    assert (out[3].cst_marital_status, out[3].cst_gndr) == ("Single", "n/a")


def test_erp_cleaning_rules(spark):
    # made-up ERP rows for the test
    az = spark.createDataFrame(
        [("NASCX1", dt.date(1980, 1, 1), " female"), ("nasCX2", dt.date(2050, 1, 1), "x"), ("CX3", None, None)],
        BRONZE["erp_cust_az12"],
    )
    got = [tuple(r)[:3] for r in S.silver_erp_cust_az12(az, "2025-01-01").collect()]
    assert got == [("CX1", dt.date(1980, 1, 1), "Female"), ("CX2", None, "n/a"), ("CX3", None, "n/a")]
    loc = spark.createDataFrame(
        [("CX-1", " DE"), ("CX-2", "USA"), ("CX-3", " "), ("CX-4", None), ("C-X-5", " France "), ("CX-6", "España ")],
        BRONZE["erp_loc_a101"],
    )
    got = [tuple(r)[:2] for r in S.silver_erp_loc_a101(loc).collect()]
    assert got == [("CX1", "Germany"), ("CX2", "United States"), ("CX3", "n/a"), ("CX4", "n/a"), ("CX5", "France"), ("CX6", "España")]


def test_product_versions_end_the_day_before_the_next(spark):
    ts = dt.datetime
    rows = [
        (1, "XY-ZW-AB-1234", "A", None, "m ", ts(2011, 7, 1), ts(2011, 1, 1)),
        (2, "XY-ZW-AB-1234", "A", 10.9, "R", ts(2012, 7, 1), None),
        (3, "CC-DD-P1", "B", -5.0, None, ts(2012, 1, 1), ts(2012, 1, 1)),
    ]
    out = {r.prd_id: r for r in S.silver_crm_prd_info(spark.createDataFrame(rows, BRONZE["crm_prd_info"])).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == ("XY_ZW", "AB-1234", 0, "Mountain")
    assert out[1].prd_end_dt == dt.date(2012, 6, 30) and out[2].prd_end_dt is None
    assert (out[2].prd_cost, out[3].prd_cost, out[3].prd_line) == (10, -5, "n/a")


def test_segments_in_report_and_counts_agree(spark):
    from tallyhall.plans import reports as R

    # made-up fact lines for the test: customer 1 spans 13 months with no known amount
    f = spark.createDataFrame(
        [
            ("SO1", 1, 1, dt.date(2020, 1, 1), None, None, None, 1, None),
            ("SO2", 1, 1, dt.date(2021, 2, 1), None, None, None, 1, None),
            ("SO3", 1, 2, dt.date(2020, 1, 31), None, None, 5001, 1, 5001),
            ("SO4", 1, 2, dt.date(2021, 1, 1), None, None, 0, 1, 0),
        ],
        "order_num string, product_key bigint, customer_key bigint, order_date date, shipping_date date, "
        "due_date date, sales_amount int, quantity int, price int",
    )
    c = spark.createDataFrame(
        [(1, 11, "CX1", "Ada", None, None, None, None, None, None), (2, 12, "CX2", "Bo", "Ng", None, None, None, None, None)],
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, last_name string, "
        "country string, marital_status string, gender string, birthdate date, create_date date",
    )
    report = {r.customer_key: r for r in R.report_customers(f, c, "2025-01-01").collect()}
    assert report[1].customer_segment == "New" and report[1].customer_name == "Ada "
    assert report[2].customer_segment == "VIP" and report[2].lifespan == 12
    assert report[1].age_group == "50 or Above"
    types = {r.customer_type: r.total_customers for r in R.customer_type_counts(f).collect()}
    assert types == {"New": 1, "VIP": 1}
