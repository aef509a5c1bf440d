"""Every silver, gold, analytic and report plan against an independent DuckDB statement, on
the small scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tallyhall.plans import analytics as A
from tallyhall.plans import analytics_sql as AQ
from tallyhall.plans import customers as C
from tallyhall.plans import gold as G
from tallyhall.plans import gold_sql as GQ
from tallyhall.plans import quality as Q
from tallyhall.plans import quality_sql as QQ
from tallyhall.plans import reports as R
from tallyhall.plans import reports_sql as RQ
from tallyhall.plans import trends as T
from tallyhall.plans import trends_sql as TQ
from tallyhall.plans.silver import build_silver
from tallyhall.plans.silver_sql import silver_table_sql
from tallyhall.schemas import SILVER
from tallyhall.sources.tables import read_bronze

from conftest import assert_matches_sql, data_dir, duck_over

AS_OF = "2025-01-01"
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def layers(folder, spark):
    silver = build_silver(read_bronze(spark, folder), AS_OF)
    gold = G.build_gold(silver)
    return silver, gold, duck_over(folder)


@pytest.mark.parametrize("table", list(SILVER))
def test_silver_tables(layers, table):
    silver, _, con = layers
    assert_matches_sql(getattr(silver, table), con, silver_table_sql(table), drop=("dwh_create_date",))


def _report_products(g):
    return R.report_products(g.fact_sales, g.dim_products, AS_OF)


def _report_customers(g):
    return R.report_customers(g.fact_sales, g.dim_customers, AS_OF)


# (plan over the gold star, DuckDB statement, whether the order is total)
CASES = {
    "sales_cube": (lambda g: T.sales_cube(g.fact_sales, g.dim_products, g.dim_customers), TQ.SALES_CUBE_SQL, False),
    "unusual_sales_months": (lambda g: T.unusual_sales_months(g.fact_sales, g.dim_products), TQ.UNUSUAL_SALES_MONTHS_SQL, False),
    "time_to_next_purchase": (lambda g: C.time_to_next_purchase(g.fact_sales, g.dim_customers, AS_OF), TQ.TIME_TO_NEXT_PURCHASE_SQL, False),
    "dim_customers": (lambda g: g.dim_customers, GQ.DIM_CUSTOMERS_SQL, False),
    "dim_products": (lambda g: g.dim_products, GQ.DIM_PRODUCTS_SQL, False),
    "fact_sales": (lambda g: g.fact_sales, GQ.FACT_SALES_SQL, False),
    "sales_in_category": (lambda g: G.sales_in_category(g.fact_sales, g.dim_products, "Parts"), GQ.PARTS_SALES_SQL, False),
    "distinct_countries": (lambda g: A.distinct_countries(g.dim_customers), AQ.DISTINCT_COUNTRIES_SQL, False),
    "product_hierarchy": (lambda g: A.product_hierarchy(g.dim_products), AQ.PRODUCT_HIERARCHY_SQL, True),
    "order_date_range": (lambda g: A.order_date_range(g.fact_sales), AQ.ORDER_DATE_RANGE_SQL, False),
    "customer_age_bounds": (lambda g: A.customer_age_bounds(g.dim_customers, AS_OF), AQ.CUSTOMER_AGE_BOUNDS_SQL, False),
    "key_metrics": (lambda g: A.key_metrics(g.fact_sales, g.dim_products, g.dim_customers), AQ.KEY_METRICS_SQL, False),
    "fact_measures": (lambda g: A.fact_measures(g.fact_sales), AQ.FACT_MEASURES_SQL, False),
    "customers_by_country": (lambda g: A.customers_by_country(g.dim_customers), AQ.CUSTOMERS_BY_COUNTRY_SQL, False),
    "customers_by_gender": (lambda g: A.customers_by_gender(g.dim_customers), AQ.CUSTOMERS_BY_GENDER_SQL, False),
    "products_by_category": (lambda g: A.products_by_category(g.dim_products), AQ.PRODUCTS_BY_CATEGORY_SQL, False),
    "avg_cost_by_category": (lambda g: A.avg_cost_by_category(g.dim_products), AQ.AVG_COST_BY_CATEGORY_SQL, False),
    "revenue_by_category": (lambda g: A.revenue_by_category(g.fact_sales, g.dim_products), AQ.REVENUE_BY_CATEGORY_SQL, False),
    "revenue_by_customer": (lambda g: A.revenue_by_customer(g.fact_sales), AQ.REVENUE_BY_CUSTOMER_SQL, False),
    "items_by_country": (lambda g: A.items_by_country(g.fact_sales, g.dim_customers), AQ.ITEMS_BY_COUNTRY_SQL, False),
    "sales_by_year": (lambda g: A.sales_by_year(g.fact_sales), AQ.SALES_BY_YEAR_SQL, True),
    "sales_by_month_of_year": (lambda g: A.sales_by_month_of_year(g.fact_sales), AQ.SALES_BY_MONTH_OF_YEAR_SQL, True),
    "sales_by_year_month": (lambda g: A.sales_by_year_month(g.fact_sales), AQ.SALES_BY_YEAR_MONTH_SQL, True),
    "sales_by_month_start": (lambda g: A.sales_by_month_start(g.fact_sales), AQ.SALES_BY_MONTH_START_SQL, True),
    "sales_by_month_label": (lambda g: A.sales_by_month_label(g.fact_sales), AQ.SALES_BY_MONTH_LABEL_SQL, True),
    "running_monthly_sales": (lambda g: A.running_monthly_sales(g.fact_sales), AQ.RUNNING_MONTHLY_SALES_SQL, True),
    "running_sales_and_price": (lambda g: A.running_sales_and_price(g.fact_sales), AQ.RUNNING_SALES_AND_PRICE_SQL, True),
    "product_yearly_performance": (
        lambda g: A.product_yearly_performance(g.fact_sales, g.dim_products),
        AQ.PRODUCT_YEARLY_PERFORMANCE_SQL,
        True,
    ),
    "category_share": (lambda g: A.category_share(g.fact_sales, g.dim_products), AQ.CATEGORY_SHARE_SQL, False),
    "top_products": (lambda g: A.top_products(g.fact_sales, g.dim_products), AQ.TOP_PRODUCTS_SQL, True),
    "bottom_products": (lambda g: A.bottom_products(g.fact_sales, g.dim_products), AQ.BOTTOM_PRODUCTS_SQL, True),
    "ranked_products": (lambda g: A.ranked_products(g.fact_sales, g.dim_products), AQ.RANKED_PRODUCTS_SQL, True),
    "top_customers": (lambda g: A.top_customers(g.fact_sales, g.dim_customers), AQ.TOP_CUSTOMERS_SQL, True),
    "fewest_orders_customers": (
        lambda g: A.fewest_orders_customers(g.fact_sales, g.dim_customers),
        AQ.FEWEST_ORDERS_CUSTOMERS_SQL,
        True,
    ),
    "product_cost_segments": (lambda g: R.product_cost_segments(g.dim_products), RQ.PRODUCT_COST_SEGMENTS_SQL, False),
    "customer_type_counts": (lambda g: R.customer_type_counts(g.fact_sales), RQ.CUSTOMER_TYPE_COUNTS_SQL, False),
    "customer_segment_counts": (lambda g: R.customer_segment_counts(g.fact_sales), RQ.CUSTOMER_SEGMENT_COUNTS_SQL, False),
    "report_customers": (_report_customers, RQ.REPORT_CUSTOMERS_SQL, False),
    "report_products": (_report_products, RQ.REPORT_PRODUCTS_SQL, False),
    "product_revenue_segments": (
        lambda g: R.product_revenue_segments(_report_products(g), g.dim_products, 50000, 10000),
        RQ.PRODUCT_REVENUE_SEGMENTS_SQL,
        False,
    ),
    "customer_report_by_segment": (
        lambda g: R.customer_report_by_segment(_report_customers(g)),
        RQ.CUSTOMER_REPORT_BY_SEGMENT_SQL,
        False,
    ),
}


def test_sales_reconcile_across_layers(layers, folder, spark):
    silver, g, con = layers
    raw = read_bronze(spark, folder).crm_sales_details
    got = Q.reconcile_sales_layers(raw, silver.crm_sales_details, g.fact_sales, g.dim_products, g.dim_customers)
    assert_matches_sql(got, con, QQ.RECONCILE_SALES_LAYERS_SQL)


@pytest.mark.parametrize("name", list(CASES))
def test_plan_matches_sql(layers, name):
    _, gold, con = layers
    plan, sql, ordered = CASES[name]
    assert_matches_sql(plan(gold), con, sql, ordered=ordered)


def test_descending_reports_are_sorted(layers):
    _, g, _ = layers
    for df, col in [
        (A.customers_by_country(g.dim_customers), "total_customers"),
        (A.revenue_by_category(g.fact_sales, g.dim_products), "total_revenue"),
        (A.items_by_country(g.fact_sales, g.dim_customers), "total_sold_items"),
        (A.category_share(g.fact_sales, g.dim_products), "total_sales"),
        (R.product_cost_segments(g.dim_products), "total_products"),
    ]:
        values = [r[col] for r in df.collect()]
        present = [v for v in values if v is not None]
        assert present == sorted(present, reverse=True)
        assert values[: len(present)] == present
