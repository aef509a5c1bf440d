"""Approximate dashboards against exact brute force, and RFM clustering on
groups built to be separable."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyhall.plans import analytics as A
from tallyhall.plans import gold as G
from tallyhall.plans.silver import build_silver
from tallyhall.sources.tables import read_bronze

from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fact(request, spark):
    return G.build_gold(build_silver(read_bronze(spark, data_dir(request.param)), "2025-01-01")).fact_sales


def test_approx_distinct_customers_within_tolerance(fact):
    approx = {r.order_month: r.approx_customers for r in A.approx_distinct_customers_by_month(fact).collect()}
    exact = {r.order_date: r.total_customers for r in A.sales_by_month_start(fact).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[m] - exact[m]) / max(exact[m], 1) for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_order_value_quantiles_are_real_values_near_the_exact_rank(fact):
    got = {r.order_year: r for r in A.approx_order_value_quantiles(fact).collect()}
    orders = (
        fact.filter(F.col("order_date").isNotNull() & F.col("order_num").isNotNull())
        .groupBy("order_num")
        .agg(F.sum("sales_amount").alias("v"), F.year(F.min("order_date")).alias("y"))
        .filter(F.col("v").isNotNull())
        .collect()
    )
    by_year: dict[int, list[int]] = {}
    for r in orders:
        by_year.setdefault(r.y, []).append(r.v)
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].orders == n
        for q, v in [(0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)]:
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)
