"""Plan checks: the work stays in the JVM, scans read only what they need, and
nothing large is funnelled through one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tallyhall.plans import analytics as A
from tallyhall.plans import gold as G
from tallyhall.plans import quality as Q
from tallyhall.plans import reports as R
from tallyhall.plans.silver import build_silver
from tallyhall.sources.tables import read_bronze

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def star(spark):
    folder = data_dir("sf0.001")
    bronze = read_bronze(spark, folder)
    silver = build_silver(bronze, "2025-01-01")
    gold = G.build_gold(silver)
    # the gold tables as a warehouse would hold them: Parquet files
    out = {}
    for name, df in gold.items():
        path = f"{spark.sparkContext.getCheckpointDir()}/plan-check/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return bronze, silver, G.Gold(out["dim_customers"], out["dim_products"], out["fact_sales"])


def _queries(bronze, silver, g):
    return {
        "fact_sales": G.fact_sales(silver.crm_sales_details, g.dim_products, g.dim_customers),
        "revenue_by_category": A.revenue_by_category(g.fact_sales, g.dim_products),
        "items_by_country": A.items_by_country(g.fact_sales, g.dim_customers),
        "report_customers": R.report_customers(g.fact_sales, g.dim_customers, "2025-01-01"),
        "report_products": R.report_products(g.fact_sales, g.dim_products, "2025-01-01"),
        "running_sales_and_price": A.running_sales_and_price(g.fact_sales),
        "ranked_products": A.ranked_products(g.fact_sales, g.dim_products),
        "check_sales_customer_fk": Q.check_sales_customer_fk(bronze, silver),
        "check_star_integrity": Q.check_star_integrity(g),
        "silver_customers": silver.crm_cust_info,
    }


def test_no_python_in_any_plan(star):
    for name, df in _queries(*star).items():
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_fact_scans_read_only_needed_columns(star):
    _, _, g = star
    plan = plan_of(A.revenue_by_category(g.fact_sales, g.dim_products))
    fact_reads = [m for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "sales_amount" in m]
    assert fact_reads and all(set(r.split(",")) == {"product_key:bigint", "sales_amount:int"} for r in fact_reads)


def test_date_filter_reaches_the_scan(star):
    _, _, g = star
    plan = plan_of(A.sales_by_year(g.fact_sales))
    assert "PushedFilters: [IsNotNull(order_date)]" in plan


def _tree_and_details(plan: str):
    tree, _, details = plan.partition("\n\n\n")
    lines = [ln for ln in tree.splitlines() if re.search(r"\(\d+\)\s*$", ln)]
    blocks = {}
    for block in details.split("\n\n"):
        m = re.match(r"\s*\((\d+)\) ", block)
        if m:
            blocks[m.group(1)] = block
    return lines, blocks


def _node_id(line: str) -> str:
    return re.search(r"\((\d+)\)\s*$", line).group(1)


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def _ancestors(lines: list[str], i: int) -> list[str]:
    out, depth = [], _depth(lines[i])
    for line in reversed(lines[:i]):
        if _depth(line) < depth:
            out.append(line)
            depth = _depth(line)
    return out


def _descendants(lines: list[str], i: int) -> list[str]:
    out = []
    for line in lines[i + 1 :]:
        if _depth(line) <= _depth(lines[i]):
            break
        out.append(line)
    return out


def test_fact_is_aggregated_before_any_exchange(star):
    _, _, g = star
    for df in (
        A.revenue_by_category(g.fact_sales, g.dim_products),
        A.items_by_country(g.fact_sales, g.dim_customers),
        R.report_customers(g.fact_sales, g.dim_customers, "2025-01-01"),
        R.report_products(g.fact_sales, g.dim_products, "2025-01-01"),
    ):
        lines, blocks = _tree_and_details(plan_of(df))
        fact_scans = [i for i, ln in enumerate(lines) if "Scan" in ln and "fact_sales" in blocks[_node_id(ln)]]
        assert fact_scans
        for i in fact_scans:
            kinds = [a.strip(" :+-").split(" ")[0] for a in _ancestors(lines, i)]
            first_exchange = next(k for k, name in enumerate(kinds) if name == "Exchange")
            assert "HashAggregate" in kinds[:first_exchange], kinds


def test_distinct_counts_do_not_copy_the_fact(star):
    _, _, g = star
    for df in (
        A.fact_measures(g.fact_sales),
        R.report_customers(g.fact_sales, g.dim_customers, "2025-01-01"),
        R.report_products(g.fact_sales, g.dim_products, "2025-01-01"),
    ):
        assert "Expand" not in plan_of(df)


def test_newest_customer_row_is_limited_before_the_shuffle(star):
    _, silver, _ = star
    plan = plan_of(silver.crm_cust_info)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_single_partition_exchanges_only_above_aggregates_or_limits(star):
    seen = 0
    for name, df in _queries(*star).items():
        lines, blocks = _tree_and_details(plan_of(df))
        for i, line in enumerate(lines):
            if "Exchange" in line and "SinglePartition" in blocks[_node_id(line)]:
                seen += 1
                below = " ".join(_descendants(lines, i))
                assert "HashAggregate" in below or "Limit" in below or "TakeOrdered" in below, name
    assert seen  # the running totals and the top-k rank do use one
