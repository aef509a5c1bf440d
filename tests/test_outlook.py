"""Recommendations and predicted spend on made-up purchases, against plain counting."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tallyhall.plans import outlook as O

CUTOFF = dt.date(2024, 1, 1)
SALES = "sls_cust_id long, sls_prd_key string, sls_order_dt date, sls_sales int"


def _tables(spark, lines, customers, products):
    return (
        spark.createDataFrame(lines, SALES),
        spark.createDataFrame([(c,) for c in customers], "cst_id long"),
        spark.createDataFrame(products, "prd_key string, cat_id string, prd_end_dt date"),
    )


def test_recommendations_follow_each_customers_taste(spark):
    # Two kinds of customers, each buying mostly from one of two categories of 30 products.
    rng = random.Random(5)
    products = [(f"{k}{i:02}", k, None) for k in "AB" for i in range(30)]
    pick = lambda c: ("AB"[c % 2] if rng.random() < 0.9 else "BA"[c % 2]) + f"{min(int(rng.expovariate(0.1)), 29):02}"
    lines = [(c, pick(c), dt.date(2023, 1 + rng.randrange(12), 1), 1) for c in range(200) for _ in range(8)]
    later = [(c, pick(c), dt.date(2024, 3, 1), 1) for c in range(0, 200, 3) for _ in range(5)]
    odd = [(None, "A01", CUTOFF, 1), (1, None, CUTOFF, 1), (1, "gone", dt.date(2023, 1, 1), 1), (7, "A01", None, 1), (999, "A01", dt.date(2023, 1, 1), 1)]
    catalogue = [*products, ("A00", "B", None), ("gone", "A", CUTOFF)]
    rows = O.recommend_products(*_tables(spark, lines + later + odd, range(210), catalogue), CUTOFF).collect()

    own, after = defaultdict(set), defaultdict(set)
    for c, p, day, _ in lines + later:
        (own if day < CUTOFF else after)[c].add(p)
    ranks, matching = defaultdict(dict), 0
    for r in rows:
        assert r.product_number not in own[r.customer_id] and r.bought_later == (r.product_number in after[r.customer_id])
        ranks[r.customer_id][r.rank] = r.product_number
        matching += r.product_number[0] == "AB"[r.customer_id % 2]
    assert set(ranks) == set(range(200)) and matching > 0.85 * len(rows)
    assert all(sorted(found) == list(range(1, 11)) and len(set(found.values())) == 10 for found in ranks.values())

    unseen = O.recommend_products(*_tables(spark, lines + odd, range(210), catalogue), CUTOFF).collect()
    assert {(r.customer_id, r.rank, r.product_number) for r in unseen} == {(r.customer_id, r.rank, r.product_number) for r in rows}


def test_without_taste_the_most_bought_products_lead(spark):
    # Every product in a category of its own, bought by ever fewer customers: nobody favours a category.
    lines = [(c, f"p{i:02}", dt.date(2023, 5, 1), 1) for i in range(14) for c in range(20 - i)]
    products = [(f"p{i:02}", f"k{i}", None) for i in range(14)]
    rows = O.recommend_products(*_tables(spark, lines, range(20), products), CUTOFF).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        found[r.customer_id].append(r.product_number)
    buyers, own = Counter(p for _, p, *_ in lines), defaultdict(set)
    for c, p, *_ in lines:
        own[c].add(p)
    for c in range(20):
        assert found[c] == sorted(set(buyers) - own[c], key=lambda p: (-buyers[p], p))[:10]


def test_spend_is_shared_out_by_all_sales_on_record(spark):
    day = lambda y: dt.date(y, 6, 1)
    lines = [
        (1, "p", day(2021), 100), (1, "p", day(2022), 100), (1, "p", day(2023), 200), (1, "p", day(2024), 70), (1, "p", day(2024), 70),
        (2, "p", day(2022), 100), (2, "p", day(2023), None), (3, "p", day(2023), 100), (3, "p", dt.date(2025, 1, 1), 9),
        (4, "p", day(2024), 5), (5, "p", None, 5), (None, "p", day(2023), 5), (99, "p", day(2023), 5),
    ]
    sales, customers, _ = _tables(spark, lines, range(9), [("p", "k", None)])
    got = {r.customer_id: tuple(r)[1:] for r in O.predict_customer_spend(sales, customers, CUTOFF).collect()}
    # Last year's 300 were half of all 600; those who had bought before spent 200 both then and the year before.
    assert got == {1: (200, pytest.approx(200), 140), 2: (0, pytest.approx(50), 0), 3: (100, pytest.approx(50), 0)}


def test_no_history_gives_no_rows(spark):
    tables = _tables(spark, [(1, "p", dt.date(2024, 6, 1), 3)], [1], [("p", "k", None)])
    assert O.recommend_products(*tables, CUTOFF).collect() == []
    assert O.predict_customer_spend(*tables[:2], CUTOFF).collect() == []


def test_recommendations_carry_no_list_of_all_products_per_customer(spark):
    lines = [(c, f"A{(c + i) % 15:02}", dt.date(2023, 1, 1), 1) for c in range(20) for i in range(3)]
    found = O.recommend_products(*_tables(spark, lines, range(20), [(f"A{i:02}", "A", None) for i in range(15)]), CUTOFF)
    assert found.count() == 200
    assert "sort_array" not in found._jdf.queryExecution().optimizedPlan().toString()
