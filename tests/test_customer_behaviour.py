"""Customer matching, activity, sequences and waits against plain counting and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyhall.plans import customers as C
from tallyhall.plans import matching as M
from tallyhall.plans import trends as T


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _mistyped(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        i = rng.randrange(len(text) + 1)
        text = rng.choice([text[:i] + text[i + 1 :], text[:i] + rng.choice("0123x") + text[i:], text[:i] + "1" + text[i + 1 :]])
    return text


def test_mistyped_numbers_pair_as_when_all_pairs_are_tried(spark):
    # Made-up customer numbers, some of them much longer than usual, with typing errors.
    rng = random.Random(7)
    keys = [f"CX{rng.randrange(300):04}" for _ in range(60)] + ["", "A", "é1"] + ["".join(rng.choices("01", k=n)) for n in range(36, 48) for _ in range(2)]
    ids = [(s, rng.choice(["", " "]) + _mistyped(rng, rng.choice(keys)).lower()) for s in "ab" for _ in range(120)] + [("a", None), ("a", keys[0])]
    got = [tuple(r) for r in M.match_mistyped(spark.createDataFrame(ids, "source string, cid string"), spark.createDataFrame([(k,) for k in [*keys, None]], "cst_key string")).collect()]
    want = []
    for source in "ab":
        cids = {c for s, c in ids if s == source and c is not None}
        near = [(_distance(c.strip(" ").lower(), k.strip(" ").lower()), c, k) for c in cids - set(keys) for k in set(keys) - cids]
        near = sorted(p for p in near if p[0] <= 2)
        used = set()
        for d, c, k in near:
            if ("c", c) not in used and ("k", k) not in used:
                used |= {("c", c), ("k", k)}
                want.append((source, c, k, d, sum(p[1] == c for p in near) - 1))
    assert len(want) > 40 and sorted(got) == sorted(want)


def test_active_customers_of_any_months_come_from_the_summaries(spark):
    # Made-up sales: 3,000 customers, each buying in several months.
    rng = random.Random(2)
    lines = [(rng.choice([1, 2, 9]), c, dt.date(2023 + m // 12, m % 12 + 1, 5)) for c in range(3000) for m in rng.sample(range(24), 3)]
    lines += [(1, None, dt.date(2023, 1, 1)), (1, 5, None), *lines[:50]]
    fact = spark.createDataFrame(lines, "product_key long, customer_key long, order_date date")
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_key long, category string")
    summaries = C.customer_summaries(fact, products)
    bought = defaultdict(set)
    for p, c, d in lines:
        if c is not None and d:
            bought[{1: "A", 2: "B"}.get(p), d.year * 12 + d.month - 1].add(c)
    exact = lambda category, first, last: len(set().union(*(bought[category, m] for m in range(first, last + 1))))
    got = C.active_customers_trailing(summaries).collect()
    assert len(got) == 3 * 24
    for r in got:
        end = r.order_month.year * 12 + r.order_month.month - 1
        assert r.approx_customers == pytest.approx(exact(r.category, end - 11, end), rel=0.05, abs=1)
    for r in C.active_customers(summaries, dt.date(2023, 3, 9), dt.date(2023, 5, 1)).collect():
        assert r.approx_customers == pytest.approx(exact(r.category, 2023 * 12 + 2, 2023 * 12 + 4), rel=0.05, abs=1)


def test_purchase_patterns_equal_plain_counting(spark):
    # Made-up purchases of four products on a few days.
    rng = random.Random(4)
    lines = [(c, rng.choice("abcd"), dt.date(2024, 1, rng.randrange(1, 9))) for c in range(20) for _ in range(rng.randrange(2, 14))]
    extra = [(0, "gone", dt.date(2024, 1, 1)), (99, "a", dt.date(2024, 1, 1)), (0, "a", None), lines[0]]
    sales = spark.createDataFrame(lines + extra, "sls_cust_id long, sls_prd_key string, sls_order_dt date")
    customers = spark.createDataFrame([(c,) for c in range(30)], "cst_id long")
    products = spark.createDataFrame([(p,) for p in "abcda"], "prd_key string")
    percent = 10
    got = {(*r.bought, r.next_product): (r.customers, r.customers_before, r.confidence) for r in C.next_purchase_patterns(sales, customers, products, percent).collect()}
    days = defaultdict(set)
    for c, p, d in lines:
        days[c].add((d, p))

    def follows(bought: set, sequence: tuple) -> bool:
        at = dt.date.min
        for product in sequence:
            later = [d for d, p in bought if p == product and d > at]
            if not later:
                return False
            at = min(later)
        return True

    count = lambda sequence: sum(follows(b, sequence) for b in days.values())
    sequences = [s for n in (2, 3, 4) for s in permutations("abcd", n)]
    want = {s: (count(s), count(s[:-1]), count(s) / count(s[:-1])) for s in sequences if 100 * count(s) >= percent * len(days)}
    assert max(map(len, want)) > 2 and got == want


def test_waits_count_those_not_yet_back(spark):
    # Waits of 2 and 5 days that ended; the last purchases are 3 days and 1 day old.
    as_of = dt.date(2024, 1, 31)
    days = [(1, 21), (1, 23), (1, 28), (1, 28), (2, 28), (3, None), (None, 5)]
    fact = spark.createDataFrame([(c, d and dt.date(2024, 1, d)) for c, d in days] + [(2, dt.date(2024, 2, 1))], "customer_key long, order_date date")
    customers = spark.createDataFrame([(1, "X"), (2, "Y")], "customer_key long, country string")
    got = [tuple(r) for r in C.time_to_next_purchase(fact, customers, as_of).orderBy("days_since").collect()]
    assert got == [("X", 2, 3, 1, pytest.approx(2 / 3)), ("X", 5, 1, 1, 0.0)]


def test_a_month_that_breaks_the_season_is_unusual(spark):
    # Made-up sales: a fixed season, growing levels, slight noise, and one month sold tenfold.
    rng = random.Random(1)
    lines = [(1, dt.date(2018 + y, m, 3), int(1000 * m * (y + 1) * rng.uniform(0.97, 1.03)) * (10 if (y, m) == (2, 7) else 1)) for y in range(6) for m in range(1, 13)]
    fact = spark.createDataFrame(lines, "product_key long, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "A")], "product_key long, category string")
    marked = T.unusual_sales_months(fact, products).where("unusual").collect()
    assert dt.date(2020, 7, 1) in {r.order_month for r in marked} and len(marked) <= 5


def test_purchase_patterns_are_searched_once(spark):
    lines = [(c, p, dt.date(2023, 1, 1 + i)) for c in range(5) for i, p in enumerate("abc")]
    sales = spark.createDataFrame(lines, "sls_cust_id long, sls_prd_key string, sls_order_dt date")
    customers = spark.createDataFrame([(c,) for c in range(5)], "cst_id long")
    products = spark.createDataFrame([(p,) for p in "abc"], "prd_key string")
    found = C.next_purchase_patterns(sales, customers, products)
    assert found.count() == 4
    assert "ExternalRDD" not in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and "SerializeFromObject" not in plan


def test_the_sales_cube_is_the_same_however_few_lines_a_task_takes(spark):
    # Made-up lines: an order over two categories and years, a repeated line, and lines without order, customer or date.
    lines = [("1", 1, 1, "2023-12-31", 5, 1), ("1", 2, 1, "2024-01-01", 7, 1), ("1", 2, 1, "2024-01-01", 7, 1), ("2", 1, 2, None, None, 1), (None, 1, 2, "2024-05-01", 3, 2), ("3", 9, None, "2024-05-01", 4, 1)]
    fact = spark.createDataFrame(lines, "order_num string, product_key long, customer_key long, order_date string, sales_amount int, quantity int")
    fact = fact.withColumn("order_date", F.col("order_date").cast("date"))
    products = spark.createDataFrame([(1, "Bikes"), (2, "Parts")], "product_key long, category string")
    customers = spark.createDataFrame([(1, "France"), (2, "Spain")], "customer_key long, country string")
    one, many = (T.sales_cube(fact, products, customers, lines_per_task=n) for n in (1, 1000))
    assert "RepartitionByExpression [order_num" in many._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))
    total = {tuple(r)[6:] for r in one.where("all_categories and all_countries and all_years").collect()}
    bikes = {tuple(r)[6:] for r in one.where("category = 'Bikes' and all_countries and all_years").collect()}
    assert total == {(26, 7, 3, 2)} and bikes == {(8, 4, 2, 2)}
