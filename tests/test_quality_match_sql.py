"""Quality checks, previews and profiles against independent DuckDB statements, on the
small scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tallyhall.plans import gold as G
from tallyhall.plans import quality as Q
from tallyhall.plans import quality_sql as QQ
from tallyhall.plans.silver import build_silver
from tallyhall.sources.tables import read_bronze

from conftest import assert_matches_sql, data_dir, duck_over

AS_OF = "2025-01-01"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def layers(request, spark):
    folder = data_dir(request.param)
    bronze = read_bronze(spark, folder)
    silver = build_silver(bronze, AS_OF)
    return bronze, silver, G.build_gold(silver), duck_over(folder)


CASES = {
    "check_primary_keys": (lambda b, s, g: Q.check_primary_keys(b), QQ.CHECK_PRIMARY_KEYS_SQL, False),
    "check_whitespace": (lambda b, s, g: Q.check_whitespace(b), QQ.CHECK_WHITESPACE_SQL, False),
    "profile_domains": (lambda b, s, g: Q.profile_domains(s), QQ.PROFILE_DOMAINS_SQL, False),
    "check_product_cost": (lambda b, s, g: Q.check_product_cost(b), QQ.CHECK_PRODUCT_COST_SQL, False),
    "check_product_validity": (lambda b, s, g: Q.check_product_validity(b, s), QQ.CHECK_PRODUCT_VALIDITY_SQL, False),
    "check_int_dates": (lambda b, s, g: Q.check_int_dates(b), QQ.CHECK_INT_DATES_SQL, False),
    "check_date_order": (lambda b, s, g: Q.check_date_order(s), QQ.CHECK_DATE_ORDER_SQL, False),
    "check_sales_consistency": (lambda b, s, g: Q.check_sales_consistency(s), QQ.CHECK_SALES_CONSISTENCY_SQL, True),
    "check_birthdate_range": (lambda b, s, g: Q.check_birthdate_range(s, AS_OF), QQ.CHECK_BIRTHDATE_RANGE_SQL, False),
    "check_sales_customer_fk": (lambda b, s, g: Q.check_sales_customer_fk(b, s), QQ.CHECK_SALES_CUSTOMER_FK_SQL, False),
    "check_unique_keys_gold": (lambda b, s, g: Q.check_unique_keys_gold(g), QQ.CHECK_UNIQUE_KEYS_GOLD_SQL, False),
    "check_star_integrity": (lambda b, s, g: Q.check_star_integrity(g), QQ.CHECK_STAR_INTEGRITY_SQL, False),
    "preview_standardization": (lambda b, s, g: Q.preview_standardization(b), QQ.PREVIEW_STANDARDIZATION_SQL, False),
    "preview_sales_repair": (lambda b, s, g: Q.preview_sales_repair(b), QQ.PREVIEW_SALES_REPAIR_SQL, False),
    "preview_validity": (lambda b, s, g: Q.preview_validity(b), QQ.PREVIEW_VALIDITY_SQL, False),
    "source_match_summary": (lambda b, s, g: Q.source_match_summary(s), QQ.SOURCE_MATCH_SUMMARY_SQL, False),
    "column_null_profile": (lambda b, s, g: Q.column_null_profile(g.dim_customers), QQ.DIM_CUSTOMERS_NULL_PROFILE_SQL, False),
}


@pytest.mark.parametrize("name", list(CASES))
def test_check_matches_sql(layers, name):
    bronze, silver, gold, con = layers
    plan, sql, ordered = CASES[name]
    assert_matches_sql(plan(bronze, silver, gold), con, sql, ordered=ordered)


def test_quality_suite_counts_every_check(layers, spark):
    bronze, silver, gold, con = layers
    suite = Q.quality_suite(spark, bronze, silver, gold, AS_OF)
    assert_matches_sql(suite, con, QQ.QUALITY_SUITE_SQL)
    assert [r.check_name for r in suite.collect()] == list(QQ.SUITE_CHECKS_SQL)


def test_checks_find_planted_dirt(layers):
    bronze, silver, gold, _ = layers
    assert Q.check_primary_keys(bronze).count() > 0
    assert Q.check_whitespace(bronze).count() > 0
    assert Q.check_int_dates(bronze).count() > 0
    # silver is deduplicated by customer id, so the same rule finds nothing there
    from tallyhall.operators.checks import check_primary_key

    assert check_primary_key(silver.crm_cust_info, "cst_id").count() == 0
