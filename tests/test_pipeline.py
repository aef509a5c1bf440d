"""Layer loads, the versioned warehouse and CSV feed ingestion."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhall.plans import pipeline as P
from tallyhall.plans import pipeline_sql as PQ
from tallyhall.plans.silver import silver_crm_cust_info, silver_crm_sales_details
from tallyhall.schemas import BRONZE, SILVER
from tallyhall.sources.tables import read_bronze
from tallyhall.sources.warehouse import Warehouse

from conftest import assert_matches_sql, data_dir, duck_over

AS_OF = "2025-01-01"
SMALL = data_dir("sf0.001")

WRITE_OPTIONS = {
    "header": "true",
    "quote": "",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def _fresh_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark, _fresh_root() + "/wh")
    bronze = read_bronze(spark, SMALL)
    P.load_bronze_tables(spark, bronze, wh)
    silver_counts = P.load_silver(spark, wh, AS_OF)
    gold_counts = P.load_gold(spark, wh, AS_OF)
    return wh, silver_counts, gold_counts


def test_load_counts_match_sql(loaded):
    wh, silver_counts, gold_counts = loaded
    con = duck_over(SMALL)
    assert_matches_sql(silver_counts, con, PQ.LOAD_SILVER_SQL)
    assert_matches_sql(gold_counts, con, PQ.LOAD_GOLD_SQL)
    assert_matches_sql(P.table_profile(wh), con, PQ.TABLE_PROFILE_SQL)


def test_silver_rows_share_one_load_time(loaded):
    wh, _, _ = loaded
    stamps = set()
    for name in SILVER:
        stamps |= {r[0] for r in wh.read("silver", name).select("dwh_create_date").distinct().collect()}
    assert len(stamps) == 1


def test_layers_are_queryable_by_name(spark, loaded):
    wh, _, _ = loaded
    n = spark.sql("SELECT count(*) FROM gold.fact_sales").collect()[0][0]
    assert n == wh.read("gold", "fact_sales").count()


def test_names_follow_one_commit(spark, loaded):
    wh, _, _ = loaded
    before = spark.table("gold.fact_sales").count()

    def stopped(_written):
        # Both dimensions are written by now, but readers still see the star as it was.
        assert spark.table("gold.dim_customers").count() > 3 and spark.table("gold.fact_sales").count() == before
        raise RuntimeError("made-up stop between two tables")

    small = spark.range(3).toDF("customer_key")
    with pytest.raises(RuntimeError, match="made-up stop"):
        wh.publish("gold", {"dim_customers": small}, then={"fact_sales": stopped})
    assert spark.table("gold.dim_customers").count() == wh.read("gold", "dim_customers").count() > 3
    P.load_gold(spark, wh, AS_OF)
    joined = spark.sql("SELECT count(*) FROM gold.fact_sales f JOIN gold.dim_customers c USING (customer_key)").first()[0]
    assert joined == wh.read("gold", "fact_sales").where("customer_key is not null").count()
    live = {f for folders in wh.current().values() for f in folders}
    old = wh.replaced_folders()
    assert old and not any(folder.endswith(tuple(live)) for folder in old)


def test_a_scratch_load_leaves_names_alone(spark, loaded):
    text = spark.sql("SHOW CREATE TABLE silver.crm_cust_info").first()[0]
    Warehouse(spark, _fresh_root() + "/wh", register=False).publish("silver", {"crm_cust_info": spark.range(1)})
    assert spark.sql("SHOW CREATE TABLE silver.crm_cust_info").first()[0] == text


def test_a_managed_table_of_the_same_name_is_never_replaced(spark):
    db = f"scratch_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{_fresh_root()}/{db}'")
    spark.range(3).write.saveAsTable(f"{db}.kept")
    wh = Warehouse(spark, _fresh_root() + "/wh")
    with pytest.raises(AnalysisException):
        wh._name(db, "kept", ["id"])
    assert spark.table(f"{db}.kept").count() == 3


def test_failed_load_keeps_previous_version_and_is_audited(spark, loaded):
    wh, _, _ = loaded
    before = wh.current("gold")

    def broken(_written):
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        wh.publish("gold", {"dim_customers": spark.range(3).toDF("customer_key")}, then={"fact_sales": broken})
    assert wh.current("gold") == before
    failed = wh.audit().filter(F.col("status") == "failed").collect()
    assert any(r.table_name == "fact_sales" and "made-up failure" in r.error for r in failed)


def test_rerun_changes_only_load_times(spark, loaded):
    wh, _, _ = loaded
    before = wh.read("silver", "crm_prd_info").drop("dwh_create_date")
    P.load_silver(spark, wh, AS_OF)
    after = wh.read("silver", "crm_prd_info").drop("dwh_create_date")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def _write_text(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_load_bronze_from_feeds_round_trips(spark):
    root = _fresh_root()
    for name in BRONZE:
        df = read_bronze(spark, SMALL).items()[list(BRONZE).index(name)][1]
        df.repartition(3).write.options(**WRITE_OPTIONS).csv(P.feed_path(root, name))
    wh = Warehouse(spark, root + "/wh", register=False)
    counts = {r.table_name: r.row_count for r in P.load_bronze(spark, root, wh).collect()}
    bronze = read_bronze(spark, SMALL)
    for name, df in bronze.items():
        expected = df.select(
            [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
        )
        got = wh.read("bronze", name)
        assert counts[name] == expected.count()
        assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def _customers(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_cust_info"])


def _customer_warehouse(spark, first, **layout):
    wh = Warehouse(spark, _fresh_root() + "/wh", register=False)
    wh.publish("bronze", {"crm_cust_info": first})
    wh.publish("silver", {"crm_cust_info": silver_crm_cust_info(first, dt.datetime(2020, 1, 1))}, **layout)
    return wh


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("laid_out", [False, True])
def test_upsert_equals_a_full_clean_and_repeats_change_nothing(spark, laid_out):
    d = dt.date(2020, 1, 1)
    # made-up customers for the test
    first = _customers(spark, [
        (1, "CX1", "Ann", "Lee", "S", "F", d),
        (2, "CX2", "Bo", "Ng", "M", "M", d),
        (3, "CX3", " Zed", "Tie", "S", "M", d),  # a tie that the batch wins, by the raw name
        (4, "CX4", " Abe", "Tie", "S", "M", d),  # a tie that the batch loses
        (25, "CX25", "Far", "Off", "S", "M", None),
    ])
    batch = _customers(spark, [
        (1, "CX1", "Ann", "Lee-Ray", "M", "F", dt.date(2021, 1, 1)),
        (2, "CX2", "Bo", "Old", "M", "M", dt.date(2019, 1, 1)),
        (3, "CX3", " Abe", "Tie", "S", "M", d),
        (4, "CX4", "Abe", "Tie", "S", "M", d),
        (5, "CX5", "Cy", None, None, None, None),
        (5, "CX5", "Cy", None, None, None, None),
        (None, "CX0", "No", "Id", "S", "M", d),
    ])
    wh = _customer_warehouse(spark, first, parts={"crm_cust_info": P.customer_part(10)} if laid_out else None)
    far = [f for f in wh.current("silver")["silver", "crm_cust_info"] if f.endswith("id2")]
    assert P.upsert_silver_customers(spark, wh, batch, dt.datetime(2021, 1, 1), ids_per_part=10) == 3
    merged = wh.read("silver", "crm_cust_info")
    assert _same(merged.drop("dwh_create_date"), silver_crm_cust_info(first.union(batch)).drop("dwh_create_date"))
    assert {r.cst_id for r in merged.where("year(dwh_create_date) = 2021").collect()} == {1, 3, 5}
    state = wh.current()
    if laid_out:  # the range of ids without a change was not written again
        assert far and set(far) <= set(state["silver", "crm_cust_info"])
    assert P.upsert_silver_customers(spark, wh, batch, dt.datetime(2022, 1, 1), ids_per_part=10) == 0
    assert wh.current() == state


def test_upsert_in_two_batches_equals_full_clean(spark):
    raw = read_bronze(spark, SMALL).crm_cust_info
    later = F.col("cst_create_date") >= F.lit("2022-01-01")
    wh = _customer_warehouse(spark, raw.filter(~later | F.col("cst_create_date").isNull()))
    P.upsert_silver_customers(spark, wh, raw.filter(later))
    full = silver_crm_cust_info(raw).drop("dwh_create_date")
    assert _same(wh.read("silver", "crm_cust_info").drop("dwh_create_date"), full)


@pytest.mark.parametrize("laid_out", [False, True])
def test_a_month_of_sales_is_replaced_alone(spark, laid_out):
    def lines(*rows):  # made-up sales lines: order number and date
        return spark.createDataFrame([(n, "P", 1, day, day, day, 10, 1, 10.0) for n, day in rows], BRONZE["crm_sales_details"])

    first = lines(("a", 20230531), ("a", 20230531), ("b", 20230601), ("b", 20230601), ("c", 20230701), ("d", None))
    wh = Warehouse(spark, _fresh_root() + "/wh", register=False)
    parts = {"crm_sales_details": P.sales_part()} if laid_out else None
    wh.publish("silver", {"crm_sales_details": silver_crm_sales_details(first, dt.datetime(2020, 1, 1))}, parts=parts)
    june = dt.date(2023, 6, 15)
    for wrong in (("x", 20230701), ("x", None)):
        before = wh.current()
        with pytest.raises(ValueError, match="2023-06"):
            P.replace_sales_month(wh, june, lines(("b", 20230630), wrong))
        assert wh.current() == before
    for _ in range(2):
        P.replace_sales_month(wh, june, lines(("b", 20230601), ("e", 20230630)), dt.datetime(2021, 1, 1))
        got = sorted((r.sls_ord_num, r.dwh_create_date.year) for r in wh.read("silver", "crm_sales_details").collect())
        assert got == [("a", 2020), ("a", 2020), ("b", 2021), ("c", 2020), ("d", 2020), ("e", 2021)]
    P.replace_sales_month(wh, june, lines())
    assert wh.read("silver", "crm_sales_details").count() == 4


def test_refresh_leaves_an_audit_row_for_the_run(spark):
    root = _fresh_root()
    wh = Warehouse(spark, root + "/wh", register=False)
    with pytest.raises(Exception):
        P.warehouse_refresh(spark, root + "/no-feeds", wh, AS_OF)
    run = wh.audit().where("layer is null").collect()
    assert [(r.status, r.table_name) for r in run] == [("failed", None)] and run[0].error.startswith("bronze")
