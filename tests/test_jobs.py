"""Jobs follow their source and read only what they need."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhall import jobs
from tests.conftest import data_dir


@pytest.fixture()
def extract(tmp_path):
    """A copy of the smallest extract that may be written to, even if the original may not."""
    copy = tmp_path / "extract"
    copy.mkdir()
    for table in Path(data_dir("sf0.001")).iterdir():
        shutil.copyfile(table, copy / table.name)
    return copy


def _as_folder(extract, name):
    """Turns a table's single file into a folder with that file in it."""
    path = extract / f"{name}.parquet"
    data = path.read_bytes()
    path.unlink()
    path.mkdir()
    (path / "part-0.parquet").write_bytes(data)
    return path


def test_appended_lines_show_in_the_next_call(spark, extract):
    sales = _as_folder(extract, "crm_sales_details")
    before = jobs.fact_measures(spark, str(extract)).first()["total_order_lines"]
    more = spark.read.parquet(str(sales)).limit(50)
    more.coalesce(1).write.mode("append").parquet(str(sales))
    assert jobs.fact_measures(spark, str(extract)).first()["total_order_lines"] >= before + 50  # a line can match several customer rows


def test_customer_jobs_do_without_sales(spark, extract):
    (extract / "crm_sales_details.parquet").unlink()
    assert jobs.distinct_countries(spark, str(extract)).count() > 1


def test_the_sales_fact_does_not_store_the_cleaned_lines_first(spark, extract):
    jobs.fact_sales(spark, str(extract))
    stored = {key[-2:] for key in jobs._PUBLISHED if key[1] == str(extract)}
    assert ("gold", "fact_sales") in stored and ("silver", "crm_sales_details") not in stored


@pytest.mark.parametrize("folder", [False, True])
def test_streams_read_files_and_folders_and_resume(spark, extract, folder):
    if folder:
        _as_folder(extract, "crm_sales_details")
    lines = spark.read.parquet(str(extract / "crm_sales_details.parquet")).count()
    for _ in range(2):
        assert jobs.stream_sales_to_silver(spark, str(extract)).count() == lines
        assert jobs.stream_monthly_sales(spark, str(extract)).agg(F.sum("order_lines")).first()[0] > 0


def test_pairs_and_cohorts_agree_with_plain_counting(spark):
    from tallyhall.plans import analytics as A

    # Made-up orders: a and b together twice, with a repeated line, an unknown product and a line without order.
    lines = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "c"), ("3", "x"), ("4", "a"), (None, "c")]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    products = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "prd_key string")
    assert [tuple(r) for r in A.products_bought_together(sales, products).collect()] == [("a", "b", 2, 3, 2, 2 * 4 / 6)]
    orders = [(1, "2024-01-31", 5), (1, "2024-02-01", None), (2, "2024-01-02", 1), (3, "2024-02-02", 7), (None, "2024-01-01", 9), (3, None, 9)]
    fact = spark.createDataFrame(orders, "customer_key long, order_date string, sales_amount int").withColumn("order_date", F.col("order_date").cast("date"))
    got = [tuple(r)[1:] for r in A.customer_cohort_retention(fact).orderBy("cohort_month", "months_since").collect()]
    assert got == [(0, 2, 2, 1.0, 6), (1, 2, 1, 0.5, 0), (0, 1, 1, 1.0, 7)]


def test_single_tables_replace_the_named_ones(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path / "warehouse")
    jobs_of = {
        "silver.crm_cust_info": jobs.silver_crm_cust_info, "silver.crm_prd_info": jobs.silver_crm_prd_info,
        "silver.crm_sales_details": jobs.silver_crm_sales_details, "silver.erp_cust_az12": jobs.silver_erp_cust_az12,
        "silver.erp_loc_a101": jobs.silver_erp_loc_a101, "silver.erp_px_cat_g1v2": jobs.silver_erp_px_cat_g1v2,
        "gold.dim_customers": jobs.dim_customers, "gold.dim_products": jobs.dim_products,
        "gold.fact_sales": jobs.fact_sales, "gold.report_customers": jobs.report_customers,
    }
    rows = {name: job(spark, folder, warehouse_root=root).count() for name, job in jobs_of.items()}
    jobs.dim_products(spark, folder, warehouse_root=root)  # a second refresh replaces the first one's rows
    assert all(rows.values()) and {name: spark.table(name).count() for name in jobs_of} == rows
    # The profile counts what is there, without loading anything.
    profile = jobs.table_profile(spark, "no such folder", warehouse_root=root).collect()
    assert {f"{r.layer}.{r.table_name}": r.row_count for r in profile} == rows
