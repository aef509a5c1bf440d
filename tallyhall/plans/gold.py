"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys from :func:`dense_key`, which numbers rows
in a global order without a single-task window. The fact swaps business keys
for surrogate keys with two lookups. Adaptive execution broadcasts a lookup that
turns out small; otherwise it splits the hot keys of the shuffle join (one
product carries a tenth of all lines, unmatched lines share a NULL key).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.keys import dense_key
from tallyhall.plans.silver import Silver

CUSTOMER_ORDER = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
PRODUCT_ORDER = [
    "start_date", "product_number", "product_id", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line",
]


def prefer_source(primary: Column, fallback: Column, missing: str = "n/a") -> Column:
    """``primary`` unless it is ``missing`` or NULL; then ``fallback``; then ``missing``."""
    return F.when(primary != F.lit(missing), primary).otherwise(F.coalesce(fallback, F.lit(missing)))


def current_versions(df: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Keeps only open-ended versions."""
    return df.filter(F.col(end).isNull())


def customer_rows(cust: DataFrame, erp_cust: DataFrame, erp_loc: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP details and locations on the cleaned
    customer number; a repeated ERP id multiplies rows."""
    details = erp_cust.select(F.col("cid").alias("_az_cid"), "bdate", "gen")
    places = erp_loc.select(F.col("cid").alias("_loc_cid"), "cntry")
    # Customers without a number match nothing; joined, they would all meet in one task.
    numbered, others = cust.where("cst_key is not null"), cust.where("cst_key is null")
    joined = numbered.join(details, F.col("cst_key") == F.col("_az_cid"), "left").join(
        places, F.col("cst_key") == F.col("_loc_cid"), "left"
    )
    joined = joined.unionByName(others, allowMissingColumns=True)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(cust: DataFrame, erp_cust: DataFrame, erp_loc: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N by customer id, then the other columns."""
    return dense_key(customer_rows(cust, erp_cust, erp_loc), CUSTOMER_ORDER, "customer_key")


def product_rows(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Current product versions with their category; a repeated category id
    multiplies rows, a missing one leaves the category fields NULL."""
    cats = cat.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = current_versions(prd).join(cats, F.col("cat_id") == F.col("_cat_id"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension keyed 1..N by start date, product number, then the rest."""
    return dense_key(product_rows(prd, cat), PRODUCT_ORDER, "product_key")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with product and customer surrogate keys. Every line takes
    the current product row; a line matching k dimension rows appears k times
    and an unmatched line once with a NULL key."""
    product_map = products.select(F.col("product_number").alias("_pn"), "product_key")
    customer_map = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    keyed = sales.join(product_map, F.col("sls_prd_key") == F.col("_pn"), "left")
    keyed = keyed.join(customer_map, F.col("sls_cust_id") == F.col("_cid"), "left")
    return keyed.select(
        F.col("sls_ord_num").alias("order_num"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def sales_in_category(f: DataFrame, p: DataFrame, category: str = "Components") -> DataFrame:
    """Fact rows whose product is in ``category`` (exact match), never
    multiplied by the dimension."""
    keys = p.filter(F.col("category") == F.lit(category)).select(F.col("product_key").alias("_pk")).distinct()
    return f.join(keys, F.col("product_key") == F.col("_pk"), "left_semi")


@dataclass(frozen=True)
class Gold:
    """The star schema as DataFrames."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [("dim_customers", self.dim_customers), ("dim_products", self.dim_products), ("fact_sales", self.fact_sales)]


def build_gold(silver: Silver) -> Gold:
    """Dimensions (materialised by their key assignment) and the fact over them."""
    customers = dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101)
    products = dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2)
    return Gold(customers, products, fact_sales(silver.crm_sales_details, products, customers))
