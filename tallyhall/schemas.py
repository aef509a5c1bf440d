"""Declared table schemas of the warehouse.

Bronze tables are typed, uncleaned copies of the six source feeds. Silver tables
are the cleaned versions, each stamped with ``dwh_create_date``. Gold holds the
star schema. Schemas are fixed up front and never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, F, D, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.FloatType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Bronze: the feeds as delivered, bound by position.
BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_material_status", S), ("cst_gender", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", F), ("prd_line", S),
        ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", F),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Which source system each feed comes from; feeds live under source_<system>/.
FEED_SYSTEM = {
    "crm_cust_info": "crm",
    "crm_prd_info": "crm",
    "crm_sales_details": "crm",
    "erp_cust_az12": "erp",
    "erp_loc_a101": "erp",
    "erp_px_cat_g1v2": "erp",
}

# File name of each feed inside its system folder.
FEED_FILE = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "cust_az12.csv",
    "erp_loc_a101": "loc_a101.csv",
    "erp_px_cat_g1v2": "px_cat_g1v2.csv",
}

LOAD_STAMP = ("dwh_create_date", TS)

# Silver: cleaned tables, each with the load timestamp last.
SILVER = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D), LOAD_STAMP,
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), LOAD_STAMP,
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), LOAD_STAMP,
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), LOAD_STAMP),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), LOAD_STAMP),
    "erp_px_cat_g1v2": _schema(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S), LOAD_STAMP,
    ),
}

# Gold: the star schema.
GOLD = {
    "dim_customers": _schema(
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
        ("last_name", S), ("country", S), ("marital_status", S), ("gender", S),
        ("birthdate", D), ("create_date", D),
    ),
    "dim_products": _schema(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S),
        ("cost", I), ("product_line", S), ("start_date", D),
    ),
    "fact_sales": _schema(
        ("order_num", S), ("product_key", L), ("customer_key", L), ("order_date", D),
        ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I),
        ("price", I),
    ),
}

FEEDS = tuple(BRONZE)
