"""Silver layer: one cleaning plan per bronze table.

Each function is a pure, lazy ``DataFrame -> DataFrame`` transform that ends
in the declared silver schema. Only customers (newest row per id) and product
versions (end date from the next version) need rows of one key together and so
shuffle; the other four are single projections.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhall.operators import cleanse as C
from tallyhall.schemas import SILVER
from tallyhall.sources.tables import Bronze

# Code tables: raw code (matched trimmed and upper-cased) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}


def silver_crm_cust_info(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Newest row per non-NULL ``cst_id`` (latest create date; ties by the other
    raw columns ascending), names trimmed, marital status and gender decoded."""
    ties = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gender"]
    df = C.keep_latest(C.drop_null_keys(df, ["cst_id"]), ["cst_id"], newest="cst_create_date", tiebreak=ties)
    df = C.trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = C.decode(C.decode(df, "cst_material_status", MARITAL_STATUS), "cst_gender", CRM_GENDER)
    df = df.withColumnsRenamed({"cst_material_status": "cst_marital_status", "cst_gender": "cst_gndr"})
    return C.conform(C.stamp_load_time(df, loaded_at), SILVER["crm_cust_info"])


def silver_crm_prd_info(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Every product version with its key split into category id and product
    number, cost defaulted to 0 and truncated, line decoded, and the end date
    derived from the next version of the same raw key (the source's end date is
    not trusted)."""
    # Versions belong to the raw key, so their dates come before the split.
    df = C.derive_validity(df, ["prd_key"], start="prd_start_dt", end="prd_end_dt", tiebreak=["prd_id"])
    df = C.split_product_key(df, "prd_key")
    df = C.decode(C.fill_missing(df, {"prd_cost": 0.0}), "prd_line", PRODUCT_LINE)
    return C.conform(C.stamp_load_time(df, loaded_at), SILVER["crm_prd_info"])


def silver_crm_sales_details(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts and prices, in one
    projection with no shuffle; no line is dropped."""
    df = C.repair_sales(C.parse_int_dates(df, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]))
    return C.conform(C.stamp_load_time(df, loaded_at), SILVER["crm_sales_details"])


def silver_erp_cust_az12(
    df: DataFrame, as_of: str | dt.date | None = None, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """ERP customers with the ``NAS`` prefix stripped, future birthdates nulled
    and gender standardised."""
    df = C.null_future_dates(C.strip_prefix(df, "cid", "NAS"), "bdate", as_of)
    return C.conform(C.stamp_load_time(C.decode(df, "gen", ERP_GENDER), loaded_at), SILVER["erp_cust_az12"])


def silver_erp_loc_a101(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP locations with hyphens removed from the id and countries standardised."""
    df = C.standardize_country(C.remove_separator(df, "cid", "-"), "cntry")
    return C.conform(C.stamp_load_time(df, loaded_at), SILVER["erp_loc_a101"])


def silver_erp_px_cat_g1v2(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Product categories copied unchanged."""
    return C.conform(C.stamp_load_time(df, loaded_at), SILVER["erp_px_cat_g1v2"])


@dataclass(frozen=True)
class Silver:
    """The six silver tables as DataFrames."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in SILVER]


def build_silver(bronze: Bronze, as_of: str | dt.date | None = None, loaded_at: dt.datetime | None = None) -> Silver:
    """All six silver plans, every row stamped with the same load time."""
    loaded_at = loaded_at or dt.datetime.now()
    return Silver(
        crm_cust_info=silver_crm_cust_info(bronze.crm_cust_info, loaded_at),
        crm_prd_info=silver_crm_prd_info(bronze.crm_prd_info, loaded_at),
        crm_sales_details=silver_crm_sales_details(bronze.crm_sales_details, loaded_at),
        erp_cust_az12=silver_erp_cust_az12(bronze.erp_cust_az12, as_of, loaded_at),
        erp_loc_a101=silver_erp_loc_a101(bronze.erp_loc_a101, loaded_at),
        erp_px_cat_g1v2=silver_erp_px_cat_g1v2(bronze.erp_px_cat_g1v2, loaded_at),
    )
