"""Independent DuckDB statements of the data-quality checks, previews and
profiles, over the raw tables registered as views under their own names;
reporting date 2025-01-01."""

from tallyhall.plans.gold_sql import STAR_CTES, over_star
from tallyhall.plans.silver_sql import SILVER_CTES
from tallyhall.schemas import GOLD


def over_silver(select: str) -> str:
    return f"WITH {SILVER_CTES} {select}"


CHECK_PRIMARY_KEYS_SQL = """
SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, count(*) AS row_count
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', prd_id, count(*)
FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""


def _whitespace(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, count(*) AS row_count "
        f"FROM {table} WHERE {col} <> trim({col}) GROUP BY {col}"
    )


CHECK_WHITESPACE_SQL = "\nUNION ALL\n".join(
    _whitespace(t, c)
    for t, c in [
        ("crm_cust_info", "cst_key"),
        ("crm_cust_info", "cst_firstname"),
        ("crm_prd_info", "prd_nm"),
        ("crm_sales_details", "sls_ord_num"),
        ("erp_px_cat_g1v2", "cat"),
        ("erp_px_cat_g1v2", "subcat"),
        ("erp_px_cat_g1v2", "maintenance"),
    ]
)

PROFILE_DOMAINS_SQL = over_silver(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
        f"FROM silver_{t} GROUP BY {c}"
        for t, c in [
            ("crm_cust_info", "cst_marital_status"),
            ("crm_cust_info", "cst_gndr"),
            ("crm_prd_info", "prd_line"),
            ("erp_cust_az12", "gen"),
            ("erp_loc_a101", "cntry"),
            ("erp_px_cat_g1v2", "maintenance"),
        ]
    )
)

CHECK_PRODUCT_COST_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

CHECK_PRODUCT_VALIDITY_SQL = over_silver(
    """
    SELECT 'bronze' AS layer, prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date,
           CAST(prd_end_dt AS DATE) AS end_date
    FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
    UNION ALL
    SELECT 'silver', prd_id, prd_key, prd_start_dt, prd_end_dt
    FROM silver_crm_prd_info WHERE prd_end_dt < prd_start_dt
    """
)

CHECK_INT_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, nullif({c}, 0) AS value, count(*) AS row_count FROM crm_sales_details "
    f"WHERE {c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} > 20500101 OR {c} < 19000101 GROUP BY 2"
    for c in ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
)

CHECK_DATE_ORDER_SQL = over_silver(
    "SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_crm_sales_details "
    "WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)

CHECK_SALES_CONSISTENCY_SQL = over_silver(
    """
    SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_crm_sales_details
    WHERE sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price
       OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
       OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
    ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
    """
)

CHECK_BIRTHDATE_RANGE_SQL = over_silver(
    "SELECT DISTINCT bdate FROM silver_erp_cust_az12 "
    "WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'"
)

CHECK_SALES_CUSTOMER_FK_SQL = over_silver(
    "SELECT * FROM crm_sales_details s WHERE sls_cust_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c WHERE c.cst_id = s.sls_cust_id)"
)

CHECK_UNIQUE_KEYS_GOLD_SQL = over_star(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
        f"count(*) AS duplicate_count FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in [
            ("dim_customers", "customer_key"),
            ("dim_customers", "customer_id"),
            ("dim_products", "product_key"),
            ("dim_products", "product_number"),
        ]
    )
)

CHECK_STAR_INTEGRITY_SQL = over_star(
    """
    SELECT f.* FROM fact_sales f
    WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
       OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
    """
)

PREVIEW_STANDARDIZATION_SQL = """
SELECT DISTINCT 'gen' AS column_name, gen AS raw_value,
       CASE WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS cleaned_value
FROM erp_cust_az12
UNION ALL
SELECT DISTINCT 'cntry', cntry,
       CASE WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a' ELSE trim(cntry) END
FROM erp_loc_a101
"""

PREVIEW_SALES_REPAIR_SQL = """
SELECT DISTINCT sls_sales AS old_sales, sls_quantity AS quantity, sls_price AS old_price,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR CAST(sls_sales AS DOUBLE) <> CAST(sls_quantity AS DOUBLE) * abs(CAST(sls_price AS DOUBLE))
            THEN CAST(trunc(CAST(sls_quantity AS DOUBLE) * abs(CAST(sls_price AS DOUBLE))) AS INTEGER)
            ELSE sls_sales END AS new_sales,
       CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
            ELSE CAST(trunc(sls_price) AS INTEGER) END AS new_price
FROM crm_sales_details
WHERE CAST(sls_sales AS DOUBLE) <> CAST(sls_quantity AS DOUBLE) * CAST(sls_price AS DOUBLE)
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
"""

PREVIEW_VALIDITY_SQL = """
SELECT * FROM (
    SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS prd_start_dt, CAST(prd_end_dt AS DATE) AS prd_end_dt,
           CAST(lead(prd_start_dt) OVER (
               PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST
           ) AS DATE) - 1 AS derived_end_dt
    FROM crm_prd_info
) v
WHERE prd_key IN ('GR-BT-BT-W750-BL', 'AP-CP-CP-C4838-62')
"""


def _match_summary(source: str) -> str:
    return f"""
    SELECT '{source}' AS source,
           (SELECT count(*) FROM silver_crm_cust_info) AS crm_customers,
           (SELECT count(*) FROM silver_crm_cust_info c
             WHERE EXISTS (SELECT 1 FROM silver_{source} e WHERE e.cid = c.cst_key)) AS matched,
           (SELECT count(*) FROM silver_crm_cust_info c
             WHERE NOT EXISTS (SELECT 1 FROM silver_{source} e WHERE e.cid = c.cst_key)) AS missing,
           (SELECT count(*) FROM silver_crm_cust_info c
             WHERE (SELECT count(*) FROM silver_{source} e WHERE e.cid = c.cst_key) >= 2) AS multiple,
           (SELECT count(DISTINCT cid) FROM silver_{source} e
             WHERE cid IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c WHERE c.cst_key = e.cid)) AS orphans
    """


SOURCE_MATCH_SUMMARY_SQL = over_silver(
    _match_summary("erp_cust_az12") + " UNION ALL " + _match_summary("erp_loc_a101")
)

DIM_CUSTOMERS_NULL_PROFILE_SQL = over_star(
    "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS ordinal, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count(*) - count({f.name}) AS null_count, count(*) AS row_count FROM dim_customers"
        for i, f in enumerate(GOLD["dim_customers"].fields)
    )
)

# The checks counted by the quality suite, in the order it runs them.
SUITE_CHECKS_SQL = {
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_whitespace": CHECK_WHITESPACE_SQL,
    "check_product_cost": CHECK_PRODUCT_COST_SQL,
    "check_product_validity": CHECK_PRODUCT_VALIDITY_SQL,
    "check_int_dates": CHECK_INT_DATES_SQL,
    "check_date_order": CHECK_DATE_ORDER_SQL,
    "check_sales_consistency": CHECK_SALES_CONSISTENCY_SQL,
    "check_birthdate_range": CHECK_BIRTHDATE_RANGE_SQL,
    "check_sales_customer_fk": CHECK_SALES_CUSTOMER_FK_SQL,
    "check_unique_keys_gold": CHECK_UNIQUE_KEYS_GOLD_SQL,
    "check_star_integrity": CHECK_STAR_INTEGRITY_SQL,
}

QUALITY_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, n AS rows_found, n = 0 AS passed FROM (SELECT count(*) AS n FROM ({sql}) q) c"
    for name, sql in SUITE_CHECKS_SQL.items()
)

RECONCILE_SALES_LAYERS_SQL = f"""
    WITH {STAR_CTES},
    matches AS (
        SELECT year(s.sls_order_dt) AS order_year, s.sls_sales,
               greatest(1, (SELECT count(*) FROM dim_products p WHERE p.product_number = s.sls_prd_key))
               * greatest(1, (SELECT count(*) FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)) AS times
        FROM silver_crm_sales_details s
    ),
    source AS (
        SELECT year(CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                    THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END) AS order_year, coalesce(sum(sls_sales), 0) AS raw_sales
        FROM crm_sales_details GROUP BY 1
    ),
    layers AS (
        SELECT order_year, count(*) AS source_lines, sum(times) AS gold_lines, count(*) FILTER (times > 1) AS multiplied_lines,
               coalesce(sum(sls_sales), 0) AS silver_sales, coalesce(sum(sls_sales * times), 0) AS gold_sales
        FROM matches GROUP BY 1
    )
    SELECT CAST(l.order_year AS INTEGER) AS order_year, source_lines, CAST(gold_lines AS BIGINT) AS gold_lines, multiplied_lines,
           CAST(raw_sales AS BIGINT) AS raw_sales, CAST(silver_sales AS BIGINT) AS silver_sales, CAST(gold_sales AS BIGINT) AS gold_sales,
           CAST(silver_sales - raw_sales AS BIGINT) AS repair_effect, CAST(gold_sales - silver_sales AS BIGINT) AS join_effect
    FROM layers l JOIN source s ON l.order_year IS NOT DISTINCT FROM s.order_year
"""
