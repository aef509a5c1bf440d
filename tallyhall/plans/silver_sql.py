"""Independent DuckDB statements of the silver cleaning rules.

Used by the test suite to check the Spark plans against an independent
statement of the same rules, over the raw tables registered as views under
their own names. The load timestamp is left out, since it differs per run.
The reporting date is 2025-01-01.
"""

SILVER_CTES = """
silver_crm_cust_info AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname) AS cst_firstname,
           trim(cst_lastname) AS cst_lastname,
           CASE upper(trim(cst_material_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
               AS cst_marital_status,
           CASE upper(trim(cst_gender)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
           cst_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                     cst_lastname ASC NULLS FIRST, cst_material_status ASC NULLS FIRST, cst_gender ASC NULLS FIRST
        ) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ) ranked
    WHERE rn = 1
),
silver_crm_prd_info AS (
    SELECT prd_id,
           replace(substring(raw_key, 1, 5), '-', '_') AS cat_id,
           substring(raw_key, 7) AS prd_key,
           prd_nm,
           CAST(trunc(coalesce(prd_cost, 0)) AS INTEGER) AS prd_cost,
           CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
                WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
           CAST(prd_start_dt AS DATE) AS prd_start_dt,
           CAST(lead(prd_start_dt) OVER (
               PARTITION BY raw_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST
           ) AS DATE) - 1 AS prd_end_dt
    FROM (SELECT *, prd_key AS raw_key FROM crm_prd_info) src
),
silver_crm_sales_details AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR CAST(sls_sales AS DOUBLE) <> CAST(sls_quantity AS DOUBLE) * abs(CAST(sls_price AS DOUBLE))
                THEN CAST(trunc(CAST(sls_quantity AS DOUBLE) * abs(CAST(sls_price AS DOUBLE))) AS INTEGER)
                ELSE sls_sales END AS sls_sales,
           sls_quantity,
           CASE WHEN sls_price IS NULL OR sls_price <= 0
                THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
                ELSE CAST(trunc(sls_price) AS INTEGER) END AS sls_price
    FROM crm_sales_details
),
silver_erp_cust_az12 AS (
    SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
           CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
           CASE WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male'
                WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS gen
    FROM erp_cust_az12
),
silver_erp_loc_a101 AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
                WHEN upper(trim(cntry)) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
                WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
                ELSE trim(cntry) END AS cntry
    FROM erp_loc_a101
),
silver_erp_px_cat_g1v2 AS (
    SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
)
"""


def silver_table_sql(name: str) -> str:
    """The cleaned rows of one silver table, without the load timestamp."""
    return f"WITH {SILVER_CTES} SELECT * FROM silver_{name}"
