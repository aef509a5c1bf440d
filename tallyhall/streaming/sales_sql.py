"""Independent DuckDB statements of the final result of the monthly-sales
stream: the same totals computed in one batch over all lines."""

from tallyhall.plans.silver_sql import SILVER_CTES

MONTHLY_SALES_SQL = f"""
WITH {SILVER_CTES}
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       count(*) AS order_lines
FROM silver_crm_sales_details
WHERE sls_order_dt IS NOT NULL
GROUP BY 1
"""
