"""Independent DuckDB statements of the star schema.

``STAR_CTES`` extends the silver rules with the two dimensions (numbered by a
plain global ``row_number``) and the fact, so every analytic statement can be
written as ``WITH <STAR_CTES> SELECT ...`` over the raw tables.
"""

from tallyhall.plans.silver_sql import SILVER_CTES

STAR_CTES = SILVER_CTES + """,
customer_rows AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(e.gen, 'n/a') END AS gender,
           e.bdate AS birthdate, c.cst_create_date AS create_date
    FROM silver_crm_cust_info c
    LEFT JOIN silver_erp_cust_az12 e ON c.cst_key = e.cid
    LEFT JOIN silver_erp_loc_a101 l ON c.cst_key = l.cid
),
dim_customers AS (
    SELECT row_number() OVER (
               ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
                        last_name ASC NULLS FIRST, country ASC NULLS FIRST, marital_status ASC NULLS FIRST,
                        gender ASC NULLS FIRST, birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST
           ) AS customer_key, *
    FROM customer_rows
),
product_rows AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
           k.cat AS category, k.subcat AS subcategory, k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
           p.prd_start_dt AS start_date
    FROM silver_crm_prd_info p
    LEFT JOIN silver_erp_px_cat_g1v2 k ON p.cat_id = k.id
    WHERE p.prd_end_dt IS NULL
),
dim_products AS (
    SELECT row_number() OVER (
               ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST, product_id ASC NULLS FIRST,
                        product_name ASC NULLS FIRST, category_id ASC NULLS FIRST, category ASC NULLS FIRST,
                        subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST, cost ASC NULLS FIRST,
                        product_line ASC NULLS FIRST
           ) AS product_key, *
    FROM product_rows
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_num, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
           s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_crm_sales_details s
    LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
    LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""


def over_star(select: str) -> str:
    return f"WITH {STAR_CTES} {select}"


DIM_CUSTOMERS_SQL = over_star("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = over_star("SELECT * FROM dim_products")
FACT_SALES_SQL = over_star("SELECT * FROM fact_sales")
PARTS_SALES_SQL = over_star(
    "SELECT * FROM fact_sales WHERE product_key IN "
    "(SELECT product_key FROM dim_products WHERE category = 'Parts')"
)
