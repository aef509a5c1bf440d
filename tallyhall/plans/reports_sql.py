"""Independent DuckDB statements of segmentation and the KPI reports, over
the star schema of :mod:`tallyhall.plans.gold_sql`; reporting date 2025-01-01."""

from tallyhall.plans.gold_sql import over_star

PRODUCT_COST_SEGMENTS_SQL = over_star(
    """
    SELECT CASE WHEN cost <= 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500'
                WHEN cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS segment,
           count(*) AS total_products
    FROM dim_products GROUP BY 1 ORDER BY total_products DESC
    """
)

_LIFETIMES = """
    SELECT customer_key,
           CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS segment
    FROM (
        SELECT customer_key, sum(sales_amount) AS total_sales,
               12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date))
                   AS lifespan
        FROM fact_sales GROUP BY customer_key
    ) g
"""

CUSTOMER_TYPE_COUNTS_SQL = over_star(
    f"SELECT segment AS customer_type, count(*) AS total_customers FROM ({_LIFETIMES}) s GROUP BY 1"
)

CUSTOMER_SEGMENT_COUNTS_SQL = over_star(
    f"SELECT segment AS customer_segment, count(customer_key) AS total_customers FROM ({_LIFETIMES}) s GROUP BY 1"
)

REPORT_CUSTOMERS_BODY = """
report_customers AS (
    SELECT customer_key, customer_number,
           coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
           age,
           CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
                WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
                ELSE '50 or Above' END AS age_group,
           CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
           CAST(12 * (2025 - year(last_order)) + 1 - month(last_order) AS INTEGER) AS recency,
           total_orders, total_sales, total_products, total_quantity, lifespan,
           CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_value,
           CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_spend
    FROM (
        SELECT c.customer_key, c.customer_number, c.first_name, c.last_name,
               CAST(2025 - year(max(c.birthdate)) AS INTEGER) AS age,
               count(DISTINCT f.order_num) AS total_orders,
               CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
               CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
               count(DISTINCT f.product_key) AS total_products,
               max(f.order_date) AS last_order,
               CAST(12 * (year(max(f.order_date)) - year(min(f.order_date)))
                    + month(max(f.order_date)) - month(min(f.order_date)) AS INTEGER) AS lifespan
        FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        WHERE f.order_date IS NOT NULL
        GROUP BY c.customer_key, c.customer_number, c.first_name, c.last_name
    ) a
)
"""

REPORT_CUSTOMERS_SQL = over_star(f", {REPORT_CUSTOMERS_BODY} SELECT * FROM report_customers")

REPORT_PRODUCTS_BODY = """
report_products AS (
    SELECT product_key, product_id, product_name, category, subcategory, total_sales, total_orders,
           total_quantity, total_customers, lifespan,
           CAST(12 * (2025 - year(last_order)) + 1 - month(last_order) AS INTEGER) AS recency,
           CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_revenue,
           CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT)
               AS avg_monthly_revenue
    FROM (
        SELECT f.product_key, p.product_id, p.product_name, p.category, p.subcategory,
               CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
               count(DISTINCT f.order_num) AS total_orders,
               CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
               count(DISTINCT f.customer_key) AS total_customers,
               max(f.order_date) AS last_order,
               CAST(12 * (year(max(f.order_date)) - year(min(f.order_date)))
                    + month(max(f.order_date)) - month(min(f.order_date)) AS INTEGER) AS lifespan
        FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
        GROUP BY 1, 2, 3, 4, 5
    ) a
)
"""

REPORT_PRODUCTS_SQL = over_star(f", {REPORT_PRODUCTS_BODY} SELECT * FROM report_products")

PRODUCT_REVENUE_SEGMENTS_SQL = over_star(
    f""", {REPORT_PRODUCTS_BODY}
    SELECT r.product_key, r.product_name, r.total_sales, p.cost,
           CASE WHEN r.total_sales > 50000 THEN 'High-Performer'
                WHEN r.total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment
    FROM report_products r LEFT JOIN dim_products p ON r.product_key = p.product_key
    """
)

CUSTOMER_REPORT_BY_SEGMENT_SQL = over_star(
    f""", {REPORT_CUSTOMERS_BODY}
    SELECT customer_segment, age_group, count(customer_key) AS customers,
           CAST(sum(total_sales) AS BIGINT) AS total_sales, CAST(sum(total_orders) AS BIGINT) AS total_orders,
           CAST(CASE WHEN sum(total_orders) = 0 THEN 0 ELSE sum(total_sales) // sum(total_orders) END AS BIGINT)
               AS avg_order_value
    FROM report_customers GROUP BY 1, 2
    """
)
