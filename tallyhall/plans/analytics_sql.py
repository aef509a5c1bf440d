"""Independent DuckDB statements of the analytics queries, written over the
star schema of :mod:`tallyhall.plans.gold_sql`. Ties in top-k queries are
broken as the Spark plans break them (group keys ascending, NULLs first)."""

from tallyhall.plans.gold_sql import over_star

DISTINCT_COUNTRIES_SQL = over_star("SELECT DISTINCT country FROM dim_customers")

PRODUCT_HIERARCHY_SQL = over_star(
    "SELECT DISTINCT category, subcategory, product_name FROM dim_products "
    "ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST"
)

ORDER_DATE_RANGE_SQL = over_star(
    "SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date, "
    "CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_range_years FROM fact_sales"
)

CUSTOMER_AGE_BOUNDS_SQL = over_star(
    "SELECT min(birthdate) AS oldest_birthdate, CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age, "
    "max(birthdate) AS youngest_birthdate, CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age "
    "FROM dim_customers"
)

KEY_METRICS_SQL = over_star(
    """
    SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
    UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
    UNION ALL SELECT 'Average Price', CAST(sum(sales_amount) // count(sales_amount) AS BIGINT) FROM fact_sales
    UNION ALL SELECT 'Total Orders', count(DISTINCT order_num) FROM fact_sales
    UNION ALL SELECT 'Total Products', count(product_id) FROM dim_products
    UNION ALL SELECT 'Total Customers', count(customer_id) FROM dim_customers
    """
)

FACT_MEASURES_SQL = over_star(
    """
    SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum(sales_amount) // count(sales_amount) AS BIGINT) AS avg_selling_price,
           count(order_num) AS total_order_lines, count(DISTINCT order_num) AS total_orders,
           count(DISTINCT customer_key) AS ordering_customers
    FROM fact_sales
    """
)

CUSTOMERS_BY_COUNTRY_SQL = over_star(
    "SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country ORDER BY total_customers DESC"
)

CUSTOMERS_BY_GENDER_SQL = over_star(
    "SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender ORDER BY total_customers DESC"
)

PRODUCTS_BY_CATEGORY_SQL = over_star(
    "SELECT category, count(product_key) AS total_products FROM dim_products GROUP BY category "
    "ORDER BY total_products DESC"
)

AVG_COST_BY_CATEGORY_SQL = over_star(
    "SELECT category, CAST(sum(cost) // count(cost) AS BIGINT) AS avg_cost FROM dim_products GROUP BY category "
    "ORDER BY avg_cost DESC NULLS LAST"
)

REVENUE_BY_CATEGORY_SQL = over_star(
    "SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue "
    "FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key "
    "GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST"
)

REVENUE_BY_CUSTOMER_SQL = over_star(
    "SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM fact_sales "
    "GROUP BY customer_key ORDER BY total_revenue DESC NULLS LAST"
)

ITEMS_BY_COUNTRY_SQL = over_star(
    "SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items "
    "FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key "
    "GROUP BY c.country ORDER BY total_sold_items DESC NULLS LAST"
)


def _over_time(keys: str, names: str) -> str:
    return over_star(
        f"SELECT {keys}, CAST(sum(sales_amount) AS BIGINT) AS total_sales, "
        "count(DISTINCT customer_key) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity "
        f"FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL ORDER BY {names}"
    )


SALES_BY_YEAR_SQL = _over_time("CAST(year(order_date) AS INTEGER) AS order_year", "order_year")
SALES_BY_MONTH_OF_YEAR_SQL = _over_time("CAST(month(order_date) AS INTEGER) AS order_month", "order_month")
SALES_BY_YEAR_MONTH_SQL = _over_time(
    "CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month",
    "order_year, order_month",
)
SALES_BY_MONTH_START_SQL = _over_time("CAST(date_trunc('month', order_date) AS DATE) AS order_date", "order_date")
SALES_BY_MONTH_LABEL_SQL = _over_time("strftime(order_date, '%Y-%b') AS order_date", "order_date")

RUNNING_MONTHLY_SALES_SQL = over_star(
    """
    SELECT sales_month, monthly_total_sales,
           CAST(sum(monthly_total_sales) OVER (ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS BIGINT) AS running_total_sales
    FROM (
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
               CAST(sum(sales_amount) AS BIGINT) AS monthly_total_sales
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
    ) m
    ORDER BY sales_month
    """
)

RUNNING_SALES_AND_PRICE_SQL = over_star(
    """
    SELECT order_date, total_sales,
           CAST(sum(total_sales) OVER w AS BIGINT) AS running_total_sales,
           avg_price,
           CAST(sum(avg_price) OVER w // count(avg_price) OVER w AS BIGINT) AS moving_avg_price
    FROM (
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
               CAST(sum(sales_amount) AS BIGINT) AS total_sales,
               CAST(sum(price) // count(price) AS BIGINT) AS avg_price
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
    ) m
    WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ORDER BY order_date
    """
)

PRODUCT_YEARLY_PERFORMANCE_SQL = over_star(
    """
    SELECT order_year, product_name, current_sales, avg_sales,
           current_sales - avg_sales AS diff_avg,
           CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
                WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS flag,
           previous_year_sales,
           current_sales - previous_year_sales AS diff_previous_year
    FROM (
        SELECT order_year, product_name, current_sales,
               CAST(sum(current_sales) OVER (PARTITION BY product_name)
                    // count(current_sales) OVER (PARTITION BY product_name) AS BIGINT) AS avg_sales,
               lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year_sales
        FROM (
            SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
                   CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
            WHERE f.order_date IS NOT NULL
            GROUP BY 1, 2
        ) y
    ) w
    ORDER BY product_name NULLS FIRST, order_year
    """
)

CATEGORY_SHARE_SQL = over_star(
    """
    SELECT category, total_sales, overall_sales,
           (q + CASE WHEN 2 * abs(num - q * overall_sales) >= abs(overall_sales)
                     THEN sign(num) * sign(overall_sales) ELSE 0 END) / 100.0 AS percentage
    FROM (
        SELECT category, total_sales, overall_sales, num, num // nullif(overall_sales, 0) AS q
        FROM (
            SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales,
                   CAST(total_sales AS BIGINT) * 10000 AS num
            FROM (
                SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
                FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
                GROUP BY p.category
            ) c
        ) t
    ) r
    ORDER BY total_sales DESC NULLS LAST
    """
)

_PRODUCT_REVENUE = (
    "SELECT p.product_id, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue "
    "FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2 "
)

TOP_PRODUCTS_SQL = over_star(
    _PRODUCT_REVENUE + "ORDER BY total_revenue DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST LIMIT 5"
)

BOTTOM_PRODUCTS_SQL = over_star(
    _PRODUCT_REVENUE + "ORDER BY total_revenue ASC NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST LIMIT 5"
)

RANKED_PRODUCTS_SQL = over_star(
    """
    SELECT * FROM (
        SELECT product_name, total_revenue,
               CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST)
                    AS INTEGER) AS rank_products
        FROM (
            SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1
        ) g
    ) r WHERE rank_products <= 5 ORDER BY rank_products
    """
)

TOP_CUSTOMERS_SQL = over_star(
    """
    SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    GROUP BY 1, 2, 3
    ORDER BY total_revenue DESC NULLS LAST, customer_key NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST
    LIMIT 10
    """
)

FEWEST_ORDERS_CUSTOMERS_SQL = over_star(
    """
    SELECT c.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_num) AS total_orders
    FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    GROUP BY 1, 2, 3
    ORDER BY total_orders ASC, customer_key NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST
    LIMIT 3
    """
)
