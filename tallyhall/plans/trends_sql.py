"""Independent DuckDB statements of the subtotals, unusual months and waiting times."""

from tallyhall.plans.gold_sql import over_star

SALES_CUBE_SQL = over_star(
    """
    SELECT category, country, order_year, grouping(category) = 1 AS all_categories, grouping(country) = 1 AS all_countries,
           grouping(order_year) = 1 AS all_years, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_num) AS total_orders,
           count(DISTINCT customer_key) AS total_customers
    FROM (SELECT f.*, p.category, c.country, CAST(year(order_date) AS INTEGER) AS order_year FROM fact_sales f
          LEFT JOIN dim_products p ON f.product_key = p.product_key LEFT JOIN dim_customers c ON f.customer_key = c.customer_key) l
    GROUP BY CUBE (category, country, order_year)
    """
)

UNUSUAL_SALES_MONTHS_SQL = over_star(
    """
    SELECT category, order_month, total_sales, expected_sales, deviation,
           abs(deviation) / nullif(1.4826 * median(abs(deviation)) OVER (PARTITION BY category), 0) AS score,
           coalesce(abs(deviation) > 3.5 * 1.4826 * nullif(median(abs(deviation)) OVER (PARTITION BY category), 0), false) AS unusual
    FROM (SELECT *, total_sales / nullif(expected_sales, 0) - 1 AS deviation FROM
     (SELECT *, season * median(total_sales / nullif(season, 0)) OVER (PARTITION BY category, year(order_month)) AS expected_sales FROM
      (SELECT *, median(share) OVER (PARTITION BY category, month(order_month)) AS season FROM
       (SELECT *, total_sales / nullif(median(total_sales) OVER (PARTITION BY category, year(order_month)), 0) AS share FROM
        (SELECT g.category, g.order_month, CAST(coalesce(sum(s.sales_amount), 0) AS BIGINT) AS total_sales
         FROM (SELECT category, CAST(unnest(generate_series((SELECT date_trunc('month', min(order_date)) FROM fact_sales),
                     (SELECT date_trunc('month', max(order_date)) FROM fact_sales), INTERVAL 1 MONTH)) AS DATE) AS order_month
               FROM (SELECT DISTINCT category FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE order_date IS NOT NULL) k) g
         LEFT JOIN (SELECT f.*, p.category FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key) s
           ON g.category IS NOT DISTINCT FROM s.category AND date_trunc('month', s.order_date) = g.order_month
         GROUP BY 1, 2) a) b) c) d) e
    """
)

TIME_TO_NEXT_PURCHASE_SQL = over_star(
    """
    SELECT country, days_since, at_risk, returned,
           product(1 - returned / at_risk) OVER (PARTITION BY country ORDER BY days_since) AS not_yet_back
    FROM (SELECT country, days_since, CAST(sum(count(*)) OVER (PARTITION BY country ORDER BY days_since DESC) AS BIGINT) AS at_risk,
                 count(*) FILTER (ended) AS returned
          FROM (SELECT c.country, n.following IS NOT NULL AS ended,
                       CAST(date_diff('day', order_date, coalesce(n.following, DATE '2025-01-01')) AS INTEGER) AS days_since
                FROM (SELECT customer_key, order_date, lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS following
                      FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales
                            WHERE customer_key IS NOT NULL AND order_date <= DATE '2025-01-01') d) n
                LEFT JOIN dim_customers c ON n.customer_key = c.customer_key) w
          GROUP BY 1, 2) l
    WHERE returned > 0
    """
)
