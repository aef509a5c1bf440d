"""Exploration, measures, trends, rankings and window analytics over the star.

Arguments are the gold relations: ``f`` the sales fact, ``p`` the product
dimension, ``c`` the customer dimension.

Scale notes. Every query that needs dimension attributes first aggregates the
fact by the surrogate key (partial aggregation runs map-side, so the line-level
fact is never shuffled, and a hot key such as the NULL key of unmatched lines
collapses to one partial row per task) and only then joins the much smaller
per-key result to the dimension. This is valid because surrogate keys are
unique in their dimension. Windows without a partition run only over
aggregated rows (one per month, category or top-k candidate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.exprs import as_date, iavg, idiv, months, years


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def dated(f: DataFrame) -> DataFrame:
    return f.filter(F.col("order_date").isNotNull())


def revenue_per_product(f: DataFrame) -> DataFrame:
    """``product_key, total_revenue`` over all lines (NULL key included)."""
    return f.groupBy("product_key").agg(F.sum("sales_amount").alias("total_revenue"))


def with_products(per_key: DataFrame, p: DataFrame, cols: list[str]) -> DataFrame:
    """Left-joins a per-product-key aggregate to product attributes."""
    attrs = p.select(F.col("product_key").alias("_pk"), *cols)
    return per_key.join(attrs, F.col("product_key") == F.col("_pk"), "left").drop("_pk")


def with_customers(per_key: DataFrame, c: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Joins a per-customer-key aggregate to customer attributes."""
    attrs = c.select(F.col("customer_key").alias("_ck"), *cols)
    return per_key.join(attrs, F.col("customer_key") == F.col("_ck"), how).drop("_ck")


# --- Exploration -----------------------------------------------------------


def distinct_countries(c: DataFrame) -> DataFrame:
    """Distinct customer countries, NULL as one value."""
    return c.select("country").distinct()


def product_hierarchy(p: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product_name), sorted by all three."""
    cols = ["category", "subcategory", "product_name"]
    return p.select(*cols).distinct().orderBy(*[_asc(x) for x in cols])


def order_date_range(f: DataFrame) -> DataFrame:
    """First and last order date and the year boundaries between them."""
    first, last = F.min("order_date"), F.max("order_date")
    return f.agg(
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        years(first, last).cast("int").alias("order_range_years"),
    )


def customer_age_bounds(c: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Oldest and youngest birthdates with ages in calendar years at ``as_of``."""
    ref = as_date(as_of)
    b = c.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    return b.select(
        "oldest_birthdate",
        years("oldest_birthdate", ref).cast("int").alias("oldest_age"),
        "youngest_birthdate",
        years("youngest_birthdate", ref).cast("int").alias("youngest_age"),
    )


# --- Measures --------------------------------------------------------------


def fact_measures(f: DataFrame) -> DataFrame:
    """One row of fact totals. Lines are summed per order first, and customers
    counted from their own column, so that no line is copied for the two
    distinct counts."""
    orders = f.groupBy("order_num").agg(
        F.sum("sales_amount").alias("sales"),
        F.count("sales_amount").alias("priced"),
        F.sum("quantity").alias("items"),
        F.count("order_num").alias("lines"),
    )
    customers = f.select("customer_key").distinct().agg(F.count("customer_key"))
    totals = orders.agg(
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum("items").cast("long").alias("total_quantity"),
        idiv(F.sum("sales"), F.sum("priced")).cast("long").alias("avg_selling_price"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("total_order_lines"),
        F.count("order_num").alias("total_orders"),
    )
    return totals.withColumn("ordering_customers", customers.scalar())


def key_metrics(f: DataFrame, p: DataFrame, c: DataFrame) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows: one
    aggregate per table, unpivoted and stacked."""
    fact = f.agg(
        F.sum("sales_amount").cast("long").alias("Total Sales"),
        F.sum("quantity").cast("long").alias("Total Quantity"),
        iavg("sales_amount").cast("long").alias("Average Price"),
        F.count_distinct("order_num").alias("Total Orders"),
    )
    products = p.agg(F.count("product_id").alias("Total Products"))
    customers = c.agg(F.count("customer_id").alias("Total Customers"))

    def stack(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "measure_name", "measure_value")

    return stack(fact).unionByName(stack(products)).unionByName(stack(customers))


def customers_by_country(c: DataFrame) -> DataFrame:
    return c.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers")).orderBy(_desc("total_customers"))


def customers_by_gender(c: DataFrame) -> DataFrame:
    return c.groupBy("gender").agg(F.count(F.lit(1)).alias("total_customers")).orderBy(_desc("total_customers"))


def products_by_category(p: DataFrame) -> DataFrame:
    return p.groupBy("category").agg(F.count("product_key").alias("total_products")).orderBy(_desc("total_products"))


def avg_cost_by_category(p: DataFrame) -> DataFrame:
    """Integer mean cost per category; defaulted zeros and negatives count."""
    return p.groupBy("category").agg(iavg("cost").cast("long").alias("avg_cost")).orderBy(_desc("avg_cost"))


def revenue_by_category(f: DataFrame, p: DataFrame) -> DataFrame:
    """Revenue per category; lines with no product fall under NULL."""
    per_key = with_products(revenue_per_product(f), p, ["category"])
    return (
        per_key.groupBy("category")
        .agg(F.sum("total_revenue").cast("long").alias("total_revenue"))
        .orderBy(_desc("total_revenue"))
    )


def revenue_by_customer(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("customer_key")
        .agg(F.sum("sales_amount").cast("long").alias("total_revenue"))
        .orderBy(_desc("total_revenue"))
    )


def items_by_country(f: DataFrame, c: DataFrame) -> DataFrame:
    """Units sold per customer country; only lines that match a customer."""
    per_key = f.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.sum("quantity").alias("items")
    )
    joined = with_customers(per_key, c, ["country"], how="inner")
    return (
        joined.groupBy("country")
        .agg(F.sum("items").cast("long").alias("total_sold_items"))
        .orderBy(_desc("total_sold_items"))
    )


# --- Change over time --------------------------------------------------------

_GRAINS = {
    "year": {"order_year": lambda: F.year("order_date")},
    "month_of_year": {"order_month": lambda: F.month("order_date")},
    "year_month": {"order_year": lambda: F.year("order_date"), "order_month": lambda: F.month("order_date")},
    "month_start": {"order_date": lambda: F.trunc("order_date", "month")},
    "month_label": {"order_date": lambda: F.date_format("order_date", "yyyy-MMM")},
}


def sales_over_time(f: DataFrame, grain: str) -> DataFrame:
    """Sales, distinct customers and quantity per period of dated lines, sorted
    by the period (month labels sort as text)."""
    keys = _GRAINS[grain]
    out = dated(f).groupBy(*[make().alias(name) for name, make in keys.items()]).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )
    return out.orderBy(*[_asc(name) for name in keys])


def sales_by_year(f: DataFrame) -> DataFrame:
    return sales_over_time(f, "year")


def sales_by_month_of_year(f: DataFrame) -> DataFrame:
    return sales_over_time(f, "month_of_year")


def sales_by_year_month(f: DataFrame) -> DataFrame:
    return sales_over_time(f, "year_month")


def sales_by_month_start(f: DataFrame) -> DataFrame:
    return sales_over_time(f, "month_start")


def sales_by_month_label(f: DataFrame) -> DataFrame:
    return sales_over_time(f, "month_label")


def _monthly(f: DataFrame, *aggs: Column, month: str) -> DataFrame:
    return dated(f).groupBy(F.trunc("order_date", "month").alias(month)).agg(*aggs)


def running_monthly_sales(f: DataFrame) -> DataFrame:
    """Monthly sales with a running total that never resets; empty months absent."""
    m = _monthly(f, F.sum("sales_amount").cast("long").alias("monthly_total_sales"), month="sales_month")
    upto = Window.orderBy("sales_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "sales_month",
        "monthly_total_sales",
        F.sum("monthly_total_sales").over(upto).cast("long").alias("running_total_sales"),
    ).orderBy("sales_month")


def running_sales_and_price(f: DataFrame) -> DataFrame:
    """Monthly sales and integer mean price, with the running sales total and
    the truncated cumulative mean of the monthly mean prices."""
    m = _monthly(
        f,
        F.sum("sales_amount").cast("long").alias("total_sales"),
        iavg("price").cast("long").alias("avg_price"),
        month="order_date",
    )
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(upto).cast("long").alias("running_total_sales"),
        "avg_price",
        idiv(F.sum("avg_price").over(upto), F.count("avg_price").over(upto)).cast("long").alias("moving_avg_price"),
    ).orderBy("order_date")


def product_yearly_performance(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own integer mean year and
    its previous year with sales."""
    per_key = dated(f).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("sales")
    )
    yearly = (
        with_products(per_key, p, ["product_name"])
        .groupBy("order_year", "product_name")
        .agg(F.sum("sales").cast("long").alias("current_sales"))
    )
    name = Window.partitionBy("product_name")
    by_year = name.orderBy("order_year")
    avg_sales = idiv(F.sum("current_sales").over(name), F.count("current_sales").over(name)).cast("long")
    prev = F.lag("current_sales").over(by_year)
    out = yearly.select(
        F.col("order_year").cast("int").alias("order_year"),
        "product_name",
        "current_sales",
        avg_sales.alias("avg_sales"),
        prev.alias("previous_year_sales"),
    ).withColumn("diff_avg", F.col("current_sales") - F.col("avg_sales"))
    flag = (
        F.when(F.col("diff_avg") > 0, F.lit("Above Avg"))
        .when(F.col("diff_avg") < 0, F.lit("Below Avg"))
        .otherwise(F.lit("Avg"))
    )
    return out.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        "diff_avg",
        flag.alias("flag"),
        "previous_year_sales",
        (F.col("current_sales") - F.col("previous_year_sales")).alias("diff_previous_year"),
    ).orderBy(_asc("product_name"), _asc("order_year"))


def rounded_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded to two decimals, halves away from zero,
    computed exactly in integers and returned as a double."""
    # DECIMAL holds ten thousand times any total; the quotient is small again.
    num, whole = part.cast("decimal(20,0)") * F.lit(10000), whole.cast("decimal(20,0)")
    q = F.call_function("div", num, F.nullif(whole, F.lit(0).cast("decimal(20,0)")))
    r = num - q * whole
    bump = F.when(F.abs(r) * 2 >= F.abs(whole), F.signum(num) * F.signum(whole)).otherwise(F.lit(0))
    return ((q + bump.cast("long")) / F.lit(100.0)).alias("percentage")


def category_share(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each category's sales and percentage of all sales, largest first."""
    totals = revenue_by_category(f, p).withColumnRenamed("total_revenue", "total_sales")
    overall = F.sum("total_sales").over(Window.partitionBy())
    out = totals.select("category", "total_sales", overall.cast("long").alias("overall_sales"))
    return out.select(
        "category", "total_sales", "overall_sales", rounded_percent(F.col("total_sales"), F.col("overall_sales"))
    ).orderBy(_desc("total_sales"))


# --- Rankings ------------------------------------------------------------------


def _product_revenue(f: DataFrame, p: DataFrame, keys: list[str]) -> DataFrame:
    per_key = with_products(revenue_per_product(f), p, keys)
    return per_key.groupBy(*keys).agg(F.sum("total_revenue").cast("long").alias("total_revenue"))


def top_products(f: DataFrame, p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (product_id, product_name) groups with the highest revenue."""
    g = _product_revenue(f, p, ["product_id", "product_name"])
    return g.orderBy(_desc("total_revenue"), _asc("product_id"), _asc("product_name")).limit(n)


def bottom_products(f: DataFrame, p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (product_id, product_name) groups with the lowest revenue among
    sold products (NULL revenue first)."""
    g = _product_revenue(f, p, ["product_id", "product_name"])
    return g.orderBy(_asc("total_revenue"), _asc("product_id"), _asc("product_name")).limit(n)


def ranked_products(f: DataFrame, p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue, ranked 1..n. A
    distributed top-k picks the candidates; the rank is numbered over those
    ``n`` rows only."""
    g = _product_revenue(f, p, ["product_name"])
    order = [_desc("total_revenue"), _asc("product_name")]
    top = g.orderBy(*order).limit(n)
    return top.select(
        "product_name", "total_revenue", F.row_number().over(Window.orderBy(*order)).alias("rank_products")
    ).orderBy("rank_products")


def _customer_groups(per_key: DataFrame, c: DataFrame) -> DataFrame:
    return with_customers(per_key, c, ["first_name", "last_name"])


def top_customers(f: DataFrame, c: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue, with their names."""
    per_key = f.groupBy("customer_key").agg(F.sum("sales_amount").cast("long").alias("total_revenue"))
    g = _customer_groups(per_key, c).select("customer_key", "first_name", "last_name", "total_revenue")
    order = [_desc("total_revenue"), _asc("customer_key"), _asc("first_name"), _asc("last_name")]
    return g.orderBy(*order).limit(n)


def fewest_orders_customers(f: DataFrame, c: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders among those who ordered."""
    per_key = f.groupBy("customer_key").agg(F.count_distinct("order_num").alias("total_orders"))
    g = _customer_groups(per_key, c).select("customer_key", "first_name", "last_name", "total_orders")
    order = [_asc("total_orders"), _asc("customer_key"), _asc("first_name"), _asc("last_name")]
    return g.orderBy(*order).limit(n)


# --- Approximate dashboards ----------------------------------------------------


def approx_distinct_customers_by_month(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month of dated lines, from
    HyperLogLog++ sketches merged across tasks (memory per month is fixed by
    ``rsd``, not by the number of customers)."""
    return (
        dated(f)
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.approx_count_distinct("customer_key", rsd).alias("approx_customers"))
        .orderBy("order_month")
    )


def approx_order_value_quantiles(f: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year of each order's first dated line: the exact number of orders and
    approximate 50th, 90th and 99th percentiles of order value (rank error at
    most ``1 / accuracy`` of the orders). Lines without an order number are
    left out before grouping, so they never form one oversized group."""
    orders = (
        dated(f)
        .filter(F.col("order_num").isNotNull())
        .groupBy("order_num")
        .agg(F.sum("sales_amount").alias("value"), F.min("order_date").alias("first_date"))
        .filter(F.col("value").isNotNull())
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per_year = orders.groupBy(F.year("first_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return per_year.select(
        F.col("order_year").cast("int").alias("order_year"),
        "orders",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    ).orderBy("order_year")


# --- Customer and basket behaviour ------------------------------------------------


def customer_cohort_retention(f: DataFrame) -> DataFrame:
    """For customers grouped by the month of their first order: how many buy in
    each month after it, and for how much. NULL amounts count 0."""
    month = F.trunc("order_date", "month")
    monthly = (
        f.where("order_date is not null and customer_key is not null")
        .groupBy("customer_key", month.alias("month"))
        .agg(F.sum(F.coalesce("sales_amount", F.lit(0))).cast("long").alias("sales"))
    )
    first = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    rows = first.groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").cast("long").alias("total_sales")
    )
    # Every customer of a cohort is active in its first month.
    members = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return rows.withColumn("cohort_customers", members).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_sales",
    )


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of known products that share an order, with the lift: how many
    times as often as if they were bought independently."""
    known = products.select(F.col("prd_key").alias("sls_prd_key")).distinct()
    lines = sales.where("sls_ord_num is not null").select("sls_ord_num", "sls_prd_key").join(known, "sls_prd_key", "left_semi")
    # Orders hold few products, so the pairs of one order are made from its set, without a join.
    baskets = lines.groupBy("sls_ord_num").agg(F.sort_array(F.collect_set("sls_prd_key")).alias("items"))
    singles = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    rest = lambda i: F.slice("items", i + 2, F.size("items"))
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(rest(i), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    together = baskets.select(F.explode(pairs).alias("p")).groupBy("p.product_a", "p.product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    total = baskets.agg(F.count(F.lit(1)).alias("n"))
    return (
        together.join(singles.toDF("product_a", "orders_a"), "product_a").join(singles.toDF("product_b", "orders_b"), "product_b")
        .join(F.broadcast(total))  # one row
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def product_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross margin per product and year, each sale valued at the cost of the
    product version in force on its order date: the latest one begun by then.
    Lines without such a version, amount or quantity are only counted.

    Lines of one product and day share their cost, so they are added up before
    they meet the versions, whose periods don't overlap."""
    periods = (
        products.where("prd_start_dt is not null")
        .groupBy("prd_key", F.col("prd_start_dt").alias("since"))
        .agg(F.max(F.struct("prd_id", "prd_cost"))["prd_cost"].cast("long").alias("cost"))
        .withColumn("until", F.lead("since").over(Window.partitionBy("prd_key").orderBy("since")))
    )
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.where("sls_order_dt is not null").groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(complete, 1)).alias("complete"),
        F.sum(F.when(complete, F.col("sls_quantity"))).alias("quantity"),
        F.sum(F.when(complete, F.col("sls_sales"))).alias("sales"),
    )
    in_force = (F.col("sls_order_dt") >= F.col("since")) & (F.col("until").isNull() | (F.col("sls_order_dt") < F.col("until")))
    valued = days.join(periods, (F.col("sls_prd_key") == F.col("prd_key")) & in_force, "left")

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("since").isNotNull(), amount)), F.lit(0)).cast("long")

    out = valued.groupBy(F.year("sls_order_dt").alias("order_year"), F.col("sls_prd_key").alias("product_number")).agg(
        total(F.col("quantity")).alias("total_quantity"),
        total(F.col("sales")).alias("total_sales"),
        total(F.col("quantity") * F.col("cost")).alias("total_cost"),
        (F.sum("lines") - total(F.col("complete"))).alias("unvalued_lines"),
    )
    margin = (F.col("total_sales") - F.col("total_cost")).alias("gross_margin")
    return out.select("order_year", "product_number", "total_quantity", "total_sales", "total_cost", margin, "unvalued_lines")


def forecast_category_sales(f: DataFrame, p: DataFrame, cutoff: dt.date, horizon: int = 12) -> DataFrame:
    """Monthly sales of every category forecast from the lines before ``cutoff``
    (the first day of a month), beside what was then sold.

    A category's sales of the last year are spread over the months as all sales
    were in the last two years, and grow as all sales did between these years.
    Categories share season and growth because a small one's own are mostly
    noise."""
    start = F.lit(cutoff)
    per_key = dated(f).groupBy("product_key", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales_amount").alias("sales"))
    monthly = with_products(per_key, p, ["category"]).groupBy("category", "month").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    # Whole years between the month and the cutoff: 0 for the last year, negative from the cutoff on.
    ahead = F.months_between(start, "month").cast("int")
    monthly = monthly.withColumn("age", F.floor((ahead - 1) / 12))
    history = monthly.where(F.col("month") < start)

    def in_year(age: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("age") == age, F.col("sales"))), F.lit(0)).cast("double")

    levels = history.groupBy(F.col("category").alias("_category")).agg(in_year(0).alias("level"))
    seasons = history.groupBy(F.month("month").alias("_month")).agg(in_year(0).alias("last"), in_year(1).alias("before"))
    every = Window.partitionBy()  # twelve rows
    last, before = F.sum("last").over(every), F.sum("before").over(every)
    growth = F.when((last > 0) & (before > 0), last / before).otherwise(1.0)
    share = F.try_divide(F.col("last") + F.col("before") * growth, last + before * growth)
    seasons = seasons.select("_month", (share * growth).alias("factor"))
    months = F.sequence(start, F.add_months(start, horizon - 1), F.expr("interval 1 month"))
    wanted = levels.select("_category", "level", F.explode(months).alias("forecast_month"))
    sold = monthly.where(F.col("month") >= start).select("category", "month", "sales")
    return (
        wanted.join(seasons, F.month("forecast_month") == F.col("_month"), "left")
        .join(sold, F.col("_category").eqNullSafe(F.col("category")) & (F.col("forecast_month") == F.col("month")), "left")
        .select(
            F.col("_category").alias("category"),
            "forecast_month",
            F.greatest(F.lit(0.0), F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0))).alias("forecast_sales"),
            F.coalesce("sales", F.lit(0)).cast("long").alias("actual_sales"),
        )
    )
