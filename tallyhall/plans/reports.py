"""Segmentation and KPI reports over the star.

The customer and product reports aggregate the fact by surrogate key first
(both distinct counts included) and then join one row per key to the
dimension, so the join is dimension-sized rather than fact-sized.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.exprs import as_date, concat_names, idiv, months, years
from tallyhall.plans.analytics import with_customers, with_products

# Customer segment rule: a customer is VIP with at least this many months
# between first and last order and more than this much spend.
SEGMENT_MONTHS = 12
SEGMENT_SPEND = 5000


def cost_segment(cost: Column) -> Column:
    """Cost band, first match wins; a NULL cost lands in the top band."""
    return (
        F.when(cost <= 100, F.lit("Below 100"))
        .when(cost <= 500, F.lit("100-500"))
        .when(cost <= 1000, F.lit("500-1000"))
        .otherwise(F.lit("Above 1000"))
    )


def customer_segment(lifespan: Column, total: Column, min_months: int = SEGMENT_MONTHS, spend: int = SEGMENT_SPEND) -> Column:
    """VIP / Regular / New; NULL lifespan or total falls to New."""
    long_enough = lifespan >= min_months
    return (
        F.when(long_enough & (total > spend), F.lit("VIP"))
        .when(long_enough & (total <= spend), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def age_group(age: Column) -> Column:
    """Age band; a NULL age lands in the top band."""
    return (
        F.when(age < 20, F.lit("Under 20"))
        .when(age.between(20, 29), F.lit("20-29"))
        .when(age.between(30, 39), F.lit("30-39"))
        .when(age.between(40, 49), F.lit("40-49"))
        .otherwise(F.lit("50 or Above"))
    )


def product_cost_segments(p: DataFrame) -> DataFrame:
    """Number of current products per cost band, largest first."""
    return (
        p.groupBy(cost_segment(F.col("cost")).alias("segment"))
        .agg(F.count(F.lit(1)).alias("total_products"))
        .orderBy(F.col("total_products").desc())
    )


def customer_lifetimes(f: DataFrame) -> DataFrame:
    """Per customer key (NULL key of unmatched lines included): months between
    first and last dated order, and total sales over all lines."""
    g = f.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum("sales_amount").alias("total_sales"),
    )
    return g.withColumn("lifespan", months("first_order", "last_order"))


def customer_type_counts(f: DataFrame, min_months: int = SEGMENT_MONTHS, spend: int = SEGMENT_SPEND) -> DataFrame:
    """Customers per type, counting the group of unmatched lines as one."""
    lt = customer_lifetimes(f)
    return lt.groupBy(customer_segment(F.col("lifespan"), F.col("total_sales"), min_months, spend).alias("customer_type")).agg(
        F.count(F.lit(1)).alias("total_customers")
    )


def customer_segment_counts(f: DataFrame, min_months: int = SEGMENT_MONTHS, spend: int = SEGMENT_SPEND) -> DataFrame:
    """Known customers per segment; the group of unmatched lines is not counted."""
    lt = customer_lifetimes(f)
    return lt.groupBy(
        customer_segment(F.col("lifespan"), F.col("total_sales"), min_months, spend).alias("customer_segment")
    ).agg(F.count("customer_key").alias("total_customers"))


def _sales_per(f: DataFrame, key: str, other: str, others: str) -> DataFrame:
    """Totals, first and last date, distinct orders and distinct ``other`` keys
    per ``key``. Each distinct count has its own narrow aggregate: two in one
    would copy every line once for each of them before the shuffle."""
    orders = f.groupBy(key, "order_num").agg(
        F.sum("sales_amount").alias("sales"),
        F.sum("quantity").alias("items"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    totals = orders.groupBy(key).agg(
        F.count("order_num").alias("total_orders"),
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum("items").cast("long").alias("total_quantity"),
        F.min("first_date").alias("first_order"),
        F.max("last_date").alias("last_order"),
    )
    counts = f.select(F.col(key).alias("_key"), other).distinct().groupBy("_key").agg(F.count(other).alias(others))
    return totals.join(counts, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def report_customers(f: DataFrame, c: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """One KPI row per buying customer, from dated lines; unmatched lines form
    one row with a NULL key."""
    ref = as_date(as_of)
    per_key = _sales_per(f.filter(F.col("order_date").isNotNull()), "customer_key", "product_key", "total_products")
    r = with_customers(per_key, c, ["customer_number", "first_name", "last_name", "birthdate"])
    age = years("birthdate", ref).cast("int")
    lifespan = months("first_order", "last_order").cast("int")
    return r.select(
        "customer_key",
        "customer_number",
        concat_names("first_name", "last_name").alias("customer_name"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        customer_segment(lifespan, F.col("total_sales")).alias("customer_segment"),
        months("last_order", ref).cast("int").alias("recency"),
        "total_orders",
        "total_sales",
        "total_products",
        "total_quantity",
        lifespan.alias("lifespan"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("long"))
        .otherwise(idiv("total_sales", "total_orders"))
        .cast("long")
        .alias("avg_order_value"),
        F.when(lifespan == 0, F.col("total_sales")).otherwise(idiv(F.col("total_sales"), lifespan)).cast("long").alias(
            "avg_monthly_spend"
        ),
    )


def report_products(f: DataFrame, p: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """One KPI row per sold product key, from all lines; unmatched lines form
    one all-NULL row."""
    ref = as_date(as_of)
    per_key = _sales_per(f, "product_key", "customer_key", "total_customers")
    r = with_products(per_key, p, ["product_id", "product_name", "category", "subcategory"])
    lifespan = months("first_order", "last_order").cast("int")
    return r.select(
        "product_key",
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "total_sales",
        "total_orders",
        "total_quantity",
        "total_customers",
        lifespan.alias("lifespan"),
        months("last_order", ref).cast("int").alias("recency"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("long"))
        .otherwise(idiv("total_sales", "total_orders"))
        .cast("long")
        .alias("avg_order_revenue"),
        F.when(lifespan == 0, F.col("total_sales")).otherwise(idiv(F.col("total_sales"), lifespan)).cast("long").alias(
            "avg_monthly_revenue"
        ),
    )


def product_revenue_segments(report: DataFrame, p: DataFrame, high: int, mid: int) -> DataFrame:
    """Product report rows with cost and a High / Mid / Low performer label:
    sales above ``high``, at least ``mid``, else low (NULL sales too)."""
    r = with_products(report.select("product_key", "product_name", "total_sales"), p, ["cost"])
    label = (
        F.when(F.col("total_sales") > high, F.lit("High-Performer"))
        .when(F.col("total_sales") >= mid, F.lit("Mid-Range"))
        .otherwise(F.lit("Low-Performer"))
    )
    return r.select("product_key", "product_name", "total_sales", "cost", label.alias("product_segment"))


def customer_report_by_segment(report: DataFrame) -> DataFrame:
    """The customer report rolled up by segment and age group."""
    g = report.groupBy("customer_segment", "age_group").agg(
        F.count("customer_key").alias("customers"),
        F.sum("total_sales").cast("long").alias("total_sales"),
        F.sum("total_orders").cast("long").alias("total_orders"),
    )
    aov = F.when(F.col("total_orders") == 0, F.lit(0).cast("long")).otherwise(idiv("total_sales", "total_orders"))
    return g.select("customer_segment", "age_group", "customers", "total_sales", "total_orders", aov.cast("long").alias("avg_order_value"))
