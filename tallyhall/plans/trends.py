"""Sales over categories, countries and time: every subtotal, and months that stand out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.plans.analytics import dated, with_products

_DIMENSIONS = {"category": "all_categories", "country": "all_countries", "order_year": "all_years"}


def _level(summed: int) -> Callable[[Column], Column]:
    """Turns a combination of the three dimensions into its subtotal over those whose bit is set in ``summed``."""
    over = [bool(summed >> i & 1) for i in range(len(_DIMENSIONS))]
    flags = [F.lit(o).alias(flag) for flag, o in zip(_DIMENSIONS.values(), over, strict=True)]

    def subtotal(cell: Column) -> Column:
        values = [(F.lit(None) if o else cell[d]).cast("int" if d == "order_year" else "string").alias(d) for d, o in zip(_DIMENSIONS, over, strict=True)]
        return F.struct(*values, *flags)

    return subtotal


def sales_cube(f: DataFrame, p: DataFrame, c: DataFrame, lines_per_task: int = 500_000) -> DataFrame:
    """Sales, quantity, orders and customers per category, country and year with
    every subtotal; flags mark the dimensions that a subtotal sums over.

    Orders and customers don't add up, as one can be in several cells. Each
    order's cells, which are few, are collected first, and orders with the same
    cells are counted; such a count then adds once to every cell and subtotal
    that has one of them. ``lines_per_task`` bounds what a task collects, however
    large the fact is."""
    cell, none = F.struct(*_DIMENSIONS), F.lit(None).cast("long")
    levels = [_level(summed) for summed in range(1 << len(_DIMENSIONS))]
    countries = c.select("customer_key", "country")
    lines = with_products(f.select("order_num", "product_key", "customer_key", "order_date", "sales_amount", "quantity"), p, ["category"])
    lines = lines.withColumn("order_year", F.year("order_date"))
    # A customer has one country, so lines are summed before they get theirs.
    bought = lines.groupBy("customer_key", "category", "order_year").agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"))
    bought = bought.join(countries, "customer_key", "left")
    sums = bought.groupBy(*_DIMENSIONS).agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"))
    parts = sums.select(F.explode(F.array(*[level(cell) for level in levels])).alias("cell"), "sales", "units", none.alias("orders"), none.alias("customers"))

    def counted(cells: DataFrame, entity: str, orders: Column, customers: Column) -> DataFrame:
        alike = cells.groupBy(entity).agg(F.sort_array(F.collect_set(cell)).alias("cells")).groupBy("cells").agg(F.count(F.lit(1)).alias("n"))
        each = F.explode(F.concat(*[F.array_distinct(F.transform("cells", level)) for level in levels])).alias("cell")
        n = alike.select(each, "n").groupBy("cell").agg(F.sum("n").alias("n"))
        return n.select("cell", none.alias("sales"), none.alias("units"), orders.alias("orders"), customers.alias("customers"))

    ordered = lines.where("order_num is not null").join(countries, "customer_key", "left").select("order_num", *_DIMENSIONS)
    ordered = ordered.repartition(f.count() // lines_per_task + 1, "order_num")
    parts = parts.unionByName(counted(ordered, "order_num", F.col("n"), none))
    parts = parts.unionByName(counted(bought.where("customer_key is not null"), "customer_key", none, F.col("n")))
    return parts.groupBy("cell").agg(
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum("units").cast("long").alias("total_quantity"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("total_customers"),
    ).select("cell.*", "total_sales", "total_quantity", "total_orders", "total_customers")


def unusual_sales_months(f: DataFrame, p: DataFrame, limit: float = 3.5) -> DataFrame:
    """Monthly sales of every category against what its season and year suggest.

    Season and level are medians, so that the months looked for don't shift what
    they are compared with. A month is unusual if its relative deviation is over
    ``limit`` times the category's usual one; of ordinary months with normally
    distributed noise, this marks about 2% over six years."""
    per_key = dated(f).groupBy("product_key", F.trunc("order_date", "month").alias("order_month")).agg(F.sum("sales_amount").alias("sales"))
    monthly = with_products(per_key, p, ["category"]).select("category", "order_month", "sales")
    range_ = monthly.agg(F.min("order_month").alias("first"), F.max("order_month").alias("last"))
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("order_month")
    silent = monthly.select("category").distinct().join(F.broadcast(range_)).select("category", months, F.lit(0).cast("long").alias("sales"))
    total = F.sum("sales").cast("long").alias("total_sales")
    months = monthly.unionByName(silent).groupBy("category", "order_month").agg(total)

    year, season = F.year("order_month"), F.month("order_month")
    typical = lambda value, *by: F.median(value).over(Window.partitionBy("category", *by))
    out = months.withColumn("share", F.try_divide("total_sales", typical("total_sales", year)))
    out = out.withColumn("season", typical("share", season))
    out = out.withColumn("level", typical(F.try_divide("total_sales", "season"), year))
    out = out.withColumn("expected_sales", F.col("level") * F.col("season"))
    out = out.withColumn("deviation", F.try_divide("total_sales", "expected_sales") - 1)
    out = out.withColumn("score", F.try_divide(F.abs("deviation"), 1.4826 * typical(F.abs("deviation"))))
    return out.select(
        "category", "order_month", "total_sales", "expected_sales", "deviation", "score", F.coalesce(F.col("score") > limit, F.lit(False)).alias("unusual")
    )
