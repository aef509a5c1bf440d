"""How customers buy over time: who is active, what they buy next, and when."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.plans.analytics import dated, with_products
from tallyhall.session import stored

#: Products in the histories that one task searches for what follows a sequence; larger sets are searched by all tasks.
_SEARCHED_AT_ONCE = 200_000

#: Size of a customer summary: 2**14 registers, 8 KB; its standard error is 0.8%.
_SUMMARY_BITS = 14


def customer_summaries(f: DataFrame, p: DataFrame) -> DataFrame:
    """``category, order_month, customers``: who bought, as sketches that can be
    merged over any months and categories without counting a customer twice."""
    lines = with_products(dated(f).select("product_key", "customer_key", "order_date"), p, ["category"])
    month = F.trunc("order_date", "month").alias("order_month")
    return lines.groupBy("category", month).agg(F.hll_sketch_agg("customer_key", F.lit(_SUMMARY_BITS)).alias("customers"))


def active_customers(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``category, approx_customers`` over the months from that of ``first`` to that of ``last``."""
    inside = F.col("order_month").between(F.trunc(F.lit(first), "month"), F.lit(last))
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")
    return summaries.where(inside).groupBy("category").agg(merged)


def active_customers_trailing(summaries: DataFrame, months: int = 12) -> DataFrame:
    """``category, order_month, approx_customers`` over the ``months`` that end with
    each month, up to the last one with lines."""
    last = summaries.agg(F.max("order_month").alias("last"))
    ends = F.sequence("order_month", F.least(F.add_months("order_month", months - 1), "last"), F.expr("interval 1 month"))
    spread = summaries.join(F.broadcast(last)).select("category", F.explode(ends).alias("order_month"), "customers")  # one row
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")
    return spread.groupBy("category", "order_month").agg(merged)


def next_purchase_patterns(sales: DataFrame, customers: DataFrame, products: DataFrame, percent: int = 5) -> DataFrame:
    """Product sequences that at least ``percent`` of all customers follow, each
    product bought on a later date than the one before, and how many of those
    who follow a sequence up to its last product go on to buy that one."""
    known = (
        sales.where("sls_order_dt is not null")
        .join(customers.select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "left_semi")
        .join(products.select(F.col("prd_key").alias("sls_prd_key")), "sls_prd_key", "left_semi")
    )
    days = known.groupBy("sls_cust_id", "sls_order_dt").agg(F.collect_set("sls_prd_key").alias("products"))
    history = days.groupBy("sls_cust_id").agg(F.sort_array(F.collect_list(F.struct("sls_order_dt", "products")))["products"].alias("sequence"))
    history = stored(history, "purchase-histories")
    total = history.agg(F.count(F.lit(1)).alias("total"))
    # The share is checked again in whole numbers, as the miner rounds it up.
    miner = PrefixSpan(minSupport=percent / 100 * (1 - 1e-9), maxPatternLength=2**31 - 1, maxLocalProjDBSize=_SEARCHED_AT_ONCE, sequenceCol="sequence")
    items = F.flatten("sequence")
    found = miner.findFrequentSequentialPatterns(history).select(items.alias("items"), F.size("sequence").alias("steps"), F.col("freq").alias("customers"))
    found = found.where((F.size("items") == F.col("steps")) & (F.size(F.array_distinct("items")) == F.col("steps")))
    found = stored(found.join(F.broadcast(total)).where(100 * F.col("customers") >= percent * F.col("total")), "purchase-sequences")  # one row
    longer = found.where("steps > 1").select(
        F.slice("items", F.lit(1), F.col("steps") - 1).alias("bought"), F.element_at("items", -1).alias("next_product"), "customers"
    )
    before = found.select(F.col("items").alias("bought"), F.col("customers").alias("customers_before"))
    share = (F.col("customers") / F.col("customers_before")).alias("confidence")
    return longer.join(before, "bought").select("bought", "next_product", "customers", "customers_before", share)


def time_to_next_purchase(f: DataFrame, c: DataFrame, as_of: dt.date) -> DataFrame:
    """How long customers of each country take to buy again.

    Every purchase day starts a wait for the customer's next one; the last wait
    is still open on ``as_of``. ``not_yet_back`` is the share of waits that last
    longer than ``days_since``, by the product-limit estimate: open waits count
    for as long as they have lasted."""
    days = f.where(F.col("customer_key").isNotNull() & (F.col("order_date") <= F.lit(as_of))).select("customer_key", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_key").orderBy("order_date"))
    waits = days.select("customer_key", following.isNotNull().alias("ended"), F.datediff(F.coalesce(following, F.lit(as_of)), "order_date").alias("days_since"))
    countries = c.select("customer_key", "country")
    lengths = (
        waits.groupBy("customer_key", "days_since").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("returned"))
        .join(countries, "customer_key", "left")
        .groupBy("country", "days_since").agg(F.sum("waits").alias("waits"), F.sum("returned").alias("returned"))
    )
    longest_first = Window.partitionBy("country").orderBy(F.desc("days_since"))
    so_far = Window.partitionBy("country").orderBy("days_since")
    at_risk = lengths.withColumn("at_risk", F.sum("waits").over(longest_first)).where("returned > 0")
    left = 1 - F.col("returned") / F.col("at_risk")
    # Logarithms turn the product into a sum; nobody is left after a factor of 0.
    product = F.when(F.min(left).over(so_far) > 0, F.exp(F.sum(F.when(left > 0, F.ln(left))).over(so_far))).otherwise(0.0)
    return at_risk.select("country", "days_since", "at_risk", "returned", product.alias("not_yet_back"))
