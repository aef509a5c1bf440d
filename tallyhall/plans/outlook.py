"""What customers will buy next: products to recommend, and next year's spend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.operators.keys import dense_key
from tallyhall.plans.gold import current_versions
from tallyhall.session import stored

#: Range of the strength of the common taste, in purchases: a customer's own purchases always count a little, and never alone.
_COMMON_TASTE = (1.0, 1000.0)


def _common_taste(groups: DataFrame, sold: dict[str, int]) -> float:
    """How many purchases the common taste for categories is worth beside a customer's own.

    Two purchases of one customer fall into one category more often than two of
    different customers do. The excess gives the concentration of a Dirichlet
    distribution of tastes, by the method of moments."""
    sizes = groups.groupBy("customer_id").agg(F.sum("n").alias("n"), F.sum(F.expr("n * (n - 1)")).alias("alike"))
    alike, pairs = sizes.agg(F.sum("alike"), F.sum(F.expr("n * (n - 1)"))).first()
    weakest, strongest = _COMMON_TASTE
    if not pairs:
        return strongest
    own, common = alike / pairs, sum(n * n for n in sold.values()) / sum(sold.values()) ** 2
    return min(strongest, max(weakest, (1 - own) / (own - common))) if own > common else strongest


def recommend_products(
    sales: DataFrame, customers: DataFrame, products: DataFrame, cutoff: dt.date, count: int = 10
) -> DataFrame:
    """``customer_id, rank, product_number, bought_later``: the ``count`` products that
    each customer is likeliest to buy for the first time, learned from silver sales
    before ``cutoff``.

    A product's score is its number of buyers, raised by how much more the customer
    buys of its category than others do. Within a category the most bought
    products lead for everyone, so a customer's list is among the leaders of the
    categories bought from and those of the whole range: no customer is compared
    with all products. Customers without history get no rows; ties go to the
    smaller product number."""
    range_ = current_versions(products).groupBy(F.col("prd_key").alias("product")).agg(
        F.coalesce(F.min("cat_id"), F.lit("")).alias("category")
    )
    lines = (
        sales.where("sls_order_dt is not null")
        .join(customers.select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "left_semi")
        .join(range_, F.col("sls_prd_key") == F.col("product"))
    )
    bought = lines.groupBy(F.col("sls_cust_id").alias("customer_id"), "category", "product").agg(
        (F.min("sls_order_dt") < F.lit(cutoff)).alias("before"), (F.max("sls_order_dt") >= F.lit(cutoff)).alias("later")
    )
    bought = stored(bought, "bought-products")
    history = bought.where("before")
    buyers = history.groupBy("category", "product").agg((-F.count(F.lit(1))).alias("less"))
    place = F.row_number().over(Window.partitionBy("category").orderBy("less", "product"))
    leaders = stored(dense_key(buyers.withColumn("place", place), ["less", "product"], "overall"), "product-leaders")

    # A customer's products are places among the leaders; those not bought are the gaps between them.
    known = history.select("customer_id", "product").join(leaders, "product")
    groups = known.groupBy("customer_id", "category").agg(
        F.collect_list("place").alias("own"), F.collect_list(F.col("overall").cast("int")).alias("overall"), F.count(F.lit(1)).alias("n")
    )
    groups = stored(groups, "bought-categories")
    sold = {r.category: r.n for r in groups.groupBy("category").agg(F.sum("n").alias("n")).collect()}
    unit = sum(sold.values()) / _common_taste(groups, sold)
    raised = sales.sparkSession.createDataFrame([(category, unit / n) for category, n in sold.items()], "category string, each double")

    gaps = lambda own: F.slice(F.array_except(F.sequence(F.lit(1), F.size(own) + count), own), 1, count)
    group = lambda of, n, own, besides: F.struct(of.alias("of"), n.alias("n"), gaps(own).alias("places"), besides.alias("besides"))
    none = F.lit(None).cast("string")
    whole = groups.groupBy("customer_id").agg(
        F.collect_list(group(F.col("category"), F.col("n"), F.col("own"), F.array().cast("array<string>"))).alias("groups"),
        F.flatten(F.collect_list("overall")).alias("overall"),
    )
    # Of a category bought from, the leaders of the whole range are among its own.
    lists = F.array_append("groups", group(none, F.lit(0).cast("long"), F.col("overall"), F.col("groups.of")))
    wanted = whole.select("customer_id", F.explode(lists).alias("g")).select("customer_id", "g.of", "g.n", "g.besides", F.explode("g.places").alias("at"))
    listed = leaders.join(F.broadcast(raised), "category")  # one row per category
    listed = listed.select(F.col("category").alias("list"), "place", "category", "product", "less", "each").unionByName(
        listed.select(none.alias("list"), F.col("overall").cast("int").alias("place"), "category", "product", "less", "each")
    )
    candidates = wanted.join(F.broadcast(listed), F.col("of").eqNullSafe(F.col("list")) & (F.col("at") == F.col("place")))  # the catalogue
    scored = candidates.where(~F.array_contains("besides", F.col("category"))).select(
        "customer_id", "product", (-F.col("less") * (1.0 + F.col("n") * F.col("each"))).alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= count)
    later = bought.where("later and not before").select("customer_id", "product", "later")
    return best.join(later, ["customer_id", "product"], "left").select(
        "customer_id", "rank", F.col("product").alias("product_number"), F.coalesce("later", F.lit(False)).alias("bought_later")
    )


def predict_customer_spend(sales: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """``customer_id, past_sales, predicted_sales, actual_sales``: each customer's silver
    sales in the twelve months before ``cutoff``, and those expected and made in the
    twelve from it on.

    One year says little about a customer, so the prediction takes the share that
    the customer has of all sales on record, and gives out last year's sales by it.
    Growth comes on top: what all who had bought before last year then spent,
    against the year before it. Missing amounts count 0, and no prediction is negative."""
    month = lambda n: F.add_months(F.lit(cutoff), n)
    date, amount = F.col("sls_order_dt"), F.coalesce(F.col("sls_sales"), F.lit(0)).cast("long")
    spent = lambda first, end: F.sum(F.when((date >= month(first)) & (date < month(end)), amount).otherwise(0))
    known = sales.where(date < month(12)).join(customers.select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "left_semi")
    totals = known.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        spent(0, 12).alias("actual_sales"), spent(-12, 0).alias("past_sales"), spent(-24, -12).alias("second_last"),
        F.sum(F.when(date < month(0), amount).otherwise(0)).alias("all_sales"), F.min(date).alias("first"),
    )
    totals = stored(totals.where(F.col("first") < month(0)), "customer-spend")
    settled = F.col("first") < month(-12)
    growth = F.sum(F.when(settled, F.col("past_sales"))) / F.nullif(F.sum(F.when(settled, F.col("second_last"))), F.lit(0))
    level = totals.agg((F.sum("past_sales") / F.nullif(F.sum("all_sales"), F.lit(0)) * F.coalesce(growth, F.lit(1.0))).alias("level"))
    expected = F.greatest(F.col("all_sales") * F.coalesce("level", F.lit(0.0)), F.lit(0.0))
    return totals.join(F.broadcast(level)).select("customer_id", "past_sales", expected.alias("predicted_sales"), "actual_sales")  # one row
