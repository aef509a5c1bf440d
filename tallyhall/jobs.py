"""Runnable jobs: each takes a SparkSession and the folder holding the six raw
tables (``<table>.parquet``), derives the layers it needs, and returns the
result as a lazy DataFrame.

The reporting date of every date-relative job defaults to
:data:`REPORT_DATE`, so repeated runs give the same answer; pass ``as_of`` to
report at another date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans import analytics as A
from tallyhall.plans import clusters as K
from tallyhall.plans import customers as C
from tallyhall.plans import gold as G
from tallyhall.plans import matching as M
from tallyhall.plans import outlook as O
from tallyhall.plans import pipeline as P
from tallyhall.plans import quality as Q
from tallyhall.plans import reports as R
from tallyhall.plans import silver as S
from tallyhall.plans import trends as T
from tallyhall.schemas import BRONZE
from tallyhall.session import lasting_path, scratch_path, stored, tune
from tallyhall.sources.tables import read_bronze, read_table, table_path
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming import sales as ST

REPORT_DATE = dt.date(2025, 1, 1)
FORECAST_FROM = dt.date(2024, 1, 1)  # the last year on record, so that forecasts can be compared with it


# The raw tables that each derived table is made from.
_SOURCES = {name: (name,) for name in BRONZE} | {
    "dim_customers": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"),
    "dim_products": ("crm_prd_info", "erp_px_cat_g1v2"),
    "fact_sales": tuple(BRONZE),
    "report_customers": tuple(BRONZE),
}
_PUBLISHED: dict[tuple[str, ...], tuple[tuple, DataFrame]] = {}


def _state(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> tuple:
    """Files, bytes and time of change of raw tables: differs once a table has been written to."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        found.append((summary.getFileCount(), summary.getLength(), fs.getFileStatus(path).getModificationTime()))
    return tuple(found)


class Layers:
    """The layers of one source folder. A table is derived, and written under
    the checkpoint folder, when it is first asked for; later calls read what was
    written, until one of its raw tables changes. Nothing else is derived."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=REPORT_DATE):
        self.spark, self.source_dir, self.as_of = spark, source_dir, as_of
        self.bronze = _Tables(lambda name: read_table(spark, source_dir, name))
        self.silver = _Tables(lambda name: self._published("silver", name, self._clean))
        self.gold = _Tables(lambda name: self._published("gold", name, self._build))

    def _clean(self, name: str) -> DataFrame:
        given = {"as_of": self.as_of} if name == "erp_cust_az12" else {}
        return getattr(S, f"silver_{name}")(getattr(self.bronze, name), **given)

    def _build(self, name: str) -> DataFrame:
        silver, gold = self.silver, self.gold
        if name == "dim_customers":
            return G.dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101)
        if name == "dim_products":
            return G.dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2)
        if name == "fact_sales":
            # Cleaning a line needs no other, so it is done while the keys are looked up.
            return G.fact_sales(self._clean("crm_sales_details"), gold.dim_products, gold.dim_customers)
        return R.report_customers(gold.fact_sales, gold.dim_customers, self.as_of)

    def _published(self, layer: str, name: str, derive: Callable[[str], DataFrame]) -> DataFrame:
        key = (self.spark.sparkContext.applicationId, self.source_dir.rstrip("/"), str(self.as_of), layer, name)
        state = _state(self.spark, self.source_dir, _SOURCES[name])
        if _PUBLISHED.get(key, (None,))[0] != state:
            df, path = derive(name), scratch_path(self.spark, f"{layer}-{name}")
            df.write.parquet(path)
            _PUBLISHED[key] = (state, self.spark.read.schema(df.schema).parquet(path))
        return _PUBLISHED[key][1]


class _Tables:
    """Tables as attributes, each read or derived when it is used."""

    def __init__(self, get: Callable[[str], DataFrame]):
        self._get = get

    def __getattr__(self, name: str) -> DataFrame:
        if name not in _SOURCES:
            raise AttributeError(name)
        return self._get(name)


def layers(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> Layers:
    """The layers derived from the raw tables under ``source_dir``."""
    tune(spark)
    return Layers(spark, source_dir, as_of)


def silver_layer(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> _Tables:
    """The six silver tables derived from the raw tables."""
    return layers(spark, source_dir, as_of).silver


def star(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> _Tables:
    """The gold star schema derived from the raw tables."""
    return layers(spark, source_dir, as_of).gold


def _refreshed(df: DataFrame, layer: str, name: str, warehouse_root: str | None) -> DataFrame:
    """Replaces the table ``layer.name`` of the warehouse at ``warehouse_root`` by
    ``df`` and returns it as stored; without a warehouse, ``df`` as it is."""
    if warehouse_root is None:
        return df
    warehouse = Warehouse(df.sparkSession, warehouse_root)
    warehouse.publish(layer, {name: df})
    return warehouse.read(layer, name)


# --- Silver ------------------------------------------------------------------


def silver_crm_cust_info(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean CRM customers: newest row per id, trimmed names, decoded status and gender."""
    return _refreshed(silver_layer(spark, source_dir).crm_cust_info, "silver", "crm_cust_info", warehouse_root)


def silver_crm_prd_info(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean product versions: split key, default cost, decoded line, derived end dates."""
    return _refreshed(silver_layer(spark, source_dir).crm_prd_info, "silver", "crm_prd_info", warehouse_root)


def silver_crm_sales_details(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean sales lines: parsed dates, repaired amounts and prices; no line dropped."""
    return _refreshed(silver_layer(spark, source_dir).crm_sales_details, "silver", "crm_sales_details", warehouse_root)


def silver_erp_cust_az12(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, warehouse_root: str | None = None) -> DataFrame:
    """Clean ERP customers: prefix stripped, future birthdates nulled, gender standardised."""
    return _refreshed(silver_layer(spark, source_dir, as_of).erp_cust_az12, "silver", "erp_cust_az12", warehouse_root)


def silver_erp_loc_a101(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean ERP locations: hyphens removed from ids, countries standardised."""
    return _refreshed(silver_layer(spark, source_dir).erp_loc_a101, "silver", "erp_loc_a101", warehouse_root)


def silver_erp_px_cat_g1v2(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """ERP product categories copied unchanged with the load time."""
    return _refreshed(silver_layer(spark, source_dir).erp_px_cat_g1v2, "silver", "erp_px_cat_g1v2", warehouse_root)


# --- Gold ----------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Customer dimension with dense surrogate keys."""
    return _refreshed(star(spark, source_dir).dim_customers, "gold", "dim_customers", warehouse_root)


def dim_products(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Product dimension (current versions) with dense surrogate keys."""
    return _refreshed(star(spark, source_dir).dim_products, "gold", "dim_products", warehouse_root)


def fact_sales(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Sales fact at line grain with surrogate keys."""
    return _refreshed(star(spark, source_dir).fact_sales, "gold", "fact_sales", warehouse_root)


def sales_in_category(spark: SparkSession, source_dir: str, category: str = "Parts") -> DataFrame:
    """Fact rows whose product belongs to ``category``."""
    g = star(spark, source_dir)
    return G.sales_in_category(g.fact_sales, g.dim_products, category)


# --- Analytics -----------------------------------------------------------------


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer countries."""
    return A.distinct_countries(dim_customers(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category, subcategory and product name of current products."""
    return A.product_hierarchy(dim_products(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and the year boundaries between them."""
    return A.order_date_range(fact_sales(spark, source_dir))


def customer_age_bounds(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Oldest and youngest birthdates with their ages at ``as_of``."""
    return A.customer_age_bounds(dim_customers(spark, source_dir), as_of)


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six headline measures as name and value rows."""
    g = star(spark, source_dir)
    return A.key_metrics(g.fact_sales, g.dim_products, g.dim_customers)


def fact_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of fact totals."""
    return A.fact_measures(fact_sales(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per country, largest first."""
    return A.customers_by_country(dim_customers(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per gender, largest first."""
    return A.customers_by_gender(dim_customers(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category, largest first."""
    return A.products_by_category(dim_products(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer mean product cost per category, highest first."""
    return A.avg_cost_by_category(dim_products(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category, unmatched lines under NULL, highest first."""
    g = star(spark, source_dir)
    return A.revenue_by_category(g.fact_sales, g.dim_products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer key, highest first."""
    return A.revenue_by_customer(fact_sales(spark, source_dir))


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per customer country, matched lines only."""
    g = star(spark, source_dir)
    return A.items_by_country(g.fact_sales, g.dim_customers)


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales, distinct customers and quantity."""
    return A.sales_by_year(fact_sales(spark, source_dir))


def sales_by_month_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, customers and quantity per calendar month over all years."""
    return A.sales_by_month_of_year(fact_sales(spark, source_dir))


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, customers and quantity per year and month."""
    return A.sales_by_year_month(fact_sales(spark, source_dir))


def sales_by_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, customers and quantity keyed by the month's first day."""
    return A.sales_by_month_start(fact_sales(spark, source_dir))


def sales_by_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, customers and quantity keyed by a text month label."""
    return A.sales_by_month_label(fact_sales(spark, source_dir))


def running_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a running total."""
    return A.running_monthly_sales(fact_sales(spark, source_dir))


def running_sales_and_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and mean price with running and cumulative averages."""
    return A.running_sales_and_price(fact_sales(spark, source_dir))


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product name against its average and previous year."""
    g = star(spark, source_dir)
    return A.product_yearly_performance(g.fact_sales, g.dim_products)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's sales and percentage of all sales."""
    g = star(spark, source_dir)
    return A.category_share(g.fact_sales, g.dim_products)


def top_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` product id and name pairs with the highest revenue."""
    g = star(spark, source_dir)
    return A.top_products(g.fact_sales, g.dim_products, n)


def bottom_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` product id and name pairs with the lowest revenue."""
    g = star(spark, source_dir)
    return A.bottom_products(g.fact_sales, g.dim_products, n)


def ranked_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue, ranked."""
    g = star(spark, source_dir)
    return A.ranked_products(g.fact_sales, g.dim_products, n)


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue."""
    g = star(spark, source_dir)
    return A.top_customers(g.fact_sales, g.dim_customers, n)


def fewest_orders_customers(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders."""
    g = star(spark, source_dir)
    return A.fewest_orders_customers(g.fact_sales, g.dim_customers, n)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    return A.approx_distinct_customers_by_month(fact_sales(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per year."""
    return A.approx_order_value_quantiles(fact_sales(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance."""
    silver = silver_layer(spark, source_dir)
    return A.products_bought_together(silver.crm_sales_details, silver.crm_prd_info)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month who buy again in the months after it."""
    return A.customer_cohort_retention(fact_sales(spark, source_dir))


def product_margin_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per product and year at the cost in force on each order date."""
    silver = silver_layer(spark, source_dir)
    return A.product_margin_by_year(silver.crm_sales_details, silver.crm_prd_info)


def forecast_category_sales(spark: SparkSession, source_dir: str, cutoff=FORECAST_FROM, horizon: int = 12) -> DataFrame:
    """Monthly sales per category forecast from the history before ``cutoff``, beside what was sold."""
    g = star(spark, source_dir)
    return A.forecast_category_sales(g.fact_sales, g.dim_products, cutoff, horizon)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity, orders and customers by category, country and year, with every subtotal."""
    g = star(spark, source_dir)
    return T.sales_cube(g.fact_sales, g.dim_products, g.dim_customers)


def unusual_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per category against season and year, unusual months marked."""
    g = star(spark, source_dir)
    return T.unusual_sales_months(g.fact_sales, g.dim_products)


def active_customers_trailing_year(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Buying customers per category over the twelve months up to each month.

    Stores the monthly summaries at ``path`` (by default a new folder under the
    checkpoint folder), from which :func:`customers.active_customers` answers any
    other range of months, and reads only these."""
    g = star(spark, source_dir)
    path = path or scratch_path(spark, "customer-summaries")
    C.customer_summaries(g.fact_sales, g.dim_products).write.parquet(path)
    return C.active_customers_trailing(spark.read.parquet(path))


def next_purchase_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sequences that at least 5% of customers follow, with the chance of the last product."""
    silver = silver_layer(spark, source_dir)
    return C.next_purchase_patterns(silver.crm_sales_details, silver.crm_cust_info, silver.crm_prd_info)


def time_to_next_purchase(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """How long customers take to buy again, per country, those not yet back included."""
    g = star(spark, source_dir)
    return C.time_to_next_purchase(g.fact_sales, g.dim_customers, as_of)


def recommend_products(spark: SparkSession, source_dir: str, cutoff=FORECAST_FROM) -> DataFrame:
    """Ten products per customer not bought before ``cutoff``, and whether they were bought later."""
    silver = silver_layer(spark, source_dir)
    return O.recommend_products(silver.crm_sales_details, silver.crm_cust_info, silver.crm_prd_info, cutoff)


def predict_customer_spend(spark: SparkSession, source_dir: str, cutoff=FORECAST_FROM) -> DataFrame:
    """Each customer's expected sales in the twelve months from ``cutoff`` on, beside those made."""
    silver = silver_layer(spark, source_dir)
    return O.predict_customer_spend(silver.crm_sales_details, silver.crm_cust_info, cutoff)


# --- Reports -------------------------------------------------------------------


def product_cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per cost band."""
    return R.product_cost_segments(dim_products(spark, source_dir))


def customer_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per VIP / Regular / New type, unmatched lines as one."""
    return R.customer_type_counts(fact_sales(spark, source_dir))


def customer_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known customers per VIP / Regular / New segment."""
    return R.customer_segment_counts(fact_sales(spark, source_dir))


def report_customers(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, warehouse_root: str | None = None) -> DataFrame:
    """Publishes the customer report, one KPI row per buying customer from dated lines, and returns it."""
    return _refreshed(star(spark, source_dir, as_of).report_customers, "gold", "report_customers", warehouse_root)


def report_products(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """One KPI row per sold product, from all lines."""
    g = star(spark, source_dir, as_of)
    return R.report_products(g.fact_sales, g.dim_products, as_of)


def product_revenue_segments(
    spark: SparkSession, source_dir: str, high: int = 50000, mid: int = 10000, as_of=REPORT_DATE
) -> DataFrame:
    """Product report rows with cost and a performer label."""
    g = star(spark, source_dir, as_of)
    report = R.report_products(g.fact_sales, g.dim_products, as_of)
    return R.product_revenue_segments(report, g.dim_products, high, mid)


def customer_report_by_segment(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Customer report rolled up by segment and age group."""
    return R.customer_report_by_segment(report_customers(spark, source_dir, as_of))


def customer_rfm_clusters(spark: SparkSession, source_dir: str, k: int = 4, as_of=REPORT_DATE) -> DataFrame:
    """Buying customers grouped by k-means on recency, frequency and spend."""
    return K.customer_rfm_clusters(report_customers(spark, source_dir, as_of), k)


# --- Data quality ----------------------------------------------------------------


def _bronze(spark: SparkSession, source_dir: str):
    tune(spark)
    return read_bronze(spark, source_dir)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL ids in the raw customer and product feeds."""
    return Q.check_primary_keys(_bronze(spark, source_dir))


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw key, name and category values with surrounding spaces."""
    return Q.check_whitespace(_bronze(spark, source_dir))


def profile_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of the coded silver columns."""
    return Q.profile_domains(silver_layer(spark, source_dir))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    return Q.check_product_cost(_bronze(spark, source_dir))


def check_product_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions ending before they start, raw and derived."""
    lay = layers(spark, source_dir)
    return Q.check_product_validity(lay.bronze, lay.silver)


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw integer sales dates that cannot be dates."""
    return Q.check_int_dates(_bronze(spark, source_dir))


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines ordered after they shipped or fell due."""
    return Q.check_date_order(silver_layer(spark, source_dir))


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales, quantity and price combinations still inconsistent."""
    return Q.check_sales_consistency(silver_layer(spark, source_dir))


def check_birthdate_range(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Clean birthdates before 1924 or after ``as_of``."""
    return Q.check_birthdate_range(silver_layer(spark, source_dir, as_of), as_of)


def check_sales_customer_fk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose customer is missing from clean customers."""
    lay = layers(spark, source_dir)
    return Q.check_sales_customer_fk(lay.bronze, lay.silver)


def check_unique_keys_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated surrogate and business keys in the dimensions."""
    return Q.check_unique_keys_gold(star(spark, source_dir))


def check_star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows matching no customer or no product."""
    return Q.check_star_integrity(star(spark, source_dir))


def preview_standardization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw gender and country values beside their standardised form."""
    return Q.preview_standardization(_bronze(spark, source_dir))


def preview_sales_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inconsistent raw sales lines beside their repaired values."""
    return Q.preview_sales_repair(_bronze(spark, source_dir))


def preview_validity(spark: SparkSession, source_dir: str, keys=Q.PREVIEW_KEYS) -> DataFrame:
    """Source end dates beside derived end dates for chosen products."""
    return Q.preview_validity(_bronze(spark, source_dir), keys)


def source_match_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How CRM customers match each ERP feed after key cleaning."""
    return Q.source_match_summary(silver_layer(spark, source_dir))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL profile of the customer dimension."""
    return Q.column_null_profile(dim_customers(spark, source_dir))


def quality_suite(
    spark: SparkSession, source_dir: str, as_of=REPORT_DATE, findings_path: str | None = None
) -> DataFrame:
    """Runs every check over the layers derived from the raw tables, appends
    the results to the findings table at ``findings_path`` (by default a new
    one under the checkpoint folder) and returns them."""
    lay = layers(spark, source_dir, as_of)
    findings = Q.quality_suite(spark, lay.bronze, lay.silver, lay.gold, as_of)
    Q.write_findings(findings, findings_path or scratch_path(spark, "quality-findings"))
    return findings


def check_silver_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing keys, stray spaces and bad costs that cleaning left in the silver tables."""
    return Q.check_silver_tables(silver_layer(spark, source_dir))


def check_birthdate_rows(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Raw ERP customer rows born before 1924 or after ``as_of``."""
    return Q.check_birthdate_rows(layers(spark, source_dir).bronze, as_of)


def quarantine_sales(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Writes accepted and held-back raw sales lines to two tables under ``path``
    (by default a new folder under the checkpoint folder); returns the lines held
    back, with their reasons."""
    lay = layers(spark, source_dir)
    silver, path = lay.silver, path or scratch_path(spark, "sales-quarantine")
    return Q.quarantine_sales(lay.bronze.crm_sales_details, silver.crm_cust_info, silver.crm_prd_info, path)[1]


def reconcile_sales_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order year in the raw feed, in silver and in the fact."""
    lay = layers(spark, source_dir)
    gold = lay.gold
    return Q.reconcile_sales_layers(
        lay.bronze.crm_sales_details, lay.silver.crm_sales_details, gold.fact_sales, gold.dim_products, gold.dim_customers
    )


def match_mistyped_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customer numbers that match none, with the CRM number they were probably meant to be."""
    silver = silver_layer(spark, source_dir)
    ids = [getattr(silver, name).select(F.lit(name).alias("source"), "cid") for name in ("erp_cust_az12", "erp_loc_a101")]
    return M.match_mistyped(stored(ids[0].unionByName(ids[1]), "erp-numbers"), silver.crm_cust_info)


# --- Layer loads -------------------------------------------------------------------


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """The warehouse at ``root``, or a new one under the checkpoint folder, which
    leaves the catalog's table names alone."""
    return Warehouse(spark, root or scratch_path(spark, "warehouse"), register=root is not None)


def load_silver(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, warehouse_root: str | None = None) -> DataFrame:
    """Publishes the six silver tables cleaned from the raw tables."""
    return P.load_silver(spark, _warehouse(spark, warehouse_root), as_of, bronze=_bronze(spark, source_dir))


def load_gold(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, warehouse_root: str | None = None) -> DataFrame:
    """Publishes dimensions, fact and customer report built from the silver tables."""
    return P.load_gold(spark, _warehouse(spark, warehouse_root), as_of, silver=silver_layer(spark, source_dir, as_of))


def table_profile(spark: SparkSession, source_dir: str, as_of=REPORT_DATE, warehouse_root: str | None = None) -> DataFrame:
    """Every table of the warehouse at ``warehouse_root`` with its layer and row
    count. Without a warehouse, or if it is still empty, all three layers are
    loaded from the raw tables first."""
    wh = _warehouse(spark, warehouse_root)
    if not wh.tables():
        P.load_bronze_tables(spark, _bronze(spark, source_dir), wh)
        P.load_silver(spark, wh, as_of)
        P.load_gold(spark, wh, as_of)
    return P.table_profile(wh)


# --- Streams -------------------------------------------------------------------------


def _file_or_folder(path: str) -> str:
    """``path`` as a pattern that matches it alone: a stream takes a plain path for a folder only."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_sales_to_silver(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Streams the sales-line files under ``source_dir`` into a silver sales
    table until no file is left, then returns the table. A rerun adds only the
    files that arrived since: by default, output and progress stay in one folder
    for each source."""
    tune(spark)
    target = target or lasting_path(spark, "silver-sales-stream", source_dir)
    lines = ST.sales_stream(spark, _file_or_folder(table_path(source_dir, "crm_sales_details")))
    ST.start_sales_to_silver(lines, f"{target}/table", f"{target}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{target}/table")


def stream_monthly_sales(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Streams the sales-line files under ``source_dir`` into monthly totals
    until no file is left, then returns the newest totals."""
    tune(spark)
    target = target or lasting_path(spark, "monthly-sales-stream", source_dir)
    lines = ST.sales_stream(spark, _file_or_folder(table_path(source_dir, "crm_sales_details")))
    ST.start_monthly_sales(lines, f"{target}/totals", f"{target}/_checkpoint").awaitTermination()
    return ST.latest_monthly_totals(spark, f"{target}/totals")


def stream_sales_once(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Streams the sales-line files under ``source_dir`` until no file is left,
    then returns every line once, without those delivered again within a week."""
    tune(spark)
    target = target or lasting_path(spark, "sales-once-stream", source_dir)
    lines = ST.sales_stream(spark, _file_or_folder(table_path(source_dir, "crm_sales_details")))
    ST.start_sales_once(lines, f"{target}/table", f"{target}/_checkpoint").awaitTermination()
    return spark.read.schema(ST.SALES_SCHEMA).parquet(f"{target}/table")
