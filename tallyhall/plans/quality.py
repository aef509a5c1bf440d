"""The warehouse's data-quality checks, previews and profiles.

Checks return offending rows; previews show raw values beside their cleaned
form; profiles list values or counts for review. :func:`quality_suite` runs
every check and records how many rows each one found.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.exprs import decode, parse_yyyymmdd
from tallyhall.operators import checks as C
from tallyhall.operators.cleanse import (
    country_name,
    next_start_minus_one,
    parse_int_dates,
    repair_sales,
    repaired_price,
    repaired_sales,
)
from tallyhall.plans.gold import Gold
from tallyhall.plans.silver import ERP_GENDER, Silver
from tallyhall.sources.tables import Bronze

# Raw text columns whose values should carry no surrounding spaces.
WHITESPACE_COLUMNS = {
    "crm_cust_info": ["cst_key", "cst_firstname"],
    "crm_prd_info": ["prd_nm"],
    "crm_sales_details": ["sls_ord_num"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

# Coded silver columns listed for review.
DOMAIN_COLUMNS = [
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
]

SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)
# Product keys previewed by default: the best-selling product and one with five versions.
PREVIEW_KEYS = ("GR-BT-BT-W750-BL", "AP-CP-CP-C4838-62")


def _tagged(df: DataFrame, **tags: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in tags.items()], *df.columns)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_primary_keys(bronze: Bronze) -> DataFrame:
    """Repeated or NULL ids in the raw CRM customer and product feeds."""
    return _union(
        [
            _tagged(C.check_primary_key(bronze.crm_cust_info, "cst_id"), table_name="crm_cust_info"),
            _tagged(C.check_primary_key(bronze.crm_prd_info, "prd_id"), table_name="crm_prd_info"),
        ]
    )


def check_whitespace(bronze: Bronze) -> DataFrame:
    """Raw key, name and category values with surrounding spaces."""
    return _union(
        [
            _tagged(C.check_whitespace(getattr(bronze, table), cols), table_name=table)
            for table, cols in WHITESPACE_COLUMNS.items()
        ]
    )


def check_silver_tables(silver: Silver) -> DataFrame:
    """Findings left in the cleaned tables: ``(check_name, table_name,
    column_name, value, row_count)``. Keys are NULL or repeated, text has a space
    at either end, a product cost is NULL or negative."""
    found = []
    for table, key in (("crm_cust_info", "cst_id"), ("crm_prd_info", "prd_id")):
        bad = C.check_primary_key(getattr(silver, table), key).select(F.col("key_value").cast("string").alias("value"), "row_count")
        found.append(_tagged(bad, check_name="primary_key", table_name=table, column_name=key))
    for table, cols in (("crm_cust_info", ["cst_key"]), ("crm_prd_info", ["prd_nm"]), ("erp_px_cat_g1v2", ["cat", "subcat", "maintenance"])):
        found.append(_tagged(C.check_whitespace(getattr(silver, table), cols), check_name="whitespace", table_name=table))
    costs = C.profile_domain(C.check_non_negative(silver.crm_prd_info, "prd_cost"), "prd_cost")
    costs = costs.withColumn("value", F.col("value").cast("string"))
    found.append(_tagged(costs, check_name="cost", table_name="crm_prd_info", column_name="prd_cost"))
    return _union(found).select("check_name", "table_name", "column_name", "value", "row_count")


def check_birthdate_rows(bronze: Bronze, as_of: dt.date) -> DataFrame:
    """Raw ERP customer rows whose birthdate is before 1924 or after ``as_of``, unchanged."""
    outside = (F.col("bdate") < F.lit(OLDEST_BIRTHDATE)) | (F.col("bdate") > F.lit(as_of))
    return bronze.erp_cust_az12.where(outside).select("cid", "bdate", "gen")


def profile_domains(silver: Silver) -> DataFrame:
    """Distinct values of the coded silver columns with their row counts."""
    return _union(
        [
            _tagged(C.profile_domain(getattr(silver, table), col), table_name=table, column_name=col)
            for table, col in DOMAIN_COLUMNS
        ]
    )


def check_product_cost(bronze: Bronze) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    return C.check_non_negative(bronze.crm_prd_info, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_product_validity(bronze: Bronze, silver: Silver) -> DataFrame:
    """Product versions ending before they start, raw and after derivation."""
    raw = C.check_validity_range(bronze.crm_prd_info, "prd_start_dt", "prd_end_dt").select(
        F.lit("bronze").alias("layer"),
        "prd_id",
        "prd_key",
        F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_end_dt").cast("date").alias("end_date"),
    )
    clean = C.check_validity_range(silver.crm_prd_info, "prd_start_dt", "prd_end_dt").select(
        F.lit("silver").alias("layer"),
        "prd_id",
        "prd_key",
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )
    return raw.unionByName(clean)


def check_int_dates(bronze: Bronze, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Raw integer sales dates that cannot be dates."""
    return C.check_int_dates(bronze.crm_sales_details, SALES_DATE_COLUMNS, lo, hi)


def check_date_order(silver: Silver) -> DataFrame:
    """Sales lines ordered after they shipped or fell due."""
    return C.check_date_order(silver.crm_sales_details, "sls_order_dt", "sls_ship_dt", "sls_due_dt").select(
        "sls_ord_num", "sls_prd_key", *SALES_DATE_COLUMNS
    )


def check_sales_consistency(silver: Silver) -> DataFrame:
    """Distinct clean sales, quantity and price combinations that still break
    sales = quantity x price or are missing or not positive."""
    return C.check_sales_consistency(silver.crm_sales_details, "sls_sales", "sls_quantity", "sls_price")


def check_birthdate_range(silver: Silver, as_of=None, lo: dt.date = OLDEST_BIRTHDATE) -> DataFrame:
    """Distinct clean birthdates before ``lo`` or after ``as_of``."""
    return C.check_date_range(silver.erp_cust_az12, "bdate", lo, as_of)


def check_sales_customer_fk(bronze: Bronze, silver: Silver) -> DataFrame:
    """Raw sales lines whose customer id is missing from the clean customers."""
    return C.check_foreign_key(bronze.crm_sales_details, "sls_cust_id", silver.crm_cust_info, "cst_id")


def check_unique_keys_gold(gold: Gold) -> DataFrame:
    """Repeated surrogate and business keys in the gold dimensions."""
    frames = []
    for table, df, cols in [
        ("dim_customers", gold.dim_customers, ["customer_key", "customer_id"]),
        ("dim_products", gold.dim_products, ["product_key", "product_number"]),
    ]:
        for col in cols:
            found = C.check_unique_key(df, col).select(
                F.col("key_value").cast("string").alias("key_value"), "duplicate_count"
            )
            frames.append(_tagged(found, table_name=table, column_name=col))
    return _union(frames)


def check_star_integrity(gold: Gold) -> DataFrame:
    """Fact rows that match no customer or no product."""
    return C.check_star_integrity(
        gold.fact_sales, [("customer_key", gold.dim_customers), ("product_key", gold.dim_products)]
    )


def preview_standardization(bronze: Bronze) -> DataFrame:
    """Distinct raw gender and country values beside their standardised form."""
    gen = bronze.erp_cust_az12.select(
        F.lit("gen").alias("column_name"), F.col("gen").alias("raw_value"), decode("gen", ERP_GENDER).alias("cleaned_value")
    )
    cntry = bronze.erp_loc_a101.select(
        F.lit("cntry").alias("column_name"),
        F.col("cntry").alias("raw_value"),
        country_name(F.col("cntry")).alias("cleaned_value"),
    )
    return gen.distinct().unionByName(cntry.distinct())


def preview_sales_repair(bronze: Bronze) -> DataFrame:
    """Distinct inconsistent raw lines beside their repaired sales and price."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = bronze.crm_sales_details.filter(C.sales_inconsistent(s, q, p))
    return bad.select(
        s.alias("old_sales"),
        q.alias("quantity"),
        p.alias("old_price"),
        repaired_sales(s, q, p).alias("new_sales"),
        repaired_price(s, q, p).alias("new_price"),
    ).distinct()


def preview_validity(bronze: Bronze, keys: Sequence[str] = PREVIEW_KEYS) -> DataFrame:
    """Source end dates beside derived end dates for the chosen product keys.
    The key filter sits on the window's partition column, so it is applied
    before the window."""
    rows = bronze.crm_prd_info.select(
        "prd_id",
        "prd_key",
        F.col("prd_start_dt").cast("date").alias("start"),
        F.col("prd_end_dt").cast("date").alias("prd_end_dt"),
        next_start_minus_one("prd_start_dt", ["prd_key"], ["prd_id"]).alias("derived_end_dt"),
    ).filter(F.col("prd_key").isin(list(keys)))
    return rows.select("prd_id", "prd_key", F.col("start").alias("prd_start_dt"), "prd_end_dt", "derived_end_dt")


def source_match_summary(silver: Silver) -> DataFrame:
    """How CRM customers match each ERP feed after key cleaning.

    Customers with a non-NULL number are full-outer-joined to per-id row
    counts of the feed and counted in one aggregation. Customers without a
    number can never match, so they are counted apart instead of being sent,
    all with the same NULL key, to one task of the join."""
    customers = silver.crm_cust_info.select(F.lit(True).alias("_crm"), "cst_key")
    keyed = customers.filter(F.col("cst_key").isNotNull())
    unkeyed = customers.filter(F.col("cst_key").isNull()).agg(F.count(F.lit(1)).alias("n"))
    crm = F.col("_crm").isNotNull()
    names = ["crm_customers", "matched", "missing", "multiple", "orphans"]
    frames = []
    for source, df in [("erp_cust_az12", silver.erp_cust_az12), ("erp_loc_a101", silver.erp_loc_a101)]:
        per_cid = df.filter(F.col("cid").isNotNull()).groupBy("cid").agg(F.count(F.lit(1)).alias("n"))
        j = keyed.join(per_cid, F.col("cst_key") == F.col("cid"), "full")
        matched = j.agg(
            F.count_if(crm).alias("crm_customers"),
            F.count_if(crm & F.col("n").isNotNull()).alias("matched"),
            F.count_if(crm & F.col("n").isNull()).alias("missing"),
            F.count_if(crm & (F.col("n") >= 2)).alias("multiple"),
            F.count_if(~crm).alias("orphans"),
        )
        never = unkeyed.select(
            F.col("n").alias("crm_customers"),
            F.lit(0).cast("long").alias("matched"),
            F.col("n").alias("missing"),
            F.lit(0).cast("long").alias("multiple"),
            F.lit(0).cast("long").alias("orphans"),
        )
        both = matched.unionByName(never).agg(*[F.sum(c).cast("long").alias(c) for c in names])
        frames.append(both.select(F.lit(source).alias("source"), *names))
    return _union(frames)


def column_null_profile(df: DataFrame) -> DataFrame:
    """Position, type and NULL count of every column of ``df``."""
    return C.column_null_profile(df)


CHECKS: Mapping[str, Callable[[Bronze, Silver, Gold, object], DataFrame]] = {
    "check_primary_keys": lambda b, s, g, a: check_primary_keys(b),
    "check_whitespace": lambda b, s, g, a: check_whitespace(b),
    "check_product_cost": lambda b, s, g, a: check_product_cost(b),
    "check_product_validity": lambda b, s, g, a: check_product_validity(b, s),
    "check_int_dates": lambda b, s, g, a: check_int_dates(b),
    "check_date_order": lambda b, s, g, a: check_date_order(s),
    "check_sales_consistency": lambda b, s, g, a: check_sales_consistency(s),
    "check_birthdate_range": lambda b, s, g, a: check_birthdate_range(s, a),
    "check_sales_customer_fk": lambda b, s, g, a: check_sales_customer_fk(b, s),
    "check_unique_keys_gold": lambda b, s, g, a: check_unique_keys_gold(g),
    "check_star_integrity": lambda b, s, g, a: check_star_integrity(g),
}


def quality_suite(spark: SparkSession, bronze: Bronze, silver: Silver, gold: Gold, as_of=None) -> DataFrame:
    """Runs every check and returns ``(check_name, rows_found, passed)``.

    All checks are counted in one Spark job, so their independent stages run
    side by side; only one number per check reaches the driver. A check that
    fails to run fails the job rather than passing.
    """
    counts = _union(
        [
            run(bronze, silver, gold, as_of).agg(F.count(F.lit(1)).alias("rows_found")).select(
                F.lit(name).alias("check_name"), "rows_found"
            )
            for name, run in CHECKS.items()
        ]
    )
    found = {r.check_name: int(r.rows_found) for r in counts.collect()}
    return spark.createDataFrame(
        [(name, found[name], found[name] == 0) for name in CHECKS], "check_name string, rows_found bigint, passed boolean"
    )


def write_findings(findings: DataFrame, path: str) -> None:
    """Appends a suite run to a findings table, stamped with the run time."""
    findings.withColumn("checked_at", F.current_timestamp().cast("timestamp_ntz")).coalesce(1).write.mode(
        "append"
    ).parquet(path)


def judged_sales(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Raw sales lines with the ``reasons`` to hold them back, none for a good
    line. A line is judged by its cleaned values: it needs an order date, not
    after the other dates; positive amounts that agree; and a customer and a
    current product that exist."""
    known_customers = customers.select(F.col("cst_id").alias("_customer")).distinct()
    known_products = products.where("prd_end_dt is null").select(F.col("prd_key").alias("_product")).distinct()
    whole = raw.withColumn("raw", F.struct(*raw.columns))
    cleaned = repair_sales(parse_int_dates(whole, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]))
    lines = cleaned.join(known_customers, F.col("sls_cust_id") == F.col("_customer"), "left").join(
        known_products, F.col("sls_prd_key") == F.col("_product"), "left"
    )
    amounts = [F.col(c).cast("long") for c in ("sls_sales", "sls_quantity", "sls_price")]
    sound = (F.least(*amounts) > 0) & (amounts[0] == amounts[1] * amounts[2])
    for amount in amounts:
        sound = sound & amount.isNotNull()
    reasons = {
        "order_date": F.col("sls_order_dt").isNull(),
        "date_order": (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt")),
        "amounts": ~F.coalesce(sound, F.lit(False)),
        "customer": F.col("_customer").isNull(),
        "product": F.col("_product").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(reason)) for reason, wrong in reasons.items()]))
    return lines.select("raw.*", found.alias("reasons"))


def quarantine_sales(raw: DataFrame, customers: DataFrame, products: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Splits raw sales lines into two tables under ``path``, ``held=false`` and
    ``held=true``, in one pass, and returns the accepted and the held lines."""
    judged = judged_sales(raw, customers, products)
    judged.withColumn("held", F.size("reasons") > 0).write.partitionBy("held").parquet(path)
    written = raw.sparkSession.read.schema(judged.withColumn("held", F.lit(True)).schema).parquet(path)
    return written.where("not held").select(*raw.columns), written.where("held").drop("held")


def reconcile_sales_layers(raw: DataFrame, silver: DataFrame, fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per order year in the raw feed, in silver and in the fact, and what
    repairs and joins change of it. A line is multiplied if several dimension rows
    have its product or its customer; lines without a valid date share a NULL year."""
    repeated = lambda dim, key: dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_of")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    total = lambda amount: F.coalesce(F.sum(F.col(amount).cast("long")), F.lit(0))
    lines = F.count(F.lit(1))
    source = raw.groupBy(F.year(parse_yyyymmdd("sls_order_dt")).alias("order_year")).agg(lines.alias("source_lines"), total("sls_sales").alias("raw_sales"))
    # Lines are counted per customer before they meet the customers, so that a busy one is a few rows.
    by_customer = (
        silver.join(repeated(products, "product_number"), F.col("sls_prd_key") == F.col("_of"), "left")
        .groupBy(F.year("sls_order_dt").alias("order_year"), "sls_cust_id")
        .agg(lines.alias("lines"), F.count("_n").alias("multiplied"), total("sls_sales").alias("sales"))
    )
    clean = by_customer.join(repeated(customers, "customer_id"), F.col("sls_cust_id") == F.col("_of"), "left").groupBy("order_year").agg(
        F.sum(F.when(F.col("_n").isNull(), F.col("multiplied")).otherwise(F.col("lines"))).alias("multiplied_lines"), total("sales").alias("silver_sales")
    )
    gold = fact.groupBy(F.year("order_date").alias("order_year")).agg(lines.alias("gold_lines"), total("sales_amount").alias("gold_sales"))
    parts = source.unionByName(clean, allowMissingColumns=True).unionByName(gold, allowMissingColumns=True)
    names = ["source_lines", "gold_lines", "multiplied_lines", "raw_sales", "silver_sales", "gold_sales"]
    years = parts.groupBy("order_year").agg(*(total(name).alias(name) for name in names))
    return years.select(
        "order_year", *names, (F.col("silver_sales") - F.col("raw_sales")).alias("repair_effect"),
        (F.col("gold_sales") - F.col("silver_sales")).alias("join_effect"),
    )
