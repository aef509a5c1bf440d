"""Layer loads: feeds to bronze, bronze to silver, silver to gold.

Each load publishes all of its tables as one atomic commit of the
:class:`~tallyhall.sources.warehouse.Warehouse`, logs one audit row per table
(rows, seconds, status, error), and returns ``(table_name, row_count)`` rows.
A malformed feed line or any failed write stops the load with an error and
leaves the previous versions current.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans import gold as G
from tallyhall.plans import reports as R
from tallyhall.plans import silver as S
from tallyhall.schemas import BRONZE, FEED_FILE, FEED_SYSTEM, SILVER
from tallyhall.session import scratch_path, tune
from tallyhall.sources.feeds import checked_feed, raise_if_malformed, read_feed
from tallyhall.sources.tables import Bronze
from tallyhall.sources.warehouse import LAYERS, Warehouse, new_run_id

RESULT_SCHEMA = "table_name string, row_count bigint"


def feed_path(feed_root: str, table: str) -> str:
    """Where a feed's files live: ``source_<system>/<file>`` under the root.
    The path may be a single file or a folder of files."""
    return f"{feed_root.rstrip('/')}/source_{FEED_SYSTEM[table]}/{FEED_FILE[table]}"


def _result(spark: SparkSession, rows: list[tuple[str, int, float]]) -> DataFrame:
    return spark.createDataFrame([(name, n) for name, n, _ in rows], RESULT_SCHEMA)


def load_bronze(spark: SparkSession, feed_root: str, warehouse: Warehouse) -> DataFrame:
    """Ingests the six feeds into new bronze versions, CRM then ERP, validating
    every line while writing."""
    tune(spark)
    warehouse.create_namespaces()
    tables, checks = {}, {}
    for name, schema in BRONZE.items():
        path = feed_path(feed_root, name)
        df, obs = checked_feed(spark, path, schema, name)
        tables[name] = df
        checks[name] = lambda obs=obs, path=path, schema=schema, name=name: raise_if_malformed(
            spark, obs, path, schema, name
        )
    return _result(spark, warehouse.publish("bronze", tables, checks=checks))


def load_bronze_tables(spark: SparkSession, bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Publishes already typed bronze tables (for instance Parquet extracts)."""
    tune(spark)
    warehouse.create_namespaces()
    return _result(spark, warehouse.publish("bronze", dict(bronze.items())))


def current_bronze(warehouse: Warehouse) -> Bronze:
    tables = warehouse.read_layer("bronze")
    return Bronze(**{name: tables[name] for name in BRONZE})


def current_silver(warehouse: Warehouse) -> S.Silver:
    tables = warehouse.read_layer("silver")
    return S.Silver(**{name: tables[name] for name in SILVER})


def load_silver(
    spark: SparkSession,
    warehouse: Warehouse,
    as_of=None,
    bronze: Bronze | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Refreshes all six silver tables from the current bronze tables (or the
    given ones), every row stamped with one load time."""
    tune(spark)
    silver = S.build_silver(bronze or current_bronze(warehouse), as_of, loaded_at or dt.datetime.now())
    return _result(spark, warehouse.publish("silver", dict(silver.items())))


def load_gold(
    spark: SparkSession,
    warehouse: Warehouse,
    as_of=None,
    silver: S.Silver | None = None,
    with_report: bool = True,
) -> DataFrame:
    """Publishes the dimensions, the fact and (unless ``with_report`` is
    false) the customer report in one commit. The fact is built over the
    dimensions as written, and the report over the fact and customer dimension
    as written, so nothing is computed twice."""
    tune(spark)
    silver = silver or current_silver(warehouse)
    dims = {
        "dim_customers": lambda: G.dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101),
        "dim_products": lambda: G.dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2),
    }
    then = {"fact_sales": lambda w: G.fact_sales(silver.crm_sales_details, w["dim_products"], w["dim_customers"])}
    if with_report:
        then["report_customers"] = lambda w: R.report_customers(w["fact_sales"], w["dim_customers"], as_of)
    return _result(spark, warehouse.publish("gold", dims, then))


def warehouse_refresh(spark: SparkSession, feed_root: str, warehouse: Warehouse, as_of=None) -> DataFrame:
    """Runs the bronze, silver and gold loads in order. Each layer switches to
    its new versions atomically, so a rerun, or a restart after a stop, leaves
    every layer at a complete version. The audit table gets a row for the run
    beside those of its tables. Returns ``(layer, table_name, row_count)`` for
    the tables loaded."""
    run_id, started, frames = new_run_id(), time.monotonic(), []
    for layer, run in [
        ("bronze", lambda: load_bronze(spark, feed_root, warehouse)),
        ("silver", lambda: load_silver(spark, warehouse, as_of)),
        ("gold", lambda: load_gold(spark, warehouse, as_of)),
    ]:
        try:
            loaded = run()
        except Exception as exc:
            warehouse.log_run(run_id, time.monotonic() - started, f"{layer}: {exc}")
            raise
        frames.append(loaded.select(F.lit(layer).alias("layer"), "table_name", "row_count"))
    warehouse.log_run(run_id, time.monotonic() - started)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_profile(warehouse: Warehouse) -> DataFrame:
    """Every committed warehouse table with its layer and row count, counted
    by one Spark job over all tables."""
    spark = warehouse.spark
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count"
        )
        for layer in LAYERS
        for table, df in sorted(warehouse.read_layer(layer).items())
    ]
    if not counts:
        return spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Customers are laid out by ranges of ids, sales lines by months.
IDS_PER_PART = 1_000_000


def customer_part(ids_per_part: int = IDS_PER_PART) -> Column:
    return F.concat(F.lit("id"), F.floor(F.col("cst_id") / ids_per_part).cast("string"))


def sales_part() -> Column:
    return F.concat(F.lit("m"), F.coalesce(F.date_format("sls_order_dt", "yyyy-MM"), F.lit("none")))


def upsert_silver_customers(
    spark: SparkSession,
    warehouse: Warehouse,
    batch: DataFrame,
    loaded_at: dt.datetime | None = None,
    ids_per_part: int = IDS_PER_PART,
) -> int:
    """Applies a batch of raw CRM customer rows to the silver customer table and
    returns how many customers changed.

    The kept row of a customer is chosen among all raw rows seen so far, by the
    rule of a full clean, so the batch's new rows are also added to the bronze
    table. Only id ranges with a changed customer are written again; a customer
    whose kept row stays the same keeps its load time, and a batch that was
    applied before changes nothing. Rows without an id are ignored."""
    batch = batch.select(*BRONZE["crm_cust_info"].names).where("cst_id is not null")
    seen = warehouse.read("bronze", "crm_cust_info").join(batch.select("cst_id").distinct(), "cst_id", "left_semi")
    path = scratch_path(spark, "customer-batch")
    batch.exceptAll(seen.select(*batch.columns)).write.parquet(f"{path}/new")
    new = spark.read.schema(batch.schema).parquet(f"{path}/new")
    kept = S.silver_crm_cust_info(seen.unionByName(new), loaded_at)
    now = warehouse.read("silver", "crm_cust_info").alias("now")
    same = [F.col(f"kept.{c}").eqNullSafe(F.col(f"now.{c}")) for c in kept.columns if c not in ("cst_id", "dwh_create_date")]
    kept.alias("kept").join(now, [F.col("kept.cst_id") == F.col("now.cst_id"), *same], "left_anti").write.parquet(f"{path}/changed")
    changed = spark.read.schema(kept.schema).parquet(f"{path}/changed")

    if not new.isEmpty():
        warehouse.append("bronze", "crm_cust_info", new)
    part = customer_part(ids_per_part)
    parts = [r["part"] for r in changed.select(part.alias("part")).distinct().collect()]  # one short text per id range
    if parts:
        warehouse.replace_parts(
            "silver", "crm_cust_info", part, parts,
            lambda old: old.join(changed, "cst_id", "left_anti").unionByName(changed),
        )
    return changed.count()


def replace_sales_month(
    warehouse: Warehouse, month: dt.date, correction: DataFrame, loaded_at: dt.datetime | None = None
) -> None:
    """Replaces the silver sales lines ordered in ``month`` (any day of it) by a
    corrected delivery of raw lines; other months and undated lines stay as
    they are. A correction with a line outside the month is refused."""
    lines = S.silver_crm_sales_details(correction, loaded_at)
    inside = F.coalesce(F.trunc("sls_order_dt", "month") == F.lit(month.replace(day=1)), F.lit(False))
    if not lines.where(~inside).isEmpty():
        raise ValueError(f"The correction for {month:%Y-%m} has lines that were not ordered in that month")
    warehouse.replace_parts(
        "silver", "crm_sales_details", sales_part(), [f"m{month:%Y-%m}"],
        lambda old: old.where(~inside).unionByName(lines),
    )
