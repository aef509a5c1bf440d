"""Independent DuckDB statements of the row counts the layer loads report,
over the raw tables registered as views under their own names."""

from tallyhall.plans.gold_sql import over_star
from tallyhall.plans.reports_sql import REPORT_CUSTOMERS_BODY
from tallyhall.schemas import BRONZE, SILVER


def _counts(tables, prefix: str = "", layer: str | None = None) -> str:
    tag = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {tag}'{t}' AS table_name, count(*) AS row_count FROM {prefix}{t}" for t in tables
    )


GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales", "report_customers")

LOAD_SILVER_SQL = over_star(_counts(SILVER, prefix="silver_"))

LOAD_GOLD_SQL = over_star(f", {REPORT_CUSTOMERS_BODY} " + _counts(GOLD_TABLES))

TABLE_PROFILE_SQL = over_star(
    f", {REPORT_CUSTOMERS_BODY} "
    + "\nUNION ALL\n".join(
        [_counts(BRONZE, layer="bronze"), _counts(SILVER, prefix="silver_", layer="silver"), _counts(GOLD_TABLES, layer="gold")]
    )
)
