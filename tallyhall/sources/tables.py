"""Reading the six bronze tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet`` under the
given root. Columns are selected and cast to the declared bronze schema, so a
source whose physical types drift (an INT id written as BIGINT, say) still
yields the declared types, and only the declared columns reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.schemas import BRONZE


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One bronze table, projected and cast to its declared schema."""
    schema = BRONZE[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Bronze:
    """The six raw feeds as DataFrames."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in BRONZE]


def read_bronze(spark: SparkSession, root: str) -> Bronze:
    """All six bronze tables under ``root``."""
    return Bronze(**{name: read_table(spark, root, name) for name in BRONZE})
