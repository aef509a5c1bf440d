"""Generic data-quality operators. Each returns the offending rows (or a
profile) as a DataFrame, so a check is a query like any other and its findings
can be counted, stored or inspected.

Checks that compare a large table against a key set first reduce the large
side to its distinct keys (partial aggregation runs before the shuffle), find
the failing keys there, and only then pick the failing rows with a semi join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.exprs import as_date


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row, plus the NULL key whatever its count:
    ``(key_value, row_count)``."""
    g = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return g.filter((F.col("row_count") > 1) | F.col("key_value").isNull())


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values on more than one row: ``(key_value, duplicate_count)``."""
    g = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("duplicate_count")
    )
    return g.filter(F.col("duplicate_count") > 1)


def check_whitespace(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values with a leading or trailing space (U+0020): ``(column_name, value,
    row_count)``. NULL never fails."""
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    bad = long.filter(F.col("value") != F.trim(F.col("value")))
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def profile_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column (NULL included) with their row counts:
    ``(value, row_count)``."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or negative; zero passes."""
    return df.filter(F.col(col).isNull() | (F.col(col) < 0))


def check_validity_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end before they start; a NULL end never fails."""
    return df.filter(F.col(end) < F.col(start))


def int_date_fails(c: Column, lo: int = 19000101, hi: int = 20500101) -> Column:
    """An integer ``yyyyMMdd`` date that is not positive, not eight digits long,
    or outside ``[lo, hi]``; NULL passes."""
    return (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)


def check_int_dates(df: DataFrame, cols: Sequence[str], lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Failing integer dates per column, 0 shown as NULL: ``(column_name, value,
    row_count)``."""
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    bad = long.filter(int_date_fails(F.col("value"), lo, hi))
    return bad.groupBy("column_name", F.nullif(F.col("value"), F.lit(0)).alias("value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def check_date_order(df: DataFrame, first: str, *later: str) -> DataFrame:
    """Rows whose ``first`` date is after any of the ``later`` dates; a NULL
    comparison does not fail."""
    cond = None
    for c in later:
        term = F.coalesce(F.col(first) > F.col(c), F.lit(False))
        cond = term if cond is None else cond | term
    return df.filter(cond)


def sales_inconsistent(sales: Column, quantity: Column, price: Column) -> Column:
    """Sales differ from quantity times price, or any of the three is missing
    or not positive."""
    return (
        (sales.cast("double") != quantity.cast("double") * price.cast("double"))
        | sales.isNull()
        | quantity.isNull()
        | price.isNull()
        | (sales <= 0)
        | (quantity <= 0)
        | (price <= 0)
    )


def check_sales_consistency(df: DataFrame, sales: str, quantity: str, price: str) -> DataFrame:
    """Distinct failing (sales, quantity, price), sorted ascending, NULLs first."""
    bad = df.filter(sales_inconsistent(F.col(sales), F.col(quantity), F.col(price)))
    cols = [sales, quantity, price]
    return bad.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def check_date_range(df: DataFrame, col: str, lo: str | dt.date, as_of: str | dt.date | None = None) -> DataFrame:
    """Distinct non-NULL dates before ``lo`` or after ``as_of``."""
    c = F.col(col)
    return df.filter((c < as_date(lo)) | (c > as_date(as_of))).select(col).distinct()


def missing_keys(child_keys: DataFrame, parent_keys: DataFrame, null_safe: bool = False) -> DataFrame:
    """Distinct child key values with no parent: a key-sized anti join.
    With ``null_safe`` the NULL key is kept (it never matches)."""
    c = child_keys.toDF("_k").distinct()
    if not null_safe:
        c = c.filter(F.col("_k").isNotNull())
    p = parent_keys.toDF("_pk").filter(F.col("_pk").isNotNull()).distinct()
    return c.join(p, F.col("_k") == F.col("_pk"), "left_anti")


def check_foreign_key(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row; a NULL child key is
    not reported."""
    known = parent.select(F.col(parent_key).alias("_pk"))
    return child.where(F.col(key).isNotNull()).join(known, F.col(key) == F.col("_pk"), "left_anti")


def check_star_integrity(
    fact: DataFrame, dims: Sequence[tuple[str, DataFrame]]
) -> DataFrame:
    """Fact rows whose key matches no row of its dimension, for any of the
    ``(key, dimension)`` pairs; NULL keys never match and so are reported."""
    out = fact
    flags = []
    for i, (key, dim) in enumerate(dims):
        missing = missing_keys(fact.select(key), dim.select(key), null_safe=True)
        flag = f"__missing_{i}"
        missing = missing.select(F.col("_k").alias(f"__key_{i}"), F.lit(True).alias(flag))
        out = out.join(missing, F.col(key).eqNullSafe(F.col(f"__key_{i}")), "left")
        flags.append(flag)
    cond = None
    for flag in flags:
        cond = F.col(flag).isNotNull() if cond is None else cond | F.col(flag).isNotNull()
    return out.filter(cond).select(*fact.columns)


def column_null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, Spark SQL type, NULL count and table
    row count, from a single aggregation pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__nulls_{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"__nulls_{i}").cast("long").alias("null_count"),
                F.col("__rows").cast("long").alias("row_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))
