"""Reusable cleansing operators: DataFrame in, DataFrame out.

Each operator is one rule of the silver layer, written so it can be reused on
any table. All of them are narrow (no shuffle) except :func:`keep_latest` and
:func:`derive_validity`, which need the rows of one key together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.exprs import as_date, code, decode as decode_expr, idiv, parse_yyyymmdd


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drops rows with no business key (any of ``keys`` NULL)."""
    return df.dropna(subset=list(keys))


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Keeps the newest row per key: the largest ``newest`` value, a NULL losing
    to any value; ties go to the first row in ascending ``tiebreak`` order,
    NULLs first.

    Spark plans this as a partial top-1 per key before the shuffle, so a key
    with very many versions is reduced map-side instead of in one task.
    """
    order = [F.col(newest).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__latest_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strips leading and trailing spaces (U+0020 only) from ``cols``."""
    cols = set(cols)
    return df.select([F.trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def decode(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "n/a") -> DataFrame:
    """Maps codes in ``col`` to labels, ignoring case and surrounding spaces."""
    return df.withColumn(col, decode_expr(col, mapping, default))


def country_name(c: Column) -> Column:
    """Standard country name: DE means Germany; US, USA and United States mean
    United States; blank or NULL is ``n/a``; anything else passes through trimmed."""
    t = F.trim(c)
    return (
        F.when(F.upper(t) == "DE", F.lit("Germany"))
        .when(F.upper(t).isin("US", "USA", "UNITED STATES"), F.lit("United States"))
        .when(t.isNull() | (t == ""), F.lit("n/a"))
        .otherwise(t)
    )


def standardize_country(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, country_name(F.col(col)))


def category_id(c: Column) -> Column:
    """Category id of a product key: characters 1-5 with ``-`` made ``_``."""
    return F.replace(F.substring(c, 1, 5), F.lit("-"), F.lit("_"))


def product_number(c: Column) -> Column:
    """Product number of a product key: character 7 onward."""
    return F.substr(c, F.lit(7))


def split_product_key(df: DataFrame, col: str, cat_col: str = "cat_id") -> DataFrame:
    """Adds ``cat_col`` and replaces ``col`` by the product number."""
    return df.withColumn(cat_col, category_id(F.col(col))).withColumn(col, product_number(F.col(col)))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces NULLs by per-column defaults; other values (negatives too) stay."""
    return df.select(
        [F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in df.columns]
    )


def next_start_minus_one(start: str, keys: Sequence[str], tiebreak: Sequence[str]) -> Column:
    """End of a version: the next version's start date minus one day, versions
    of one key ordered by ``start`` then ``tiebreak`` (NULLs first); NULL for the
    last version."""
    w = Window.partitionBy(*keys).orderBy(
        F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]
    )
    return F.date_sub(F.lead(F.col(start)).over(w).cast("date"), 1)


def derive_validity(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Replaces ``end`` by the derived end date of each version."""
    return df.withColumn(end, next_start_minus_one(start, keys, tiebreak))


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``yyyyMMdd`` integers to DATE; anything not a real 8-digit day is NULL."""
    cols = set(cols)
    return df.select([parse_yyyymmdd(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def repaired_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Sales amount made consistent: ``trunc(quantity * |price|)`` when the raw
    amount is NULL, not positive, or differs from that product. A product beyond
    the range of INT can't be an amount, and leaves it NULL."""
    expected = quantity.cast("double") * F.abs(price.cast("double"))
    bad = sales.isNull() | (sales <= 0) | (sales.cast("double") != expected)
    return F.when(bad, expected.try_cast("int")).otherwise(sales)


def repaired_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Unit price made usable: raw ``sales div quantity`` when the price is NULL
    or not positive, else the price truncated to an integer."""
    return F.when(price.isNull() | (price <= 0), idiv(sales, quantity).try_cast("int")).otherwise(price.try_cast("int"))


def repair_sales(df: DataFrame, sales: str = "sls_sales", quantity: str = "sls_quantity", price: str = "sls_price") -> DataFrame:
    """Repairs sales and price in one projection, so both rules read the raw
    values rather than each other's result."""
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    new = {sales: repaired_sales(s, q, p), price: repaired_price(s, q, p)}
    return df.select([new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def strip_prefix_expr(c: Column, prefix: str = "NAS") -> Column:
    """Removes one leading ``prefix`` (any letter case)."""
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == prefix.upper(), F.substr(c, F.lit(n + 1))).otherwise(c)


def strip_prefix(df: DataFrame, col: str, prefix: str = "NAS") -> DataFrame:
    return df.withColumn(col, strip_prefix_expr(F.col(col), prefix))


def remove_separator(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Removes every ``sep`` from ``col``."""
    return df.withColumn(col, F.replace(F.col(col), F.lit(sep), F.lit("")))


def null_future_dates(df: DataFrame, col: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Dates after ``as_of`` become NULL; old dates stay."""
    return df.withColumn(col, F.when(F.col(col) <= as_date(as_of), F.col(col)))


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime | None = None, col: str = "dwh_create_date") -> DataFrame:
    """Adds the load timestamp (by default now), the same literal on every row."""
    return df.withColumn(col, F.lit(loaded_at or dt.datetime.now()).cast("timestamp_ntz"))


def conform(df: DataFrame, schema) -> DataFrame:
    """Selects and casts columns to a declared schema, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


__all__ = [
    "code",
    "conform",
    "country_name",
    "decode",
    "derive_validity",
    "drop_null_keys",
    "fill_missing",
    "keep_latest",
    "null_future_dates",
    "parse_int_dates",
    "remove_separator",
    "repair_sales",
    "repaired_price",
    "repaired_sales",
    "split_product_key",
    "stamp_load_time",
    "standardize_country",
    "strip_prefix",
    "trim_columns",
]
