"""Column expressions with the warehouse's arithmetic and calendar semantics.

The business rules were written for an engine whose integer division truncates,
whose ``AVG`` of integers stays an integer, and whose date differences count
calendar boundaries. Spark's own operators behave differently (``/`` returns a
double, ``avg`` a double, ``months_between`` a fraction), so every rule goes
through these helpers instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncating towards zero; NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", _col(a), F.nullif(_col(b), F.lit(0)))


def iavg(c: ColumnOrName) -> Column:
    """Integer mean: ``sum(c) div count(c)``, NULLs ignored (an aggregate)."""
    return idiv(F.sum(_col(c)), F.count(_col(c)))


def years(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Calendar-year boundaries from ``a`` to ``b`` (31 Dec to 1 Jan counts 1)."""
    return F.year(_col(b)) - F.year(_col(a))


def months(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Calendar-month boundaries from ``a`` to ``b`` (31 Jan to 1 Feb counts 1)."""
    return years(a, b) * F.lit(12) + F.month(_col(b)) - F.month(_col(a))


def as_date(value: str | dt.date | None) -> Column:
    """A reporting date as a literal; ``None`` means today's date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def code(c: ColumnOrName) -> Column:
    """Normalised form of a code for matching: spaces trimmed, upper case."""
    return F.upper(F.trim(_col(c)))


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Maps codes or synonyms to labels regardless of case and surrounding spaces.

    NULL, blank and unknown codes map to ``default``.
    """
    key = code(c)
    out = None
    for raw, label in mapping.items():
        cond = key == F.lit(raw.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def parse_yyyymmdd(c: ColumnOrName) -> Column:
    """An integer ``yyyyMMdd`` date as a DATE; NULL unless it has exactly eight
    digits and names a real calendar day (so 0, 5489 and 20190231 become NULL).

    Computed with integer arithmetic rather than a text pattern, and kept
    compact: the optimizer may inline it several times into one filter."""
    v = _col(c)
    year = F.call_function("div", v, F.lit(10000)).cast("int")
    month = (F.call_function("div", v, F.lit(100)) % 100).cast("int")
    day = (v % 100).cast("int")
    first = F.make_date(year, month, F.lit(1))
    return F.when(
        v.between(10000000, 99999999) & month.between(1, 12) & (day >= 1),
        F.when((day <= 28) | (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1)),
    )


def concat_names(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, a space, last name; a NULL part reads as empty."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))
