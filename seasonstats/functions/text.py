"""Text ``Column`` builders: name normalization and date assembly."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_name(value: str | None) -> str | None:
    """Trim spaces, lower-case, decompose and drop combining marks."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.strip(" ").lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


def normalize_name(col: str | Column) -> Column:
    """Fold a name for matching: trim spaces, lower-case, decompose, drop combining marks.

    ``' Muñez '`` and ``'munez'`` fold alike; letters that do not decompose,
    such as ``ø``, stay. Plain ASCII names are folded by Spark's own functions.
    Spark has no Unicode decomposition, so only the others are folded in Python.
    """
    name = F.col(col) if isinstance(col, str) else col
    plain = name.rlike(r"^[\x00-\x7F]*\z")
    return F.when(plain, F.lower(F.trim(name))).otherwise(_fold_names(F.when(~plain, name)))


def calendar_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date of (year, month, day), or NULL when a part is NULL or it is not a real date.

    The validity test runs before ``make_date``, which would raise under ANSI
    mode on an impossible date such as February 30.
    """
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    month_ok = y.between(1, 9999) & m.between(1, 12)
    first = F.make_date(y, m, F.lit(1))
    return F.when(month_ok, F.when(d.between(1, F.dayofmonth(F.last_day(first))),
                                   F.make_date(y, m, d)))


def whole_years_between(start: str | Column, end: str | Column) -> Column:
    """Completed years from date ``start`` to date ``end``; an anniversary on ``end`` counts."""
    s, e = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def issue_list(checks: list[tuple[str, Column]]) -> Column:
    """An array of the names whose check is true, in the order given."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def full_name(first: str = "namefirst", last: str = "namelast") -> Column:
    """First and last name, trimmed, with one space between; NULL when either is."""
    return F.concat(F.trim(F.col(first)), F.lit(" "), F.trim(F.col(last)))
