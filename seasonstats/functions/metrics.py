"""Batting rate ``Column`` builders.

All rates are JVM expressions that stay inside whole-stage code generation.
Counts are widened to ``bigint`` before arithmetic so that sums and multiples
cannot overflow under ANSI mode, and every quotient goes through
``try_divide`` so that a zero denominator gives NULL instead of an error.
NULL inputs are never read as 0 unless a builder says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonstats.schemas import SACRIFICE_FLY_ERA


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def _long(name: str | Column) -> Column:
    return _c(name).cast("bigint")


def batting_avg(hits: str | Column = "hits", ab: str | Column = "ab") -> Column:
    """Batting average ``hits / ab``, unrounded; NULL on a NULL input or 0 at-bats."""
    return F.try_divide(_long(hits), _long(ab)).cast("double")


def singles(hits="hits", doubles="doubles", triples="triples", hr="hr") -> Column:
    """Singles: hits that were not extra-base hits."""
    return _long(hits) - _long(doubles) - _long(triples) - _long(hr)


def total_bases(hits="hits", doubles="doubles", triples="triples", hr="hr") -> Column:
    """Total bases ``1B + 2*2B + 3*3B + 4*HR``, written as ``H + 2B + 2*3B + 3*HR``."""
    return _long(hits) + _long(doubles) + 2 * _long(triples) + 3 * _long(hr)


def slg(hits="hits", doubles="doubles", triples="triples", hr="hr", ab="ab") -> Column:
    """Slugging percentage ``total_bases / ab``."""
    return F.try_divide(total_bases(hits, doubles, triples, hr), _long(ab)).cast("double")


def obp_numerator(hits="hits", bb="bb", hbp="hbp") -> Column:
    return _long(hits) + _long(bb) + _long(hbp)


def obp_modern(hits="hits", bb="bb", hbp="hbp", ab="ab", sf="sf") -> Column:
    """On-base percentage with sacrifice flies: ``(H+BB+HBP) / (AB+BB+HBP+SF)``."""
    den = _long(ab) + _long(bb) + _long(hbp) + _long(sf)
    return F.try_divide(obp_numerator(hits, bb, hbp), den).cast("double")


def obp_early(hits="hits", bb="bb", hbp="hbp", ab="ab") -> Column:
    """On-base percentage before sacrifice flies counted: ``(H+BB+HBP) / (AB+BB+HBP)``."""
    den = _long(ab) + _long(bb) + _long(hbp)
    return F.try_divide(obp_numerator(hits, bb, hbp), den).cast("double")


def obp(yearid="yearid", hits="hits", bb="bb", hbp="hbp", ab="ab", sf="sf",
        sf_from: int = SACRIFICE_FLY_ERA) -> Column:
    """Era-dependent on-base percentage.

    From season ``sf_from`` on, sacrifice flies count in the denominator and a
    NULL ``sf`` makes the rate NULL; before it ``sf`` is ignored even when
    present. Both eras land in one column, the same rows as a union of the
    two disjoint era filters but in one scan.
    """
    return (
        F.when(_c(yearid) >= sf_from, obp_modern(hits, bb, hbp, ab, sf))
        .when(_c(yearid) < sf_from, obp_early(hits, bb, hbp, ab))
    )


def ops(obp_col="obp", slg_col="slg") -> Column:
    """On-base plus slugging; NULL when either part is NULL."""
    return (_c(obp_col) + _c(slg_col)).cast("double")


def rounded_batting_avg(hits="hits", ab="ab") -> Column:
    """The three-decimal batting average of the text report.

    NULL counts read as 0. No hits gives 0, even for 0-for-0. Otherwise the
    quotient is taken in single precision (nearest float to ``h / a``; the
    double quotient rounded to float is the correctly rounded float result),
    and its value is rounded to 3 decimals with exact halves going to even,
    so 1/16 gives 0.062, 1/80 gives 0.013 and 7/80 gives 0.087. Hits without
    an at-bat would be an infinite average and give NULL.
    """
    h = F.coalesce(_long(hits), F.lit(0))
    a = F.coalesce(_long(ab), F.lit(0))
    quotient = F.try_divide(h, a).cast("float").cast("double")
    return F.when(h == 0, F.lit(0.0)).otherwise(F.bround(quotient, 3)).cast("double")


def format_rounded(value: str | Column) -> Column:
    """Render a three-decimal number with a point and no trailing zeros or point.

    ``0 -> '0'``, ``0.25 -> '0.25'``, ``1 -> '1'``; NULL renders as NULL.
    """
    text = F.format_string("%.3f", _c(value))
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(_c(value).isNotNull(), trimmed)


def sum_or_null(col: str | Column) -> Column:
    """Sum of the non-NULL values as ``bigint``; NULL only when all are NULL."""
    return F.sum(_long(col))
