"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands for a missing value in the feeds, compared trimmed and lower-cased.
NULL_LIKE_TOKENS = ["null", "nan", "none", "na"]


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_region(c: str | Column) -> Column:
    """Regions are compared lower-cased and without outer blanks."""
    return F.lower(F.trim(col_or(c)))


def norm_banner(c: str | Column) -> Column:
    """Banners are compared upper-cased and without outer blanks."""
    return F.upper(F.trim(col_or(c)))


def strip_leading_zeros(c: str | Column) -> Column:
    """Article numbers arrive zero-padded in one feed; the canonical form has no padding."""
    return F.regexp_replace(F.trim(col_or(c)), r"^0+(?=.)", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_missing(c: str | Column, data_type: str) -> Column:
    """Missing as the feeds mean it: NULL, NaN, blank text or a null-like token."""
    x = col_or(c)
    if data_type in ("double", "float"):
        return x.isNull() | F.isnan(x)
    if data_type == "string":
        t = F.lower(F.trim(x))
        return x.isNull() | (t == "") | t.isin(NULL_LIKE_TOKENS)
    return x.isNull()


def safe_div(a: Column, b: Column) -> Column:
    """Division that gives NULL on a zero or NULL denominator (ANSI mode raises otherwise)."""
    return F.try_divide(a, F.when(b == 0, F.lit(None)).otherwise(b))


def ln1p(c: Column) -> Column:
    return F.log1p(c.cast("double"))


def guard(df: DataFrame, failing: Column, message: str) -> DataFrame:
    """Fail the job lazily when ``failing`` holds, without an extra action.

    ``failing`` is a boolean built from scalar subqueries (``DataFrame.scalar``);
    the check runs inside the same job that produces ``df``.
    """
    return df.where(F.when(failing, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two equally long numeric arrays."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))
    nb = F.sqrt(F.aggregate(F.transform(b, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))
    return safe_div(dot, na * nb)
