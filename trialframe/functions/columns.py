"""Column expressions with the semantics the analyses need.

Spark's defaults differ from what trial analysts expect in a few places: NaN
is a value (and poisons ``avg``), a dot in a name means a struct field, and
ANSI casts raise on bad text. These helpers make the intended behaviour
explicit and keep every expression inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Reference a column whose name may hold dots, spaces or slashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def _c(c: str | Column) -> Column:
    return col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so aggregates skip it, as missing values should be."""
    return F.nanvl(_c(c), F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/-infinity become NULL (NaN compares above infinity in Spark)."""
    x = _c(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def is_usable(c: str | Column) -> Column:
    """True when the double value is neither NULL nor NaN."""
    x = _c(c)
    return x.isNotNull() & ~F.isnan(x)


def usable_double(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL."""
    return nan_to_null(_c(c).cast("double"))


# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Detection limits ("<0.2"), "n/a", "-" and spreadsheet
# errors do not match.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_number(c: str | Column) -> Column:
    """Text read as a decimal number (``PLAIN_NUMBER_PATTERN``); anything else, or +/-inf, is NULL.

    Checked without a regular expression: the text may hold only digits,
    signs, a point and an exponent mark, and must cast to a finite double
    (the cast rejects misplaced marks). Words such as 'NaN' or 'Infinity'
    and type suffixes fail the character test.
    """
    s = F.trim(_c(c))
    only_number_chars = F.length(F.translate(s, "0123456789+-.eE", "")) == 0
    return F.when(only_number_chars & (F.length(s) > 0), finite_or_null(s.try_cast("double")))


# Dates typed into trial sheets: a calendar date, optionally with a time of day
# after a space or a 'T'. Only the date part is kept.
LENIENT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def lenient_date(c: str | Column) -> Column:
    """Parse 'YYYY-MM-DD' with an optional time part; junk and impossible dates are NULL."""
    s = F.trim(_c(c))
    return F.when(s.rlike(LENIENT_DATE_PATTERN), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def seeded_hash(key: str | Column, seed: int = 42) -> Column:
    """A portable 60-bit hash of '<seed>:<key>': the first 15 hex digits of its MD5.

    The same value is easy to compute in any SQL engine, so random splits,
    samples and folds are reproducible outside Spark and do not depend on
    partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def row_total(cols: Iterable[str | Column]) -> Column:
    """Sum across columns with a missing value counting as 0."""
    parts = [F.coalesce(_c(c), F.lit(0.0)) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total
