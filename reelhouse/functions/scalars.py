"""Scalar column functions.

Everything here builds Catalyst expressions from ``pyspark.sql.functions`` so
that the work stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.schemas import MARKER

# A plain integer: optional sign and decimal digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent (no NaN, Infinity or commas).
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, strip_spaces: bool = False) -> Column:
    """Text to a 32-bit int, or NULL.

    Accepts an optional sign and digits only, within the int range; '1.5',
    '1e3', 'NaN' and '' give NULL. With ``strip_spaces`` outer spaces are
    allowed (tabs are not).
    """
    s = _col(c)
    if strip_spaces:
        s = F.trim(s)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_double(c: str | Column, strip_spaces: bool = False) -> Column:
    """Text to a double, or NULL: a decimal number, exponent allowed.

    '7,5', 'NaN' and 'Infinity' give NULL. With ``strip_spaces`` outer spaces
    are allowed.
    """
    s = _col(c)
    if strip_spaces:
        s = F.trim(s)
    return F.when(s.rlike(DOUBLE_PATTERN), s.try_cast("double"))


def nullify_markers(c: str | Column, markers: Iterable[str]) -> Column:
    """NULL when the value equals one of ``markers`` exactly, else the value."""
    s = _col(c)
    return F.when(~s.isin(list(markers)), s)


def is_marker_or_null(c: str | Column, marker: str = MARKER) -> Column:
    """True when the value is NULL or exactly the missing-value marker."""
    s = _col(c)
    return s.isNull() | (s == F.lit(marker))


def text_length(c: str | Column) -> Column:
    """Length in characters not counting trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def split_with_default(c: str | Column, default: str = "Unknown") -> Column:
    """Comma list to array; NULL becomes ``[default]``; tokens kept as they are."""
    s = _col(c)
    return F.when(s.isNull(), F.array(F.lit(default))).otherwise(F.split(s, ",", -1))


def split_tokens(c: str | Column, drop_empty: bool = True) -> Column:
    """Comma list to an array of space-trimmed, distinct tokens (NULL stays NULL)."""
    tokens = F.transform(F.split(_col(c), ",", -1), lambda t: F.trim(t))
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != F.lit(""))
    return F.array_distinct(tokens)


def log_weighted_score(value: str | Column, weight: str | Column) -> Column:
    """``value * log10(weight)``; NULL when either is NULL or weight is 0."""
    return _col(value) * F.log10(F.nullif(_col(weight), F.lit(0)))


def round_half_up_exact(c: str | Column) -> Column:
    """Round a non-negative double to 2 decimals, half away from zero, from its
    exact binary value.

    ``round`` rounds the shortest decimal text of a double, so 1.005 (stored
    as 1.00499999...) becomes 1.01. The two only differ when that text ends
    exactly on a half (three decimals, the last one 5). For those values the
    product ``x * 1000`` is compared exactly with the integer of thousandths
    through Dekker's error-free product, and the direction is chosen from the
    sign of the exact difference.
    """
    x = _col(c)
    text = x.cast("string")
    tie = text.rlike(r"^[0-9]+\.[0-9][0-9]5$")
    thousandths = F.regexp_replace(text, r"\.", "").try_cast("bigint").cast("double")
    # Dekker split of x into a high and low half, exact under IEEE arithmetic.
    big = x * F.lit(134217729.0)
    hi = big - (big - x)
    lo = x - hi
    prod = x * F.lit(1000.0)
    err = (hi * F.lit(1000.0) - prod) + lo * F.lit(1000.0)
    diff = prod - thousandths
    at_or_above = (diff > 0) | ((diff == 0) & (err >= 0))
    up = (thousandths + F.lit(5.0)) / F.lit(10.0)
    down = (thousandths - F.lit(5.0)) / F.lit(10.0)
    exact = F.when(at_or_above, up).otherwise(down) / F.lit(100.0)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(tie, exact).otherwise(F.round(x, 2))
