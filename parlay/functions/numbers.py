"""Numeric parsing and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent. Words such as
# "NaN", "Infinity", "None" and Spark's lenient suffixes ("1d") do not match.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
# Digits with at most one dot, what is left of an amount after stripping.
AMOUNT_PATTERN = r"^(\d+\.?\d*|\.\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text, finite_only: bool = True) -> Column:
    """Text -> double. Blank, words and malformed numbers give null.

    With ``finite_only`` an overflowing value (``1e400``) is null as well;
    otherwise it is kept as an infinity so callers can report it.
    """
    t = F.trim(_col(text))
    # The pattern is the costly part, so it stands in the expression only once.
    value, matches = t.try_cast("double"), t.rlike(DECIMAL_PATTERN)
    return F.when(matches & finite(value) if finite_only else matches, value)


def parse_integer_text(text) -> Column:
    """Trimmed text that is a whole number -> int, else null ("WC" -> null)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_amount(text) -> Column:
    """Money-like text -> double: keep only digits and dots, then parse.

    ``$1,250,000`` -> 1250000, ``-5`` -> 5 (signs are dropped),
    ``1.000.000`` -> null (two dots is not a number).
    """
    kept = F.regexp_replace(_col(text), r"[^0-9.]", "")
    return F.when(kept.rlike(AMOUNT_PATTERN), kept.try_cast("double"))


def finite(c) -> Column:
    """True for non-null values that are neither NaN nor infinite."""
    # NaN compares greater than every number in Spark.
    return F.coalesce(F.abs(_col(c)) < F.lit(float("inf")), F.lit(False))


def log_ratio(numer, denom) -> Column:
    """ln(numer / denom) when both are finite and > 0, else null.

    NaN compares greater than every number in Spark, so finiteness is
    checked explicitly before the sign test.
    """
    a, b = _col(numer), _col(denom)
    ok = finite(a) & finite(b) & (a > 0) & (b > 0)
    return F.when(ok, F.log(a / b))
