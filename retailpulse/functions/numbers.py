"""Numeric column expressions: reading numbers stored as text, exact rounding.

Every expression here is a built-in Spark Column, so it stays inside whole-stage
code generation.  Reports round fractions of integer counts half away from zero
on the exact fraction, which floating point division cannot guarantee (29/200
is 0.14499... as a double), so the rounding is done in integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUM_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def int_text(col) -> Column:
    """Text holding an optional sign and digits (outer spaces allowed) as a bigint, else null.

    '12.0', '' and 'n/a' are null; so is a value outside the bigint range.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def num_text(col) -> Column:
    """Text holding a plain decimal number (optional sign, exponent, outer spaces) as a double, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_NUM_TEXT), F.trim(c).try_cast("double")).otherwise(F.lit(None).cast("double"))


def _floor_div(x: Column, m: Column) -> Column:
    # exact integer quotient of non-negative longs, without a floating point step
    return ((x - F.pmod(x, m)) / m).cast("long")


def round2_fraction(n, d) -> Column:
    """n / d rounded to 2 decimal places, half away from zero, for integer n and d.

    Null when d is null or 0.  Computed as floor((200|n| + |d|) / (2|d|)) / 100
    with the sign of n/d, so ties such as 29/200 round to 0.15 exactly.
    """
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    a = F.abs(n).cast("long")
    b = F.abs(d).cast("long")
    q = _floor_div(a * 200 + b, b * 2)
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, sign * q / 100.0)


def pct_change(cur, prev) -> Column:
    """Week-over-week change (cur - prev) / prev of integer counts, rounded to 2 places.

    Null when prev is null or 0, or when cur is null.
    """
    cur = F.col(cur) if isinstance(cur, str) else cur
    prev = F.col(prev) if isinstance(prev, str) else prev
    return round2_fraction(cur - prev, prev)


def ratio(num, den) -> Column:
    """num / den rounded to 2 places half away from zero; null when den is 0 or null."""
    return round2_fraction(num, den)


def parse_quantity(col) -> Column:
    """'12,345' -> 12345 as a bigint; blanks and other text are null."""
    c = F.col(col) if isinstance(col, str) else col
    return int_text(F.regexp_replace(c, ",", ""))


def parse_percent(col, pattern: str) -> Column:
    """The number captured by group 1 of pattern, divided by 100; null when absent."""
    c = F.col(col) if isinstance(col, str) else col
    txt = F.regexp_extract(c, pattern, 1)
    return num_text(F.regexp_replace(txt, ",", "")) / 100.0
