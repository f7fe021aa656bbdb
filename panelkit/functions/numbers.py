"""Numeric parsing and arithmetic with SQL NULL semantics.

Under ANSI mode a division by zero or an out-of-range cast raises; the
helpers here return NULL instead, which is what the panel model wants for an
undefined statistic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as text: optional sign, digits with an optional
# fraction, optional exponent.  Anything else (NaN, '..', hex, suffixes) is
# not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_finite_double(text: Column | str, strip: bool = True) -> Column:
    """Text read as a finite double, else NULL."""
    from panelkit.functions.text import strip_ws

    t = strip_ws(text) if strip else _col(text)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_whole_int(text: Column | str) -> Column:
    """Text read as a whole number that fits an int ('2016.0' gives 2016), else NULL."""
    d = parse_finite_double(text)
    return F.when(
        (d == F.floor(d)) & (d >= F.lit(-2147483648.0)) & (d <= F.lit(2147483647.0)),
        d.cast("int"),
    )


def finite(c: Column | str) -> Column:
    """NULL for NaN and infinities."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b as double, NULL when b is zero or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def floor_mod(a: Column | str, b: Column | str) -> Column:
    """Remainder taking the divisor's sign (7 % -3 = -2); NULL when b is zero."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    rest = F.when(b != F.lit(0.0), a % b)
    return F.when((rest != 0) & ((rest < 0) != (b < 0)), rest + b).otherwise(rest)


def clamp_unit(c: Column | str) -> Column:
    """Clamp to [-1, 1], keeping NULL (least/greatest would skip it)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x)))
