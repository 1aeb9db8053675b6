"""Tolerant text-to-number parsing: bad text becomes 0, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, ASCII digits only, nothing around it.
_INT_TEXT = r"\A[+-]?[0-9]+\z"

# A decimal number with optional sign, fraction and exponent, possibly
# surrounded by ASCII white space; group 1 is the number itself.
_DECIMAL_TEXT = (
    r"\A[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*\z"
)


def finite_or_zero(x: Column) -> Column:
    """Null, NaN and infinite doubles become 0.0 (NaN fails every comparison)."""
    y = F.coalesce(x, F.lit(0.0))
    return F.when(F.abs(y) < F.lit(float("inf")), y).otherwise(F.lit(0.0))


def parse_int(c: Column) -> Column:
    """Text to int: ASCII digits with an optional sign, in 32-bit range; else 0."""
    return F.coalesce(
        F.when(c.rlike(_INT_TEXT), c.try_cast("int")), F.lit(0)
    ).cast("int")


def parse_double(c: Column) -> Column:
    """Text to double as a JVM number parser reads it; bad or non-finite text is 0.0."""
    return finite_or_zero(c.try_cast("double"))


def decimal_text(c: Column) -> Column:
    """The number inside plain decimal text, or '' when the text is not one."""
    return F.regexp_extract(c, _DECIMAL_TEXT, 1)


def decimal_value(text: Column) -> Column:
    """A finite double from ``decimal_text`` output; '' and out-of-range values are 0.0."""
    return finite_or_zero(F.when(text != F.lit(""), text.try_cast("double")))


def parse_decimal(c: Column) -> Column:
    """Plain decimal text (sign, fraction, exponent, white space around) to a
    finite double; anything else, NaN or infinity is 0.0."""
    number = F.regexp_extract(c, _DECIMAL_TEXT, 1)
    return finite_or_zero(F.when(number != F.lit(""), number.try_cast("double")))
