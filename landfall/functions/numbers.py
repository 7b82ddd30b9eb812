"""Numeric conversions that return null for invalid values.

Every cast is guarded by a range check. `try_cast` would also work, but it throws and catches an
exception for each invalid value, which is slow on columns where such values are common.
"""

import math

from landfall.functions.sqltext import literal

_INTEGER_BITS = {"int": 32, "bigint": 64}
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_BIGINT_PATTERN = r"^ *[+-]?[0-9]{1,18} *\z"


def is_missing(number: str) -> str:
    """Check whether a number is null or NaN."""
    return f"({number} IS NULL OR isnan({number}))"


def is_finite(number: str) -> str:
    """Check whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def fits_integer(number: str, sql_type: str) -> str:
    """Check whether a double, truncated toward zero, fits in an `int` or `bigint`."""
    upper_bound = 2.0 ** (_INTEGER_BITS[sql_type] - 1)
    lower_bound = min(-upper_bound, math.nextafter(-upper_bound - 1, 0))
    return f"({number} >= {literal(lower_bound)} AND {number} < {literal(upper_bound)})"


def to_integer(number: str, sql_type: str) -> str:
    """Cast a double to an integer type, truncating toward zero; null on NaN or overflow."""
    return f"IF({fits_integer(number, sql_type)}, CAST({number} AS {sql_type}), NULL)"


def is_decimal_string(text: str) -> str:
    """Check whether a string is a decimal, with optional sign, fraction, exponent and spaces."""
    return f"({text} RLIKE {literal(_DECIMAL_PATTERN)})"


def is_bigint_string(text: str) -> str:
    """Check whether a string is an integer short enough to always fit in 64 bits."""
    return f"({text} RLIKE {literal(_BIGINT_PATTERN)})"


def parse_number(text: str, sql_type: str = "double") -> str:
    """Parse a decimal string as `double`, `int` or `bigint`; null if non-numeric or on overflow."""
    # Modulo infinity preserves finite values and turns infinity into NaN, avoiding a second parse.
    finite_value = f"nanvl(CAST({text} AS double) % double('Infinity'), NULL)"
    return (
        f"IF({is_decimal_string(text)}, try_cast({finite_value} AS {sql_type}), NULL)"
    )
