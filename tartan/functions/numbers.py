"""Numeric parsing and integer conversion that never raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Spark's cast also accepts NaN, Infinity, hexadecimal and "1d". Restricted to these characters, it accepts
# exactly the decimal numbers: a sign, digits with at most one point, an exponent and surrounding whitespace.
DECIMAL_CHARS_PATTERN = r"\A[0-9+\-.eE \t]*\z"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinity. Spark sorts NaN above infinity, so one comparison covers both."""
    return (F.abs(value) < float("inf")).eqNullSafe(True)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for any other text."""
    return F.when(text.rlike(DECIMAL_CHARS_PATTERN), text.try_cast("double"))


def parse_numbers(fields: Column) -> Column:
    """Parse an array of decimal strings as doubles. An invalid field yields a null array or a null element."""
    return F.when(
        F.concat_ws("", fields).rlike(DECIMAL_CHARS_PATTERN),
        fields.try_cast("array<double>"),
    )


def truncate(value: Column) -> Column:
    """Truncate toward zero to a 32-bit integer, clamping on overflow. NaN becomes 0 and null stays null."""
    return (
        F.when(F.isnan(value), 0)
        .when(value >= INT_MAX, INT_MAX)
        .when(value <= INT_MIN, INT_MIN)
        .otherwise(value.cast("int"))
    )


def truncate_all(values: Column) -> Column:
    """Apply `truncate` to every element, using Spark's codegen cast when the whole array is in range."""
    in_range = (F.array_max(values) <= INT_MAX) & (F.array_min(values) >= INT_MIN)
    return F.when(in_range, values.cast("array<int>")).otherwise(
        F.transform(values, truncate)
    )
