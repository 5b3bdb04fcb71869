"""Numeric helpers and parsing of user-entered coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barograph.functions.columns import ColumnOrName, as_column
from barograph.schemas import COORDINATE_TYPE

REPORT_DECIMALS = 9

_DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not NaN or infinite; null for null. Supports Parquet pushdown."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def round_for_report(value: ColumnOrName) -> Column:
    """Round a double to remove floating-point noise that depends on summation order."""
    return F.round(value, REPORT_DECIMALS)


def is_decimal_number(text: ColumnOrName) -> Column:
    """Check whether text is numeric, allowing a sign, an exponent and surrounding spaces."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_coordinate(text: ColumnOrName) -> Column:
    """Parse text as degrees, rounded HALF_UP to six decimals; null if non-numeric or too large."""
    trimmed = F.trim(text)
    magnitude = F.abs(trimmed.try_cast("double"))
    # Handle extreme exponents as doubles; the decimal cast would expand them digit by digit.
    degrees = F.when(magnitude < 1e-7, F.lit(0).cast(COORDINATE_TYPE)).when(
        magnitude < 1e4, trimmed.try_cast(COORDINATE_TYPE)
    )
    return F.when(is_decimal_number(text), degrees)
