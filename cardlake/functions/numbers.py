"""Numeric helpers and lenient parsers that return null for malformed strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    try_divide,
    when,
)

from cardlake.schemas import AMOUNT_TYPE

_PLAIN_NUMBER = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)\s*\z"


def parse_doubles(col_names: Sequence[str]) -> Column:
    """Parse columns into an array of doubles. Accepts `NaN` and `Infinity`; overflows become null.

    Casting an array generates a loop. Casting each column would generate a method too large for
    the JVM to compile and take five times as long.
    """
    strings_sql = f"array({', '.join(f'`{col_name}`' for col_name in col_names)})"
    doubles_sql = f"try_cast({strings_sql} AS ARRAY<DOUBLE>)"
    is_overflow = "abs(number) = double('Infinity') AND NOT contains(text, 'Infinity')"
    return expr(
        f"""IF(array_max({doubles_sql}) < double('Infinity')
               AND array_min({doubles_sql}) > double('-Infinity'),
           {doubles_sql},
           zip_with({strings_sql}, {doubles_sql}, (text, number) -> IF({is_overflow}, NULL, number)))"""
    )


def parse_decimal(col_name: str, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Parse a column as a decimal, rounding ties away from zero. Overflows become null."""
    text = col(col_name)
    magnitude = F.abs(text.try_cast("double"))
    # Guard against extreme exponents such as 1e-999999999, which make even try_cast fail.
    zero = lit(0).cast(decimal_type)
    return when(magnitude < 1e-40, zero).when(
        magnitude < 1e40, text.try_cast(decimal_type)
    )


def parse_integer(col_name: str) -> Column:
    """Parse a column as an int, truncating any fraction. Scientific notation is not accepted."""
    text = col(col_name)
    int_part = regexp_replace(
        text, r"(?s)^\s*(?<sign>[+-]?)(?<digits>\d*).*", "${sign}0${digits}"
    )
    truncated = when(text.rlike(_PLAIN_NUMBER), int_part.try_cast("int"))
    return coalesce(text.try_cast("int"), truncated)


def log_bucket(col_name: str, resolution: int) -> Column:
    """Return a non-decreasing log-scale bucket index, with `resolution` buckets per factor of e."""
    value = f"double(`{col_name}`)"
    # The logarithm of a finite, non-zero double lies strictly between -746 and 710.
    magnitude = f"least(ln(abs({value})), 710D) + 746D"
    return expr(
        f"IF({value} = 0, 0L, floor(signum({value}) * ({magnitude}) * {resolution}))"
    )


def is_finite(value: Column) -> Column:
    """Return whether a double is finite. NaN is excluded because Spark sorts it above infinity."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
