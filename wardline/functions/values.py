"""Parse typed values from the feed's string columns. Invalid input yields null and never fails a job.

Each function takes a column name and builds a single SQL expression. Wide projections apply these to
about twenty columns, and one JVM call per column builds the plan much faster than one per operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    TimestampType,
)

_INTEGER_PATTERN = r"^ *[+-]?[0-9]{1,18} *$"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
_STARTS_WITH_YEAR = r"^ *[0-9]{4}(-| *$)"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def _cast_to_string_sql(name: str) -> str:
    return f"CAST({quote_identifier(name)} AS STRING)"


def trimmed(name: str) -> Column:
    """Trim leading and trailing spaces. Tabs, newlines and non-breaking spaces are preserved."""
    return F.expr(f"trim({_cast_to_string_sql(name)})")


def trim_to_null(name: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim({_cast_to_string_sql(name)}), '')")


def number(name: str) -> Column:
    """Cast the column to double. NaN and infinite values are accepted."""
    return F.expr(f"try_cast({quote_identifier(name)} AS DOUBLE)")


def float32(name: str) -> Column:
    """Cast the column directly to a 32-bit float, with no intermediate rounding."""
    return F.expr(f"try_cast({quote_identifier(name)} AS FLOAT)")


def whole_number(name: str) -> Column:
    """Parse an in-range integral value as bigint: '12', '12.0' and '1e3' are accepted, '12.5' yields null.

    The result is never converted through a double, so large values stay exact. Input with a fractional
    part or an exponent is rounded as a decimal and accepted only if no significant digit changes.
    """
    text = _cast_to_string_sql(name)
    # Range-check as a double first to reject extreme values before the decimal cast expands the exponent.
    in_range = f"abs(try_cast({text} AS DOUBLE)) BETWEEN 0.5 AND 1e19"
    rounded = (
        f"IF({in_range}, try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT), NULL)"
    )
    significant_digits = (
        "btrim(regexp_replace(CAST({} AS STRING), '[eE].*|[^0-9]', ''), '0')".format
    )
    return F.expr(
        f"""CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN CAST({text} AS BIGINT)
                 WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN
                     CASE {significant_digits(text)} WHEN '' THEN 0 WHEN {significant_digits(rounded)} THEN {rounded} END
            END"""
    )


def timestamp(name: str) -> Column:
    """Parse an ISO 8601 timestamp, applying any UTC offset. A bare year or month maps to the start of that period.

    The regex guard stops Spark from parsing '12:00:00' as noon today and '20250' as a year.
    """
    text = _cast_to_string_sql(name)
    return F.expr(
        f"IF({text} RLIKE r'{_STARTS_WITH_YEAR}', try_cast({text} AS TIMESTAMP), NULL)"
    )


def parse_as(name: str, data_type: DataType) -> Column:
    """Parse the column with the parser for `data_type`, falling back to `try_cast`."""
    parsers = {
        StringType: trimmed,
        LongType: whole_number,
        DoubleType: number,
        FloatType: float32,
        TimestampType: timestamp,
    }
    parser = parsers.get(type(data_type))
    return parser(name) if parser else F.col(quote_identifier(name)).try_cast(data_type)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a floating-point column with null."""
    return F.expr(
        f"IF(abs({quote_identifier(name)}) < double('Infinity'), {quote_identifier(name)}, NULL)"
    )


def positive_or_null(name: str) -> Column:
    """Replace zero and negative values in a numeric column with null."""
    return F.expr(f"IF({quote_identifier(name)} > 0, {quote_identifier(name)}, NULL)")


def null_flag(name: str) -> Column:
    """Return 1 if the column is null, else 0."""
    return F.expr(f"CASE WHEN {quote_identifier(name)} IS NULL THEN 1 ELSE 0 END")


def all_null(names: Sequence[str]) -> Column:
    """Return true if all the given columns are null."""
    return F.expr(" AND ".join(f"{quote_identifier(name)} IS NULL" for name in names))


def fingerprint(names: Sequence[str]) -> Column:
    """Compute a 128-bit hash of the columns, to compare and shuffle in place of a wide record.

    Spark's hash skips nulls, so null flags are hashed too, which distinguishes (null, 'a') from ('a', null).
    """
    hash_inputs = ", ".join(
        f"{quote_identifier(name)} IS NULL, {quote_identifier(name)}" for name in names
    )
    return F.expr(
        f"named_struct('high', xxhash64(1, {hash_inputs}), 'low', xxhash64(2, {hash_inputs}))"
    )
