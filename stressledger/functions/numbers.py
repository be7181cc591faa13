"""Strict numeric parsing of cell text."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Fast path for nearly all cells: these formats are too short to overflow, so one match is enough.
_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?[0-9][0-9]?)?\z"
_PLAIN_INTEGER_PATTERN = r"^[0-9]{1,9}\z"


def _is_decimal_sql(text: str) -> str:
    # A plain cast would also accept "1F", "NaN" and hexadecimal notation.
    return rf"{text} RLIKE r'^ *{DECIMAL_PATTERN} *\z'"


def to_reading(text: str) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces; null for any other text."""
    number = f"try_cast({text} AS DOUBLE)"
    is_finite = f"{_is_decimal_sql(text)} AND abs({number}) < double('inf')"
    return expr(
        f"CASE WHEN {text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' OR {is_finite} THEN {number} END"
    )


def checked_int_sql(text: str) -> str:
    """Return `checked_int` as a SQL string, for use inside a lambda or an aggregate."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"""CASE WHEN {text} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN try_cast({text} AS INT)
                    WHEN {_is_decimal_sql(text)} AND {number} = rint({number})
                    THEN try_cast({number} AS INT) END"""


def checked_int(text: str) -> Column:
    """Parse a 32-bit integer without truncation: "007" and "7.0" are 7, but "7.5" is null."""
    return expr(checked_int_sql(text))


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({number}) < double('inf') THEN {number} END")
