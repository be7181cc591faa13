"""Helpers for building column expressions from Spark SQL strings."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# "$" is escaped because Spark substitutes "${...}" in SQL text, even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert `name="SQL expression"` pairs to aliased columns for `select` or `agg`."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return f"'{text.translate(_ESCAPES)}'"


def sql_literal_list(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals, for `IN (...)` or `array(...)`."""
    return ", ".join(sql_literal(value) for value in values)


def sql_constant(value: list | dict, sql_type: str) -> str:
    """Serialize a list or dict of any size as a single constant SQL expression."""
    return f"from_json({sql_literal(json.dumps(value))}, '{sql_type}')"


def sql_struct(expressions: Iterable[str]) -> str:
    """Pack expressions into a struct; struct comparison is field by field and null-safe."""
    return f"struct({', '.join(expressions)})"
