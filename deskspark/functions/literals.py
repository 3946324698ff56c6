"""Helpers for building SQL literals.

Expressions that span all 60 fields or contain long lists are built as SQL strings, because parsing one
string is much faster than making thousands of separate ``Column`` calls from Python.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. Dollar signs are escaped to prevent Spark variable substitution."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literal_list(values: Iterable[str | int | float]) -> str:
    return ", ".join(map(literal, values))


def literal_array(values: Iterable[str | int | float], element_type: str) -> Column:
    return F.expr(f"CAST(array({literal_list(values)}) AS array<{element_type}>)")
