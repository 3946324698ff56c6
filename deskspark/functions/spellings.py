"""SQL builders for casting raw export values. Values outside these accepted formats are cast to null.

* string: a JSON string or a CSV cell, never a JSON number; list: a JSON array of strings and nulls
* double: a JSON number, or a string like ``-2.5``; integers: the same without a fraction, or with ``.0``
* boolean: true, false, yes, no, 0 or 1, case-insensitive
* timestamp: ISO-8601 to the second, with an optional fraction and offset, or a JSON number of epoch seconds
"""

from dataclasses import dataclass

from deskspark.functions.literals import literal
from deskspark.schema import TEXT_LIST

_DECIMAL_PATTERN = literal(r"\A-?[0-9]+(\.[0-9]+)?\z")
_INTEGER_PATTERN = literal(r"\A-?[0-9]+(\.0+)?\z")
_BOOLEAN_PATTERN = literal(r"\A(?i:true|false|yes|no|0|1)\z")
_TIMESTAMP_PATTERN = literal(
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"
)
# Epoch-second bounds of the years 1 to 9999, inclusive.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


@dataclass(frozen=True)
class RawValue:
    """SQL expressions for accessing a raw value.

    ``text`` is a string's content or any other value's JSON text; ``kind`` is its type as
    reported by ``schema_of_variant``; ``elements`` is the value as an array of strings.
    """

    text: str
    kind: str
    elements: str


def build_cast_sql(value: RawValue, sql_type: str) -> str:
    """Build a SQL expression that casts a raw value to ``sql_type``. Null or malformed values become null."""
    return _CAST_BUILDERS[sql_type](value)


def _cast_string_sql(value: RawValue) -> str:
    return f"CASE WHEN {value.kind} = 'STRING' THEN {value.text} END"


def _cast_list_sql(value: RawValue) -> str:
    return f"CASE WHEN {value.kind} IN ('ARRAY<STRING>', 'ARRAY<VOID>') THEN {value.elements} END"


def _cast_double_sql(value: RawValue) -> str:
    is_castable = f"{value.text} RLIKE {_DECIMAL_PATTERN} OR {value.kind} <> 'STRING'"
    return f"CASE WHEN {is_castable} THEN try_cast({value.text} AS double) END"


def _cast_bigint_sql(value: RawValue) -> str:
    number = f"try_cast({value.text} AS double)"
    return f"""CASE
        WHEN {value.text} RLIKE {_INTEGER_PATTERN} THEN try_cast(substring_index({value.text}, '.', 1) AS bigint)
        WHEN {value.kind} <> 'STRING' AND {number} = rint({number}) AND abs({number}) < power(2, 63)
        THEN try_cast({number} AS bigint)
    END"""


def _cast_int_sql(value: RawValue) -> str:
    return f"try_cast({_cast_bigint_sql(value)} AS int)"


def _cast_boolean_sql(value: RawValue) -> str:
    return f"""CASE
        WHEN {value.text} IN ('false', 'true') THEN {value.text} = 'true'
        WHEN {value.text} RLIKE {_BOOLEAN_PATTERN} THEN CAST({value.text} AS boolean)
    END"""


def _cast_timestamp_sql(value: RawValue) -> str:
    # Apply the UTC offset manually, since Spark's parser only supports offsets up to 18 hours.
    text = value.text
    wall_clock = (
        f"try_cast(regexp_extract({text}, {_TIMESTAMP_PATTERN}, 1) || 'Z' AS timestamp)"
    )
    offset = f"make_dt_interval(0, try_cast(substr({text}, -5, 2) AS int), try_cast(right({text}, 2) AS int))"
    timestamp = f"""CASE
        WHEN {text} RLIKE {_TIMESTAMP_PATTERN} THEN {wall_clock} + CASE substr({text}, -6, 1)
            WHEN '-' THEN {offset} WHEN '+' THEN -{offset} ELSE make_dt_interval(0) END
        WHEN {value.kind} <> 'STRING' AND {_cast_bigint_sql(value)} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}
        THEN timestamp_seconds({_cast_bigint_sql(value)})
    END"""
    in_range = f"unix_seconds(moment) >= {_FIRST_SECOND} AND unix_seconds(moment) <= {_LAST_SECOND}"
    return f"get(filter(array({timestamp}), moment -> {in_range}), 0)"


_CAST_BUILDERS = {
    "string": _cast_string_sql,
    TEXT_LIST: _cast_list_sql,
    "double": _cast_double_sql,
    "bigint": _cast_bigint_sql,
    "int": _cast_int_sql,
    "boolean": _cast_boolean_sql,
    "timestamp": _cast_timestamp_sql,
}
