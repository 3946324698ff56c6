"""Strict parsers for JSON and CSV string columns.

Spark's JSON parsers stop after the first value and ignore trailing content. To check that a string is
*exactly one complete* value, it is wrapped in an array with its own checksum appended as a sentinel. The
sentinel is parsed as the second element only if the input forms exactly the first element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_CELL_START = r"(?<![^,\n])"
_CSV_RECORD = rf'(?:{_CELL_START}{_QUOTED_CELL}|[^"\r\n]++|"|\r(?!\n))++'
_CSV_CELL = rf",((?:{_QUOTED_CELL})?+[^,]*+)"


def _parse_strict_json(text: Column, fields_ddl: str, as_array: bool) -> Column:
    checksum = F.xxhash64(text).cast("string")
    schema = f"struct<{', '.join(filter(None, ['_end: string', fields_ddl]))}>"
    sentinel_prefix, sentinel_suffix = (
        (',[{"_end":"', '"}]]') if as_array else (',{"_end":"', '"}]')
    )
    wrapped = F.concat(
        F.lit("["), text, F.lit(sentinel_prefix), checksum, F.lit(sentinel_suffix)
    )
    parsed = F.from_json(
        wrapped,
        f"array<array<{schema}>>" if as_array else f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_complete(wrapper: Column) -> Column:
        value = F.get(wrapper, 0)
        sentinel = F.get(wrapper, 1)
        if as_array:
            return F.when(
                (F.get(sentinel, 0)["_end"] == checksum) & F.forall(value, F.isnotnull),
                value,
            )
        return F.when(sentinel["_end"] == checksum, value)

    # Bind the result to a lambda variable so the JSON is parsed only once despite multiple references.
    return F.transform(F.array(parsed), unwrap_if_complete)[0]


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object using ``fields_ddl`` (``name: type, ...``). Return null for other input."""
    return _parse_strict_json(text, fields_ddl, as_array=False)


def parse_json_array(text: Column, fields_ddl: str = "") -> Column:
    """Parse exactly one complete JSON array of objects using ``fields_ddl``. Return null for other input."""
    return _parse_strict_json(text, fields_ddl, as_array=True)


def variant_get_strict(variant: Column | str, sql_type: str) -> Column:
    """Extract a variant's value if its type is exactly ``sql_type`` (``string`` or ``bigint``), otherwise null."""
    return F.when(
        F.schema_of_variant(variant) == sql_type.upper(),
        F.try_variant_get(variant, "$", sql_type),
    )


def json_object_keys(text: Column) -> Column:
    """Return the keys of each object in a JSON array accepted by :func:`parse_json_array`."""
    return F.transform(F.from_json(text, "array<map<string, string>>"), F.map_keys)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first. Return null for empty input or an unclosed quoted cell.

    Line breaks inside quotes do not end a record, and empty lines are skipped.
    """
    has_unclosed_quote = F.regexp_replace(text, _CELL_START + _QUOTED_CELL, "_").rlike(
        _CELL_START + '"'
    )
    return F.when(
        (text != "") & ~has_unclosed_quote,
        F.regexp_extract_all(text, F.lit(_CSV_RECORD), 0),
    )


def parse_csv_record(record: Column) -> Column:
    """Parse a CSV record into an array of unquoted cells. Empty cells become null."""

    def unquote_cell(cell: Column) -> Column:
        stripped = F.regexp_replace(cell, r'(?s)\A"(.*)"\z', "$1")
        text = F.when(
            cell.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
        ).otherwise(cell)
        return F.when(~cell.isin("", '""'), text)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_CELL), 1),
        unquote_cell,
    )
