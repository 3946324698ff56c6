"""From whole export files to typed ticket records, with built-in expressions only.

An *export table* has one row per file: ``file_id``, ``file_path``, ``landed_at`` and the text ``body``. A large
file may come as several rows, each a readable body of its own, with the number of its ``first_record``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions import documents, rules
from deskspark.functions.literals import literal_array, literal_list
from deskspark.functions.spellings import RawValue, build_cast_sql
from deskspark.operators.staging import spread
from deskspark.schema import FIELD_NAMES, FIELDS, TEXT_LIST

EXPORT_COLUMNS = ("file_id", "file_path", "landed_at", "body")
FORMATS = ("json", "parquet", "csv")
DECLARED_TYPES = {name: field.type for name, field in FIELDS.items()}


def file_format() -> Column:
    """The format that the file's suffix names (case matters), or ``unknown``."""
    known = [F.when(F.col("file_path").endswith(name), name) for name in FORMATS]
    return F.coalesce(*known, F.lit("unknown"))


def filter_by_format(files: DataFrame, name: str) -> DataFrame:
    return files.filter(F.col("file_path").endswith(name))


def _json_value(name: str) -> RawValue:
    value = f"_record.values.{name}"
    return RawValue(
        f"_record.texts.{name}",
        f"schema_of_variant({value})",
        f"try_cast({value} AS {TEXT_LIST})",
    )


def _parse_json_records(
    files: DataFrame,
    keep: Sequence[Column | str],
    types: Mapping[str, str],
    *views: Column,
    explode=F.posexplode,
) -> DataFrame:
    """One row per object of the readable bodies: ``keep``, ``record_no``, ``_record`` and the typed fields.

    A body is parsed twice, into variants for the JSON type of each value and into strings for its text. That
    is far cheaper than turning each variant into text.
    """
    body = F.col("body")
    values = documents.parse_json_array(
        body, ", ".join(f"{name}: variant" for name in types)
    )
    texts = F.from_json(
        body, f"array<struct<{', '.join(f'{name}: string' for name in types)}>>"
    )
    records = F.when(
        F.col("values").isNotNull(),
        F.arrays_zip("values", texts.alias("texts"), *views),
    )
    typed = (
        f"{build_cast_sql(_json_value(name), sql_type)} AS {name}"
        for name, sql_type in types.items()
    )
    exploded = files.withColumn("values", values).select(
        *keep, explode(records).alias("place", "_record")
    )
    return exploded.selectExpr(
        *exploded.columns[:-2], "bigint(place) AS record_no", "_record", *typed
    )


def parse_json_cases(
    files: DataFrame,
    keep: Sequence[str] = ("file_id",),
    types: Mapping[str, str] = DECLARED_TYPES,
) -> DataFrame:
    """The records of every body that is a JSON array of objects; absent and unreadable values are null.

    The columns are ``keep``, ``record_no``, and the fields that ``types`` maps to their types.
    """
    return _parse_json_records(spread(files), keep, types).drop("_record")


def parse_files(files: DataFrame, all_json: bool = False) -> DataFrame:
    """Read every body once: a row per record, and one with a null ``record_no`` for a body without any.

    Beside the 60 fields, rows have the file's id, path and time, whether it is ``readable``, and if not its ``body``.
    The suffix of the path says whether a body is JSON or CSV, unless they are ``all_json``.
    """
    by_suffix = F.when(file_format() == "json", F.col("body"))
    as_json = (
        F.col("body")
        if all_json
        else by_suffix.when(file_format() == "csv", _csv_as_json())
    )
    pieces = (
        files
        if "first_record" in files.columns
        else spread(files).withColumn("first_record", F.lit(0))
    )
    bodies = pieces.withColumns(
        {"original": F.col("body"), "first": F.col("first_record"), "body": as_json}
    )
    readable = F.col("values").isNotNull()
    keep = [
        *EXPORT_COLUMNS[:-1],
        "first",
        readable.alias("readable"),
        F.when(~readable, F.col("original")).alias("body"),
    ]
    records = _parse_json_records(
        bodies, keep, DECLARED_TYPES, explode=F.posexplode_outer
    )
    return records.withColumn("record_no", F.col("first") + F.col("record_no")).drop(
        "first"
    )


def find_json_violations(files: DataFrame) -> DataFrame:
    """One row per JSON record and faulty key: ``file_id``, ``record_no``, ``field`` and ``fault``."""

    def faults(name: str) -> rules.ViolationChecks:
        field = FIELDS[name]
        text = _json_value(name).text
        listed = []
        if field.required:
            listed.append(
                (
                    "absent",
                    f"{text} IS NULL AND NOT array_contains(_record.keys, '{name}')",
                )
            )
        if rules.is_required(field):
            listed.append(("null", f"{text} IS NULL"))
        return [
            *listed,
            ("unreadable", f"{text} IS NOT NULL AND {name} IS NULL"),
            *rules.get_value_checks(field),
        ]

    known = rules.build_violations_sql({name: faults(name) for name in FIELD_NAMES})
    extra_keys = f"array_distinct(filter(_record.keys, key -> key NOT IN ({literal_list(FIELD_NAMES)})))"
    extra = (
        f"transform({extra_keys}, key -> named_struct('field', key, 'fault', 'extra'))"
    )
    keys = documents.json_object_keys(F.col("body")).alias("keys")
    records = _parse_json_records(spread(files), ["file_id"], DECLARED_TYPES, keys)
    return records.selectExpr(
        "file_id", "record_no", f"inline(concat({known}, {extra}))"
    )


def parse_text_cell(cell: str, sql_type: str) -> RawValue:
    """A value that is always text, such as a CSV cell. A list is written as the text of a JSON array."""
    parsed = f"try_parse_json({cell})"
    kind = f"schema_of_variant({parsed})" if sql_type == TEXT_LIST else "'STRING'"
    return RawValue(text=cell, kind=kind, elements=f"try_cast({parsed} AS {TEXT_LIST})")


def _csv_as_json() -> Column:
    """A readable CSV body as a JSON array. Cells are spelled like JSON strings, and a list's cell holds JSON."""
    names = literal_array(FIELD_NAMES, "string")

    def record(cells: Column, places: Column) -> Column:
        texts = {
            name: F.get(cells, places[number])
            for number, name in enumerate(FIELD_NAMES)
        }
        typed = {
            name: F.try_parse_json(text)
            for name, text in texts.items()
            if DECLARED_TYPES[name] == TEXT_LIST
        }
        return F.struct(*(value.alias(name) for name, value in (texts | typed).items()))

    def array_of(rows: Column) -> Column:
        header = F.array(
            F.transform(
                names,
                lambda name: (F.array_position(F.get(rows, 0), name) - 1).cast("int"),
            )
        )
        data = F.filter(rows, lambda _, place: place > 0)
        return F.transform(
            header,
            lambda places: F.transform(data, lambda cells: record(cells, places)),
        )[0]

    table = F.transform(
        documents.split_csv_records(F.col("body")),
        lambda line: documents.parse_csv_record(line),
    )
    return F.to_json(F.transform(F.array(table), array_of)[0])
