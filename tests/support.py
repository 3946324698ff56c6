"""Helpers for building test inputs and comparing results with their equivalent SQL."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskspark.equivalent_sql import render_equivalent_sql
from deskspark.schema import FIELDS, TEXT_LIST
from deskspark.sources.audit import AUDIT_SCHEMA
from deskspark.sources.tables import STREAM_SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)
SCHEMAS = STREAM_SCHEMAS | {
    "audit_events": AUDIT_SCHEMA,
    "ticket_vectors": "ticket_id string, embedding array<float>",
    "epoch_logits": (
        "output_id bigint, run_id bigint, epoch int, ticket_id string, label_code int, logits array<double>"
    ),
    "model_runs": (
        "run_id bigint, model_name string, target_field string, started_at timestamp, "
        "class_names array<string>, params_json string"
    ),
    "kb_articles": "article_id string, product string, title string, body string",
    "search_requests": "request_id bigint, query_text string, product string, language string, embedding array<float>",
}
_DEFAULT_VALUES = {
    "string": "text",
    "bigint": 1,
    "double": 1.5,
    "boolean": False,
    TEXT_LIST: [],
    "timestamp": START,
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_ticket(**changes) -> dict:
    """Build a ticket from valid defaults, applying the given field overrides."""
    defaults = {
        name: field.domain[0] if field.domain else _DEFAULT_VALUES[field.type]
        for name, field in FIELDS.items()
    }
    return defaults | changes


def add_row_numbers(rows: Iterable[Mapping], key: str = "row_no") -> list[dict]:
    return [{key: row_number, **row} for row_number, row in enumerate(rows, start=1)]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_ticket_df(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build a ticket snapshot DataFrame with one row per set of field overrides, numbered from 1."""
    return make_df(
        spark,
        "ticket_rows",
        add_row_numbers(make_ticket(**overrides) for overrides in changes),
    )


def make_export_df(
    spark: SparkSession, bodies: Iterable[str | None], suffix: str = "json"
) -> DataFrame:
    files = (
        {"file_path": f"raw/export.{suffix}", "landed_at": START, "body": body}
        for body in bodies
    )
    return make_df(spark, "export_files", add_row_numbers(files, "file_id"))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, optionally sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def column(df: DataFrame, column_name: str, *sort_columns: str) -> list:
    return [
        row[column_name]
        for row in collect_records(df, *(sort_columns or [column_name]))
    ]


def run_sql(query_name: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(render_equivalent_sql(query_name)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
        for values in table.columns
    )
    rows = zip(*(values.to_pylist() for values in columns))
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value in row if not isinstance(value, float | list)]
        ),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    mismatches = [
        pair
        for pair in zip(_sorted_rows(actual), _sorted_rows(expected))
        if not _values_equal(*pair)
    ]
    assert not mismatches[:2]
    assert actual.num_rows == expected.num_rows
