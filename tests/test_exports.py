"""Tests for reading raw exports. All malformed values and truncated files are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from deskspark.schema import FIELD_NAMES, TIME_FIELDS
from deskspark.sources import exports, large_files
from deskspark.sources.loader import load_cases, load_exports, load_folder
from tests.support import (
    START,
    make_arrow_table,
    column,
    make_export_df,
    collect_records,
    make_ticket,
)

# (field name, raw JSON, expected parsed value)
PARSING_CASES = [
    ("product_version", '"1.10"', "1.10"),
    ("product_version", '""', ""),
    ("product_version", "1.1", None),
    ("product_version", "true", None),
    ("product_version", '["a"]', None),
    ("previous_cases", '"7"', 7),
    ("previous_cases", "3.0", 3),
    ("previous_cases", '"-3.00"', -3),
    ("previous_cases", "1e3", 1000),
    ("previous_cases", "12345678.0", 12345678),
    ("previous_cases", "9223372036854775807", 2**63 - 1),
    ("previous_cases", "9223372036854775808", None),
    ("previous_cases", "1.5", None),
    ("previous_cases", '" 7"', None),
    ("previous_cases", '"7\\n"', None),
    ("previous_cases", '"+7"', None),
    ("previous_cases", '"1e3"', None),
    ("previous_cases", "true", None),
    ("satisfaction_score", "2147483648", None),
    ("resolution_time_hours", '"-2.5"', -2.5),
    ("resolution_time_hours", "1e-9", 1e-9),
    ("resolution_time_hours", '"NaN"', None),
    ("resolution_time_hours", '".5"', None),
    ("escalated", '"YES"', True),
    ("escalated", '"No"', False),
    ("escalated", "1", True),
    ("escalated", '"0"', False),
    ("escalated", "2", None),
    ("escalated", '"y"', None),
    ("tags", '["a", null]', ["a", None]),
    ("tags", "[]", []),
    ("tags", "[null]", [None]),
    ("tags", '["a", 1]', None),
    ("tags", '"[\\"a\\"]"', None),
    ("created_at", '"2024-03-01T00:00:00"', START),
    ("created_at", '"2024-03-01T05:30:00.000001+05:30"', START.replace(microsecond=1)),
    ("created_at", '"2024-02-29T04:00:00-20:00"', START),
    ("created_at", '"0001-01-01T00:00:00Z"', datetime(1, 1, 1, tzinfo=UTC)),
    ("created_at", "1709251200", START),
    ("created_at", "1709251200.0", START),
    ("created_at", '"1709251200"', None),
    ("created_at", "1709251200.5", None),
    ("created_at", "253402300800", None),
    ("created_at", '"2023-02-29T00:00:00Z"', None),
    ("created_at", '"2024-03-01 00:00:00"', None),
    ("created_at", '"2024-03-01T00:00:00.1234567Z"', None),
    ("created_at", '"2024-03-01"', None),
]


def test_json_fields_parse_to_expected_values(spark):
    files_df = make_export_df(
        spark, (f'[{{"{name}": {raw}}}]' for name, raw, _ in PARSING_CASES)
    )
    records = collect_records(exports.parse_json_cases(files_df), "file_id")
    assert [
        (name, raw, row[name]) for (name, raw, _), row in zip(PARSING_CASES, records)
    ] == PARSING_CASES


def test_duplicate_json_key_uses_last_value(spark):
    files_df = make_export_df(
        spark,
        [
            '[{"subject": "a", "subject": "b", "tags": {"x": 1, "x": 2}, "region": "EU"}]'
        ],
    )
    (row,) = collect_records(exports.parse_json_cases(files_df))
    assert (row["subject"], row["tags"], row["region"]) == ("b", None, "EU")


def count_objects(body: str) -> int | None:
    try:
        parsed = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    return (
        len(parsed)
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
        else None
    )


JSON_TOKENS = [
    "[",
    "]",
    "{}",
    '{"a":1}',
    '{"a":NaN}',
    "{'a':1}",
    '{"a":01}',
    ",",
    " ",
    "\n",
    '"{}"',
    "null",
    "1",
    "x",
]
FRAGMENTS = st.lists(st.sampled_from(JSON_TOKENS), max_size=4).map("".join)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(FRAGMENTS, min_size=100, max_size=100))
def test_json_body_is_readable_iff_single_array_of_objects(spark, fragments):
    bodies = [
        template % fragment
        for fragment in fragments
        for template in ("%s", "[%s]", "[{},%s]", "[{}]%s")
    ]
    ledger_df = load_exports(make_export_df(spark, bodies), all_json=True).ledger
    assert dict(zip(bodies, column(ledger_df, "record_count", "file_id"))) == {
        body: count_objects(body) for body in bodies
    }


CASES = [
    make_ticket(
        ticket_id="T1",
        subject='Comma, "quote"\r\nand break',
        region="NA",
        tags=["a,b", None],
    ),
    make_ticket(
        ticket_id="T2",
        product_version="1.10",
        escalation_reason=None,
        description="数据",
    ),
]


def as_json(row: dict) -> dict:
    return row | {name: row[name].isoformat() for name in TIME_FIELDS}


def as_csv(rows: list[dict], field_names: list[str], line_terminator: str) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, field_names, lineterminator=line_terminator)
    writer.writeheader()
    for row in map(as_json, rows):
        writer.writerow(
            {
                name: json.dumps(value) if isinstance(value, list) else value
                for name, value in row.items()
            }
        )
    return buffer.getvalue()


@pytest.mark.parametrize("suffix", ["json", "jsonl", "csv"])
def test_text_formats_round_trip_and_quarantine_malformed_input(
    spark, tmp_path, suffix
):
    bodies = {
        "json": [json.dumps([as_json(row)], indent=1) for row in CASES]
        + ['[{"ticket_id": "T'],
        "jsonl": [
            "\n".join(
                [
                    json.dumps(as_json(CASES[0])),
                    '{"ticket_id',
                    "",
                    json.dumps(as_json(CASES[1])),
                ]
            )
        ],
        "csv": [
            as_csv(CASES[:1], FIELD_NAMES, "\r\n"),
            as_csv(CASES[1:], sorted(FIELD_NAMES), "\n"),
            'a\n"b',
        ],
    }[suffix]
    for i, body in enumerate(bodies):
        (tmp_path / f"export-{i}.{suffix}").write_bytes(body.encode())
    loaded = load_cases(spark, f"{tmp_path}/*.{suffix}")
    assert collect_records(loaded.cases.select(*FIELD_NAMES), "ticket_id") == CASES
    assert loaded.unreadable.count() == 1


def test_long_quoted_csv_field_is_not_truncated(spark):
    row = make_ticket(description='line, "quoted"\n' * 20_000)
    files_df = make_export_df(spark, [as_csv([row], FIELD_NAMES, "\n")], "csv")
    assert column(load_exports(files_df).cases, "description") == [row["description"]]


def test_parquet_columns_are_cast_to_schema_types(spark, tmp_path):
    raw_columns = {
        "created_at": ["2024-03-01T00:00:00Z", "last week"],
        "updated_at": [START.replace(tzinfo=None), None],
        "satisfaction_score": [4.0, 4.5],
    }
    pq.write_table(pa.table(raw_columns), tmp_path / "desk.parquet")
    cases_df = load_cases(spark, str(tmp_path / "desk.parquet")).cases
    assert collect_records(cases_df.drop("file_id"), "record_no") == [
        {
            "record_no": 0,
            "created_at": START,
            "updated_at": START,
            "satisfaction_score": 4,
        },
        {
            "record_no": 1,
            "created_at": None,
            "updated_at": None,
            "satisfaction_score": None,
        },
    ]


def test_unsupported_file_extension_raises(spark):
    with pytest.raises(ValueError, match="desk.xml"):
        load_cases(spark, "desk.xml")


@given(
    st.lists(
        st.sampled_from(
            [*JSON_TOKENS, ",{}", ",{}", r',{"a":"}\"{,","b":{"c":[{},{}]}}']
        ),
        max_size=7,
    )
)
def test_json_chunks_are_all_readable_iff_full_body_is_readable(tokens):
    body = f"[{{}}{''.join(tokens)}]"
    record_offsets, chunks = zip(*large_files.json_pieces(body.split("}"), size=1))
    counts = list(map(count_objects, chunks))
    assert (None if None in counts else sum(counts)) == count_objects(body)
    assert None in counts or list(record_offsets) == [
        sum(counts[:i]) for i in range(len(counts))
    ]


@pytest.mark.parametrize("piece_bytes", [3_000, 1 << 20])
def test_mixed_format_folder_loads_with_and_without_chunking(
    spark, tmp_path, piece_bytes
):
    rows = [
        CASES[i % 2] | {"ticket_id": f"T{i}", "resolution": '}, {"\\'}
        for i in range(30)
    ]
    json_body = json.dumps(list(map(as_json, rows)))
    csv_body = as_csv(rows, FIELD_NAMES, "\r\n\r\n")
    bodies = {
        "a.json": json_body,
        "b c.csv": csv_body,
        "d.json": json_body[:-1],
        "e.csv": csv_body + '"',
        "f.csv": "",
    }
    for name, body in (bodies | {"g.JSON": "[]", "h.parquet": "not Parquet"}).items():
        (tmp_path / name).write_bytes(body.encode())
    pq.write_table(
        make_arrow_table("ticket_rows", rows).drop_columns("row_no"),
        tmp_path / "i.parquet",
    )

    loaded = load_folder(spark, str(tmp_path), piece_bytes=piece_bytes)
    expected = [
        "loaded",
        "loaded",
        "unreadable",
        "unreadable",
        "unreadable",
        "rejected",
        "unreadable",
        "loaded",
    ]
    assert column(loaded.ledger, "status", "file_path") == expected
    cases = collect_records(loaded.cases.drop("file_id"), "record_no")
    assert cases == [
        {"record_no": i} | row for i, row in enumerate(rows) for _ in range(3)
    ]


def test_jsonl_record_numbers_are_independent_of_input_splits(
    spark, tmp_path, set_conf
):
    (tmp_path / "a.jsonl").write_text(
        "".join(f'{{"previous_cases": {i}}}\n' for i in range(500))
    )
    set_conf("spark.sql.files.maxPartitionBytes", 1_000)
    cases = collect_records(
        load_cases(spark, str(tmp_path / "a.jsonl")).cases, "previous_cases"
    )
    assert [row["record_no"] for row in cases] == list(range(500))
    assert len({row["file_id"] for row in cases}) == 1
