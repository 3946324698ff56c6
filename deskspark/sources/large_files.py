"""Split JSON arrays and CSV files of any size into independently parseable chunks.

Spark streams each file as fragments. One task per file reassembles them, holding one chunk in memory at a time.
The chunks are then repartitioned across the cluster for parsing.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.operators.staging import repartition_for_fan_out
from deskspark.session import ship_package

# Every record ends at its format's separator, but the separator can also appear inside a record.
SEPARATORS = {"json": "}", "csv": "\n"}

_JSON_ESCAPE = re.compile(r"\\.", re.DOTALL)
_CSV_QUOTED = re.compile(r'(?<![^,\n])"(?:[^"]++|"")*+"')
_CSV_OPENS = re.compile(r'(?<![^,\n])"')


def json_pieces(fragments: Iterable[str], size: int) -> Iterator[tuple[int, str]]:
    """Yield ``(record offset, JSON array text)`` chunks of about ``size`` characters.

    All chunks are parseable if and only if the whole file is.
    """
    buffer = []
    length = 0
    offset = 0
    record_count = 0
    depth = 0
    in_quotes = False
    at_boundary = False
    for fragment in fragments:
        if (
            at_boundary
            and length >= size
            and (comma_match := re.match(r"[ \t\r\n]*,(?=[ \t\r\n]*\{)", fragment))
        ):
            yield offset, "}".join([*buffer, "]"])
            buffer = []
            length = 0
            offset = record_count
            fragment = "[" + fragment[comma_match.end() :]
        buffer.append(fragment)
        length += len(fragment) + 1
        parts = _JSON_ESCAPE.sub("", fragment).split('"')
        depth += "".join(parts[in_quotes::2]).count("{")
        in_quotes ^= len(parts) % 2 == 0
        depth -= not in_quotes
        record_count += (at_boundary := not in_quotes and depth == 0)
    yield offset, "}".join(buffer)


def csv_pieces(lines: Iterable[str], size: int) -> Iterator[tuple[int, str]]:
    """Yield CSV chunks in the same form as :func:`json_pieces`. Each chunk starts with the file's header."""
    header = []
    buffer = []
    length = 0
    offset = 0
    record_count = -1
    in_quotes = False
    for line in lines:
        if not in_quotes and length >= size and buffer:
            yield offset, "\n".join([*header, *buffer, ""])
            buffer, length, offset = [], 0, record_count
        (buffer if record_count >= 0 else header).append(line)
        length += len(line) + 1
        in_quotes = bool(
            _CSV_OPENS.search(_CSV_QUOTED.sub("_", '"' * in_quotes + line))
        )
        record_count += not in_quotes and line not in ("", "\r")
    yield offset, "\n".join([*header, *buffer, ""])


def assemble_chunks(fragments: DataFrame, file_format: str, size: int) -> DataFrame:
    """Assemble fragments, ordered by ``split`` and ``place``, into an export table with ``first_record`` offsets."""
    ship_package(fragments.sparkSession)
    iter_chunks = {"json": json_pieces, "csv": csv_pieces}[file_format]

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (path, landed_micros), file_rows in groupby(rows, key=lambda row: row[:2]):
            for offset, body in iter_chunks((row[2] for row in file_rows), size):
                yield pa.record_batch(
                    {
                        "file_path": [path],
                        "landed": [landed_micros],
                        "body": [body],
                        "first_record": [offset],
                    }
                )

    sorted_df = repartition_for_fan_out(fragments, "file_path").sortWithinPartitions(
        "file_path", "split", "place"
    )
    input_df = sorted_df.select("file_path", F.unix_micros("landed_at"), "body")
    df = input_df.mapInArrow(
        assemble_partition,
        "file_path string, landed bigint, body string, first_record bigint",
    )
    repartitioned_df = repartition_for_fan_out(df, "file_path", "first_record")
    return repartitioned_df.withColumn("landed_at", F.timestamp_micros("landed")).drop(
        "landed"
    )
