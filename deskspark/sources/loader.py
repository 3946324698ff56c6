"""Load ticket files in any supported format, using the declared schema instead of schema inference."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskspark.functions.spellings import build_cast_sql
from deskspark.operators.staging import broadcast_if_small, materialize
from deskspark.schema import FIELD_NAMES, FIELDS, TICKET_DDL, position_columns
from deskspark.sources import exports, large_files
from deskspark.sources.tables import create_local_df

# JSON and CSV files larger than this are read in chunks of about this size.
CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LoadResult:
    """Typed cases and, for raw input, an export table of unreadable data and a per-file status ledger."""

    cases: DataFrame
    unreadable: DataFrame | None = None
    ledger: DataFrame | None = None


def load_cases(spark: SparkSession, path: str) -> LoadResult:
    """Read a file, folder or glob pattern, choosing the reader by the suffix of ``path``.

    * ``json``: each file is one array of objects. ``jsonl``: each line is one object.
    * ``csv``: each file has a header that names the fields in any order.
    * ``parquet``: a table of cases, or an export table containing JSON files.
    * any other name with a trailing ``/``: a folder of mixed formats; see :func:`load_folder`.
    """
    for suffix, reader in _READERS.items():
        if path.rstrip("/").endswith(suffix):
            return reader(spark, path)
    if path.endswith("/"):
        return load_folder(spark, path)
    raise ValueError(
        f"No reader for {path}: it must end in one of {', '.join(_READERS)} or /"
    )


def load_exports(exports_df: DataFrame, all_json: bool = False) -> LoadResult:
    """Parse an export table in a single scan. A chunked file is loaded only if all of its chunks are readable."""
    parsed = materialize(exports.parse_files(exports_df, all_json))
    unreadable = parsed.filter("NOT readable").select(*exports.EXPORT_COLUMNS)
    cases = parsed.dropna(subset="record_no").select(
        "file_id", "record_no", *FIELD_NAMES
    )
    if "first_record" in exports_df.columns:
        cases = cases.join(
            broadcast_if_small(unreadable.select("file_id")), "file_id", "left_anti"
        )
    counts = parsed.groupBy("file_id", "file_path").agg(
        F.when(F.bool_and("readable"), F.count("record_no"))
    )
    return LoadResult(
        cases,
        unreadable,
        _build_file_ledger(counts.toDF("file_id", "file_path", "record_count")),
    )


def load_folder(
    spark: SparkSession,
    path: str,
    file_id: Callable[[str], Column] = F.xxhash64,
    piece_bytes: int = CHUNK_BYTES,
) -> LoadResult:
    """Read JSON, CSV and Parquet files of any size under ``path``, detecting each file's format from its suffix.

    ``file_id`` derives a file's ID from its path column. The ledger also marks files in unsupported
    formats as rejected, and empty or corrupt files as unreadable.
    """
    options = {"recursiveFileLookup": True}
    small_files = _read_text_files(
        spark, path, f"<= {piece_bytes}", wholetext=True, pathGlobFilter="*{json,csv}"
    )
    chunks = [small_files.drop("split", "place").withColumn("first_record", F.lit(0))]
    for suffix, separator in large_files.SEPARATORS.items():
        fragments = _read_text_files(
            spark,
            path,
            f"> {piece_bytes}",
            lineSep=separator,
            pathGlobFilter=f"*{suffix}",
        )
        chunks.append(large_files.assemble_chunks(fragments, suffix, piece_bytes))
    text_result = load_exports(
        reduce(DataFrame.unionByName, chunks).withColumn(
            "file_id", file_id("file_path")
        )
    )

    reader = spark.read.schema(TICKET_DDL).options(
        **options, pathGlobFilter="*parquet", ignoreCorruptFiles=True
    )
    position_cols = file_id("_metadata.file_path").alias("file_id"), F.col(
        "_metadata.row_index"
    ).alias("record_no")
    parquet_df = reader.parquet(path).select("_metadata.file_path", *position_cols, "*")

    listing = create_local_df(
        spark,
        zip(spark.read.options(**options).text(path).inputFiles()),
        "file_path string",
    )
    counts = text_result.ledger.select("file_path", "record_count").union(
        parquet_df.groupBy("file_path").count()
    )
    # Normalize URIs without a host, which the file listing and the readers format differently.
    normalized_path = F.regexp_replace("file_path", "^([a-z0-9]+):///", "$1:/").alias(
        "file_path"
    )
    by_path = counts.unionByName(listing, allowMissingColumns=True).groupBy(
        normalized_path
    )
    ledger = by_path.agg(F.max("record_count").alias("record_count")).withColumn(
        "file_id", file_id("file_path")
    )
    return LoadResult(
        text_result.cases.unionByName(parquet_df.drop("file_path")),
        text_result.unreadable,
        _build_file_ledger(ledger),
    )


def cast_to_schema(df: DataFrame) -> DataFrame:
    """Cast ticket columns to their declared types. Values that do not fit the type become null.

    Missing and extra columns are left for the quality checks to detect.
    """
    casts = {}
    for name, source_type in df.dtypes:
        if name in FIELDS and source_type != (target_type := FIELDS[name].type):
            if source_type == "string":
                casts[name] = F.expr(
                    build_cast_sql(
                        exports.parse_text_cell(name, target_type), target_type
                    )
                )
            elif source_type == "timestamp_ntz":
                casts[name] = F.concat(F.col(name).cast("string"), F.lit("Z")).try_cast(
                    target_type
                )
            elif target_type in ("int", "bigint", "boolean"):
                cast_col = F.col(name).try_cast(target_type)
                casts[name] = F.when(
                    cast_col.try_cast(source_type) == F.col(name), cast_col
                )
            else:
                casts[name] = F.col(name).try_cast(target_type)
    return df.withColumns(casts) if casts else df


def _build_file_ledger(counts: DataFrame) -> DataFrame:
    """Return each file's format, record count and status (loaded, unreadable or rejected)."""
    file_format = exports.file_format()
    status = F.when(file_format == "unknown", "rejected").when(
        F.col("record_count").isNull(), "unreadable"
    )
    metadata_cols = file_format.alias("file_format"), status.otherwise("loaded").alias(
        "status"
    )
    return counts.select("file_id", "file_path", *metadata_cols, "record_count")


def _read_text_files(
    spark: SparkSession, path: str, size_filter: str = ">= 0", **options: object
) -> DataFrame:
    """Read files matching ``size_filter`` as text. ``split`` and ``place`` give the row order within each file."""
    lines = spark.read.text(path, recursiveFileLookup=True, **options).filter(
        f"_metadata.file_size {size_filter}"
    )
    return lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS landed_at",
        "value AS body",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    )


def _load_json_lines(spark: SparkSession, path: str) -> LoadResult:
    """Parse each line as a single-record file to isolate malformed lines. ``record_no`` is the line index."""
    lines = materialize(_read_text_files(spark, path))
    splits = lines.groupBy("file_path", "split").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    start_line = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split")
    ) - F.col("size")
    offsets = broadcast_if_small(
        splits.select(
            "file_path", "split", (start_line - F.col("first")).alias("shift")
        ),
        100_000,
    )
    json_arrays = (
        lines.join(offsets, ["file_path", "split"])
        .filter(F.trim("body") != "")
        .selectExpr(
            "xxhash64(file_path) AS file_id",
            "file_path",
            "landed_at",
            "'[' || body || ']' AS body",
            "place + shift AS first_record",
        )
    )
    parsed = materialize(exports.parse_files(json_arrays, all_json=True))
    cases = parsed.dropna(subset="record_no").select(
        "file_id", "record_no", *FIELD_NAMES
    )
    return LoadResult(
        cases, parsed.filter("NOT readable").select(*exports.EXPORT_COLUMNS)
    )


def _load_parquet(spark: SparkSession, path: str) -> LoadResult:
    df = spark.read.parquet(path)
    if set(exports.EXPORT_COLUMNS) <= set(df.columns):
        return load_exports(exports.filter_by_format(df, "json"), all_json=True)
    if not position_columns(df):
        df = df.selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.row_index AS record_no",
            "*",
        )
    return LoadResult(cast_to_schema(df))


_READERS = {
    "json": load_folder,
    "jsonl": _load_json_lines,
    "parquet": _load_parquet,
    "csv": load_folder,
}
