"""The analyze task: resolution time and satisfaction, overall and per customer sentiment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.formatting import (
    format_decimal,
    parse_duration_seconds,
    duration_text,
)
from deskspark.functions.times import MICROS_PER_SECOND
from deskspark.operators.percentiles import summarize
from deskspark.operators.staging import materialize
from deskspark.plans.metrics import measures
from deskspark.plans.metrics.measures import ALL, SEGMENT_COUNT
from deskspark.plans.quality.checks import is_flagged, with_flags
from deskspark.schema import METRIC_FIELDS, require_columns
from deskspark.sources.audit import AuditLog, Event
from deskspark.sources.lake import Lake, write_document
from deskspark.sources.tables import read_table, create_local_df

TASK = "analyze"
PERCENTILES = (50, 75, 90)
# Maps each statistic's column suffix to its dashboard label.
STATISTICS = {"avg": "avg", "p50": "p50", "p75": "P75", "p90": "p90"}
DOCUMENT_TYPES = {
    "res_time_all": "map<string, string>",
    "sat_score_all": "map<string, double>",
    "res_time_by_senti": "map<string, struct<volume: double, res_time: map<string, string>>>",
    "sat_score_by_senti": "map<string, struct<volume: double, sat_score: map<string, double>>>",
}


def compute_sentiment_metrics(
    df: DataFrame, time_unit: int = MICROS_PER_SECOND
) -> DataFrame:
    """Compute exact statistics for the ``all`` segment and each valid sentiment in the data (at most 7 rows)."""
    require_columns(df, METRIC_FIELDS)
    measure_specs = {
        "res": measures.resolution_time(*PERCENTILES, unit=time_unit),
        "sat": measures.satisfaction(*PERCENTILES),
    }
    return summarize(
        measures.explode_sentiment_segments(df),
        ["segment"],
        measure_specs,
        max_groups=SEGMENT_COUNT,
        always=[(ALL,)],
    )


def _unpivot_statistics(df: DataFrame) -> DataFrame:
    """Unpivot the metrics to one row per segment and statistic, with the value columns ``res`` and ``sat``."""
    stack_args = ", ".join(
        f"'{label}', res_{suffix}, sat_{suffix}" for suffix, label in STATISTICS.items()
    )
    return df.selectExpr(
        "segment",
        "volume",
        f"stack({len(STATISTICS)}, {stack_args}) AS (statistic, res, sat)",
    )


def _build_metrics_document(metrics_micros_df: DataFrame) -> dict:
    document: dict = {name: {} for name in DOCUMENT_TYPES}
    for row in (
        _unpivot_statistics(metrics_micros_df)
        .withColumn("res", duration_text(F.col("res")))
        .collect()
    ):
        for measure, value in (("res_time", row.res), ("sat_score", row.sat)):
            if row.segment == ALL:
                document[f"{measure}_all"][row.statistic] = value
            else:
                entry = document[f"{measure}_by_senti"].setdefault(
                    row.segment, {"volume": row.volume}
                )
                entry.setdefault(measure, {})[row.statistic] = value
    return document


def _record_statistics(audit: AuditLog, metrics_df: DataFrame) -> None:
    rows_by_segment = {row.segment: row for row in metrics_df.collect()}
    overall = rows_by_segment[ALL]
    metadata = {"sentiment_segments": len(rows_by_segment) - 1}
    audit.record(
        Event.RESOLUTION_STATS,
        metadata,
        percentile_values={
            label: overall[f"res_{suffix}"] for suffix, label in STATISTICS.items()
        },
        records_aggregated=overall.res_count,
    )
    audit.record(
        Event.SATISFACTION_STATS,
        metadata,
        average_score=overall.sat_avg,
        records_aggregated=overall.sat_count,
    )


def run_analysis(lake: Lake, source: str | None = None) -> DataFrame:
    """Compute metrics for ``source`` (the offline layer by default), save them as a JSON document, and return them."""
    stats_df = compute_sentiment_metrics(
        lake.load(source or lake.layout.offline, TASK), time_unit=1
    )
    metrics_micros_df = create_local_df(
        lake.spark, sorted(stats_df.collect()), stats_df.schema
    )
    seconds_cols = {
        f"res_{suffix}": F.col(f"res_{suffix}") / MICROS_PER_SECOND
        for suffix in STATISTICS
    }
    metrics_df = metrics_micros_df.withColumns(seconds_cols)
    _record_statistics(lake.audit, metrics_df)
    write_document(
        lake.spark,
        _build_metrics_document(metrics_micros_df),
        lake.path(lake.layout.metrics),
    )
    lake.audit.record(
        Event.METRICS_SAVED,
        destination_uri=lake.layout.metrics,
        metric_names=list(DOCUMENT_TYPES),
        records_written=1,
    )
    return metrics_df


def read_metrics(lake: Lake) -> DataFrame:
    """Read the stored metrics document as a single-row DataFrame."""
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in DOCUMENT_TYPES.items()
    )
    return lake.spark.read.schema(schema).json(
        lake.path(lake.layout.metrics), mode="FAILFAST"
    )


def load_resolution_times(lake: Lake) -> DataFrame:
    """Load the stored resolution times as text and as seconds, with one row per segment and statistic."""
    document_df = read_metrics(lake)
    lake.audit.record(
        Event.METRICS_READ,
        source_uri=lake.layout.metrics,
        metric_names=list(DOCUMENT_TYPES),
        records_loaded=1,
    )
    durations_by_segment = F.map_concat(
        F.create_map(F.lit(ALL), "res_time_all"),
        F.transform_values("res_time_by_senti", lambda _, entry: entry["res_time"]),
    )
    return (
        document_df.select(
            F.explode(durations_by_segment).alias("segment", "durations")
        )
        .select("segment", F.explode("durations").alias("statistic", "duration_text"))
        .withColumn("seconds", parse_duration_seconds(F.col("duration_text")))
    )


def offline_metrics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the snapshot's statistics overall and per sentiment, and store them for dashboards."""
    with Lake.over_tables(spark, data_dir, offline="ticket_rows") as lake:
        return run_analysis(lake)


def metrics_document_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the metrics document, and read its ISO-8601 resolution times back as a dashboard would."""
    with Lake.over_tables(spark, data_dir, offline="ticket_rows") as lake:
        run_analysis(lake)
        return load_resolution_times(lake)


def flatten_metrics(metrics_df: DataFrame) -> DataFrame:
    """Flatten the result of :func:`compute_sentiment_metrics` into dot-separated keys and string values."""
    is_overall = F.col("segment") == ALL

    def build_entry(key: Column, value_col: str) -> Column:
        return F.struct(
            key.alias("metric_key"),
            F.col(value_col).cast("double").alias("metric_value"),
        )

    entries = []
    for prefix, measure in (("res", "res_time"), ("sat", "sat_score")):
        segment_path = F.format_string(f"{measure}_by_senti.%s.", "segment")
        path = F.when(is_overall, f"{measure}_all.").otherwise(
            F.concat(segment_path, F.lit(f"{measure}."))
        )
        entries.append(
            build_entry(
                F.when(~is_overall, F.concat(segment_path, F.lit("volume"))), "volume"
            )
        )
        entries += [
            build_entry(F.concat(path, F.lit(label)), f"{prefix}_{suffix}")
            for suffix, label in STATISTICS.items()
        ]
    flat_df = metrics_df.select(F.inline(F.array(*entries))).filter(
        F.col("metric_key").isNotNull()
    )
    return flat_df.withColumn("metric_value", format_decimal(F.col("metric_value")))


def metrics_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall and per-sentiment metrics as key-value strings for CSV export."""
    return flatten_metrics(
        compute_sentiment_metrics(read_table(spark, data_dir, "ticket_rows"))
    )


def compare_with_cleaned(df: DataFrame) -> DataFrame:
    """Compute metrics for all rows (dataset ``offline``) and for rows that pass every quality check (``cleaned``)."""
    checked_df = materialize(
        with_flags(df).select(*METRIC_FIELDS, is_flagged().alias("flagged"))
    )
    dataset_col = F.expr(
        "explode(if(flagged, array('offline'), array('offline', 'cleaned')))"
    )
    stats_df = summarize(
        measures.explode_sentiment_segments(
            checked_df.withColumn("dataset", dataset_col)
        ),
        ["dataset", "segment"],
        {"res": measures.resolution_time(50, 90), "sat": measures.satisfaction()},
        max_groups=2 * SEGMENT_COUNT,
        always=[("offline", ALL), ("cleaned", ALL)],
    )
    return stats_df.drop("res_count", "sat_count")


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the snapshot's metrics before and after cleaning."""
    return compare_with_cleaned(read_table(spark, data_dir, "ticket_rows"))
