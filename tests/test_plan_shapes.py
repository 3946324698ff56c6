"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.features.splits import ChronologicalSplit
from deskspark.operators.staging import materialize, spread
from deskspark.operators.timeline import get_most_recent_rows
from deskspark.operators.versions import deduplicate_snapshot
from deskspark.plans.metrics.sentiment import compute_sentiment_metrics
from deskspark.plans.quality.checks import with_flags
from deskspark.schema import METRIC_FIELDS
from deskspark.sources import exports
from deskspark.sources.tables import read_table


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def rows(spark, data_root, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    return read_table(spark, str(data_root / "sf0.001"), "ticket_rows")


def test_parsing_and_validation_use_single_scan_without_python_udfs_or_shuffle(
    spark, data_root, tmp_path
):
    single_partition_df = read_table(spark, str(data_root / "sf0.001"), "export_files")
    single_partition_df.repartition(
        spark.sparkContext.defaultParallelism
    ).write.parquet(str(tmp_path / "files"))
    files_df = spark.read.parquet(
        *[str(tmp_path / "files")] * spark.sparkContext.defaultParallelism
    )
    plan = get_executed_plan(with_flags(exports.parse_files(files_df)))
    assert not re.search("Python|Arrow|Exchange|Filter .*from_json", plan)
    assert (plan.count("FileScan"), plan.count("from_json(")) == (1, 2)


def test_slices_and_splits_use_predicate_pushdown(rows):
    for filtered_df in (
        get_most_recent_rows(rows, 10, ["row_no"]),
        ChronologicalSplit(rows).training,
    ):
        assert re.search(
            r"PushedFilters: \[.*(Greater|Less)Than\(created_at",
            get_executed_plan(filtered_df),
        )
        assert not re.search(
            "Exchange|Sort|TakeOrdered", get_executed_plan(filtered_df)
        )


def test_metrics_prune_columns_and_do_not_buffer_groups(rows):
    plan = get_executed_plan(compute_sentiment_metrics(rows))
    read_schemas = ",".join(re.findall("ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == set(METRIC_FIELDS)
    assert not re.search(r"percentile\(|collect_list|SinglePartition", plan)


def test_deduplication_applies_partial_window_group_limit_before_shuffle(rows):
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit.*Partial",
        get_executed_plan(deduplicate_snapshot(rows)),
    )


def test_skew_join_applies_when_materialized_lookup_is_too_large_to_broadcast(
    spark, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    facts_df = spark.range(50_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    joined_df = facts_df.join(materialize(facts_df.groupBy("key").count()), "key")
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_spread_skips_repartition_when_input_has_enough_partitions(spark):
    partitioned_df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert spread(partitioned_df) is partitioned_df
