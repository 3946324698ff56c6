"""Tests for metric formatting, the daily metrics table, and the error bounds of approximate metrics."""

from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskspark.functions.formatting import (
    format_decimal,
    parse_duration_seconds,
    duration_text,
)
from deskspark.operators import percentiles
from deskspark.plans.metrics.daily import refresh_daily_metrics, store_daily_metrics
from deskspark.plans.metrics.sentiment import compute_sentiment_metrics
from deskspark.plans.metrics.sketches import (
    approx_active_customers,
    approx_segment_percentiles,
)
from deskspark.schema import PRODUCTS, SENTIMENTS, MissingColumnsError
from deskspark.sources.batched import KeyedTable
from deskspark.sources.tables import create_local_df
from tests.awkward import make_edge_case_tables
from tests.support import (
    at,
    column,
    make_df,
    collect_records,
    make_ticket,
    make_ticket_df,
    write_tables,
)

DURATIONS = {
    0.0: "PT0S",
    -5.0: "-PT5S",
    0.000001: "PT0.000001S",
    60.0: "PT1M",
    10.0: "PT10S",
    93_603.25: "P1DT2H3.25S",
    172_800.0: "P2D",
    31_536_000.0: "P1Y",
    -31_622_461.5: "-P1Y1DT1M1.5S",
}
DECIMALS = {
    100.0: "100",
    0.5: "0.5",
    0.0: "0",
    -1e-9: "0",
    1e-6: "0.000001",
    1e15: str(10**15),
    2 / 3: "0.666667",
}


def test_duration_format_parse_round_trip(spark):
    duration_col = duration_text(F.col("seconds") * 1e6)
    result_df = create_local_df(spark, zip(DURATIONS), "seconds double").select(
        parse_duration_seconds(duration_col), duration_col
    )
    assert dict(result_df.collect()) == DURATIONS


def test_duration_microseconds_round_half_to_even(spark):
    result_df = create_local_df(spark, zip([0.5, 1.5, 2.5]), "micros double").select(
        duration_text(F.col("micros"))
    )
    assert [text for (text,) in result_df.collect()] == [
        "PT0S",
        "PT0.000002S",
        "PT0.000002S",
    ]


def test_decimals_have_no_exponent_and_no_trailing_zeros(spark):
    result_df = create_local_df(spark, zip(DECIMALS), "x double").select(
        "x", format_decimal(F.col("x"))
    )
    assert dict(result_df.collect()) == DECIMALS


def test_missing_columns_are_reported_in_order(spark):
    with pytest.raises(MissingColumnsError, match="created_at, customer_sentiment$"):
        compute_sentiment_metrics(
            make_ticket_df(spark, {}).drop("customer_sentiment", "created_at")
        )


def test_unparseable_score_counts_toward_volume_only(spark):
    unscored = {"subject": None, "customer_sentiment": "neutral"}
    df = make_ticket_df(spark, {"subject": "4"}, {"subject": "oops"}, unscored)
    metrics_df = compute_sentiment_metrics(
        df.withColumn("satisfaction_score", F.col("subject"))
    )
    assert sorted(
        metrics_df.select("segment", "volume", "sat_count", "sat_p90").collect()
    ) == [
        ("all", 3, 1, 4.0),
        ("angry", 2, 1, 4.0),
        ("neutral", 1, 0, 0.0),
    ]


def test_daily_refresh_writes_only_affected_days_and_deletes_empty_days(
    spark, tmp_path
):
    df = make_ticket_df(
        spark,
        *(
            {"ticket_id": key, "created_at": at(24 * day)}
            for day, key in enumerate("ABC")
        ),
    )
    changes_df = make_df(
        spark,
        "ticket_changes",
        [make_ticket(change_id=1, ticket_id="A", created_at=at(25))],
    )
    table = KeyedTable(spark, str(tmp_path), ["created_day"])
    refresh_daily_metrics(table, store_daily_metrics(table, df), changes_df)

    actual = [
        (row["created_day"].day, row["volume"], row["refreshed"])
        for row in collect_records(table.read(), "created_day")
    ]
    assert actual == [(2, 2, True), (3, 1, False)]
    assert [
        day.day
        for day in column(
            spark.read.parquet(f"{tmp_path}/changes/batch=1"), "created_day"
        )
    ] == [1, 2]


@pytest.fixture(params=["large", "awkward"])
def snapshot(request, spark, data_root, tmp_path):
    """Return a data directory and the rows of its ticket snapshot."""
    data_dir = (
        data_root / "sf0.1"
        if request.param == "large"
        else write_tables(tmp_path, **make_edge_case_tables(seed=2))
    )
    columns = [
        "created_at",
        "resolved_at",
        "customer_sentiment",
        "product",
        "customer_id",
        "organization_id",
    ]
    return (
        str(data_dir),
        pq.read_table(f"{data_dir}/ticket_rows.parquet", columns=columns).to_pylist(),
    )


def test_approx_percentile_rank_error_is_within_half_percent(spark, snapshot):
    data_dir, rows = snapshot
    groups = defaultdict(list)
    for row in rows:
        if row["created_at"] and row["resolved_at"]:
            segments = {"all"} | ({row["customer_sentiment"]} & set(SENTIMENTS))
            for key in product(["all", f"{row['created_at']:%Y-%m}"], segments):
                groups[key].append(
                    (row["resolved_at"] - row["created_at"]).total_seconds()
                )

    records = collect_records(approx_segment_percentiles(spark, data_dir))
    estimates = {(row["created_month"], row["segment"]): row for row in records}
    assert {key: row["res_count"] for key, row in estimates.items()} == {
        key: len(group) for key, group in groups.items()
    }
    for (key, row), percentile in product(estimates.items(), (50, 75, 90)):
        values = np.array(groups[key])
        estimate = row[f"res_p{percentile}"]
        assert np.sum(values < estimate) <= (percentile + 0.5) / 100 * len(values) + 1
        assert np.sum(values <= estimate) >= (percentile - 0.5) / 100 * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, snapshot):
    data_dir, rows = snapshot
    groups = defaultdict(list)
    for row in rows:
        if row["created_at"] and row["product"] in PRODUCTS:
            week_start = row["created_at"].date() - timedelta(
                days=row["created_at"].weekday()
            )
            for key in product(["all", row["product"]], ["all", str(week_start)]):
                groups[key].append(row)

    estimates = {
        (row["product"], row["created_week"]): row
        for row in collect_records(approx_active_customers(spark, data_dir))
    }
    assert {key: row["volume"] for key, row in estimates.items()} == {
        key: len(group) for key, group in groups.items()
    }
    for key, entity in product(groups, ("customer", "organization")):
        exact_count = len({row[f"{entity}_id"] for row in groups[key]} - {None})
        assert estimates[key][f"{entity}s"] == pytest.approx(exact_count, rel=0.05)


@pytest.mark.parametrize("max_groups", [1, None])
def test_percentiles_respect_sort_limit_for_tightly_clustered_values(spark, max_groups):
    rng = np.random.default_rng(0)
    seconds = np.concatenate(
        [
            259_200 + rng.random(60_000) * 60,
            259_230 + rng.random(30_000) / 1e4,
            [1, 1e7],
        ]
    )
    df = spark.createDataFrame(pa.table({"seconds": seconds})).withColumn(
        "key", F.lit(0)
    )
    measures = {"res": percentiles.Measure(F.col("seconds"), (10, 50, 90))}
    summary = percentiles.summarize(
        df, ["key"], measures, max_groups=max_groups, sort_limit=100
    ).first()
    assert summary[-4:] == pytest.approx(
        [seconds.mean(), *np.percentile(seconds, [10, 50, 90])], rel=1e-13
    )
    values_df = percentiles._unpivot_measures(df, ["key"], measures, None, ())
    bucket_sizes_df = (
        percentiles._find_candidate_values(
            values_df, ["key"], measures, max_groups, 100
        )
        .groupBy("_low")
        .count()
    )
    assert max(column(bucket_sizes_df, "count")) <= 100
