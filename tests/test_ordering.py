"""Check operators that avoid global sorts or per-group windows against brute-force results on skewed data."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskspark.operators.lookback import LookbackWindow, count_preceding_rows
from deskspark.operators.percentiles import Measure, summarize
from deskspark.operators.ranking import compute_running_totals, with_rank
from deskspark.operators.sampling import uniform_sample
from deskspark.operators.timeline import Timeline
from deskspark.sources.tables import create_local_df
from tests.support import at, column, collect_records

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed():
    """Return (row_no, time, team) tuples where a third of the timestamps are identical and a sixth are null."""
    rng = Random(7)
    timestamps = (
        [at(30)] * 200 + [None] * 100 + [at(rng.randrange(100)) for _ in range(300)]
    )
    rng.shuffle(timestamps)
    return [(row_no, ts, rng.choice("aaab")) for row_no, ts in enumerate(timestamps)]


@pytest.fixture
def rows(spark, skewed):
    return create_local_df(spark, skewed, "row_no bigint, time timestamp, team string")


def sort_by_timestamp(skewed, sign=1):
    return sorted(
        skewed,
        key=lambda row: (
            row[1] is None,
            sign * row[1].timestamp() if row[1] else 0,
            row[0],
        ),
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_timeline_cutoff_is_exact_with_many_tied_timestamps(rows, skewed, sign):
    timeline = Timeline(rows, "time", ["row_no"], newest_first=sign < 0, sort_limit=20)
    for count in (0, 1, 250, 500, 501, 570, 600):
        expected = sorted(row[0] for row in sort_by_timestamp(skewed, sign)[:count])
        assert column(rows.filter(timeline.first(count)), "row_no") == expected
    assert rows.filter(~timeline.first(250)).count() == 350


def test_ranks_span_range_partitions_and_reset_per_group(rows, skewed):
    ranked = collect_records(
        with_rank(rows, [F.asc_nulls_last("time"), "row_no"], "place", within="team"),
        "team",
        "place",
    )
    for team in "ab":
        expected_ids = [row[0] for row in sort_by_timestamp(skewed) if row[2] == team]
        actual = [
            (row["place"], row["row_no"], row["group_size"])
            for row in ranked
            if row["team"] == team
        ]
        assert actual == [
            (rank, row_no, len(expected_ids))
            for rank, row_no in enumerate(expected_ids)
        ]


def test_running_totals_span_range_partitions_and_batches(rows):
    totals_df = compute_running_totals(
        rows.withColumn("amount", F.col("row_no") % 3),
        ["row_no"],
        ["amount"],
        ["row_no"],
    )
    assert column(totals_df, "amount", "row_no") == list(
        accumulate(row_no % 3 for row_no in range(600))
    )


def test_lookback_counts_strictly_earlier_rows_with_inclusive_window_start(
    rows, skewed
):
    timestamped_rows = [row for row in skewed if row[1]]
    windows = {
        "ever": LookbackWindow(["team"]),
        "lately": LookbackWindow(["team"], 10 * 3600 * 10**6),
    }
    records = collect_records(
        count_preceding_rows(rows.dropna(), "row_no", "time", windows), "row_no"
    )
    for (_, ts, team), actual in zip(timestamped_rows, records, strict=True):
        gaps = [
            (ts - other_ts).total_seconds()
            for _, other_ts, other_team in timestamped_rows
            if other_team == team and other_ts < ts
        ]
        assert (actual["time"], actual["ever"], actual["lately"]) == (
            ts,
            len(gaps),
            sum(g <= 36_000 for g in gaps),
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    population_df = spark.range(40_000).toDF("row_no")
    sampled_ids = column(uniform_sample(population_df, 5000, seed=42), "row_no")
    assert len(set(sampled_ids)) == 5000
    assert sampled_ids == column(
        uniform_sample(population_df.repartition(3), 5000, seed=42), "row_no"
    )
    assert sampled_ids != column(uniform_sample(population_df, 5000, seed=1), "row_no")
    assert all(
        375 <= count <= 625 for count in np.bincount(np.array(sampled_ids) // 4000)
    )
    assert uniform_sample(population_df.limit(7), 5000, seed=42).count() == 7


VALUES = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.integers(-3, 3).map(float),
    st.floats(-1e12, 1e12),
)


@pytest.mark.parametrize("max_groups", [3, None, 10**9])
@settings(max_examples=3, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("aaabc"), VALUES, st.integers(1, 3)),
        min_size=60,
        max_size=60,
    )
)
def test_percentiles_match_numpy(spark, max_groups, weighted_rows):
    df = create_local_df(spark, weighted_rows, "team string, x double, times int")
    measures = {"x": Measure(F.col("x"), (0, 50, 90, 100))}
    summaries = collect_records(
        summarize(df, ["team"], measures, "times", max_groups), "team"
    )
    assert [row["team"] for row in summaries] == sorted(
        {team for team, _, _ in weighted_rows}
    )
    for row in summaries:
        values = np.array(
            [
                x
                for team, x, weight in weighted_rows
                if team == row["team"]
                for _ in range(weight)
            ],
            float,
        )
        valid_values = values[~np.isnan(values)]
        assert (row["volume"], row["x_count"]) == (len(values), len(valid_values))
        expected = (
            [valid_values.mean(), *np.percentile(valid_values, [0, 50, 90, 100])]
            if len(valid_values)
            else [0] * 5
        )
        actual = [row[f"x_{stat}"] for stat in ("avg", "p0", "p50", "p90", "p100")]
        assert actual == pytest.approx(expected, rel=1e-9, abs=1e-3)
