"""Tests that streaming jobs match their batch results with out-of-order rows, multiple micro-batches and a crash."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskspark.operators.timeline import with_online_rank
from deskspark.settings import DataSettings, Settings
from deskspark.sources.lake import Lake
from deskspark.sources.tables import read_table, stream_table
from deskspark.streaming import current, intake, metrics, scoring, velocity
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    column,
    add_row_numbers,
    collect_records,
    run_sql,
    make_ticket,
    write_tables,
)

# Maps each reference SQL query name to (job builder, streaming source tables).
STREAMS = {
    "stream_export_ingest": (intake.export_ingest_job, ["export_files"]),
    "stream_quality_gate": (intake.quality_gate_job, ["ticket_changes"]),
    "stream_online_upsert": (current.online_upsert_job, ["ticket_changes"]),
    "stream_online_slice": (current.online_slice_job, ["ticket_rows"]),
    "stream_current_metrics": (metrics.current_metrics_job, ["ticket_changes"]),
    "stream_velocity_windows": (velocity.velocity_job, ["ticket_rows"]),
    "stream_customer_bursts": (velocity.burst_job, ["ticket_rows"]),
    "stream_prediction_feedback": (
        scoring.outcome_job,
        ["predictions", "agent_feedback"],
    ),
}


class StreamHarness:
    """Writes input files and runs a streaming job on them, simulating an application restart on each run."""

    def __init__(self, spark, data_dir: Path, stream_name: str, **data_settings):
        self.spark, self.folder = spark, data_dir
        self.build, self.tables = STREAMS[stream_name]
        self.settings = Settings(
            data=DataSettings(root=str(data_dir / "lake"), **data_settings)
        )

    def deliver(self, **tables: list[dict]):
        for name in self.tables:
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, tables[name]),
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
            )
        input_dfs = [
            stream_table(self.spark, str(self.folder), name, files_per_batch=1)
            for name in self.tables
        ]
        if self.build is scoring.outcome_job:
            input_dfs.append(read_table(self.spark, str(self.folder), "model_runs"))
        return self.build(Lake(self.spark, self.settings), *input_dfs).catch_up()

    def lose_commit(self, batch_id: int) -> None:
        """Delete a batch's commit files to simulate a crash between the sink write and the checkpoint commit."""
        commit_files = list(
            self.folder.glob(f"lake/checkpoints/*/commits/*{batch_id}*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    tables = make_edge_case_tables(seed=5)

    def run_stream(stream_name: str, data_dir: Path):
        harness = StreamHarness(spark, data_dir, stream_name)
        write_tables(data_dir, model_runs=tables["model_runs"])
        for batch_id in range(3):
            result_df = harness.deliver(
                **{table: rows[batch_id::3] for table, rows in tables.items()}
            )
            if batch_id == 1:
                harness.lose_commit(1)
        if stream_name == "stream_online_slice":
            result_df = with_online_rank(
                result_df, harness.settings.data.online_size, ["row_no"]
            )
        expected = run_sql(stream_name, data_dir)
        return result_df.select(*expected.column_names).toArrow(), expected

    selected_streams = [
        item.callspec.params["stream"]
        for item in request.session.items
        if "stream" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in selected_streams
        }


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_batch_result_after_replay(results, stream):
    assert_same_rows(*results[stream].result())


def test_online_slice_evicts_older_rows_and_accepts_late_row(spark, tmp_path):
    rows = add_row_numbers(
        make_ticket(created_at=at(hour)) for hour in (1, 5, 9, 0, 7, 7)
    )
    harness = StreamHarness(spark, tmp_path, "stream_online_slice", online_size=2)
    assert column(harness.deliver(ticket_rows=rows[:3]), "row_no") == [2, 3]
    assert column(harness.deliver(ticket_rows=rows[3:]), "row_no") == [3, 5]


def test_late_row_merges_two_bursts(spark, tmp_path):
    rows = add_row_numbers(
        make_ticket(ticket_id=f"T{hour}", created_at=at(hour))
        for hour in (0, 1, 49, 50, 25, 200)
    )
    harness = StreamHarness(spark, tmp_path, "stream_customer_bursts")
    assert column(harness.deliver(ticket_rows=rows[:4]), "burst_start") == [
        at(0),
        at(49),
    ]
    merged_bursts = [
        {
            "customer_id": "text",
            "burst_start": at(0),
            "burst_end": at(50),
            "ticket_count": 5,
        }
    ]
    assert collect_records(harness.deliver(ticket_rows=rows[4:5])) == merged_bursts
    assert collect_records(harness.deliver(ticket_rows=rows[5:])) == merged_bursts


def corrupt_unneeded_row_groups(
    table_dir: Path, is_needed: Callable[[int, int], bool]
) -> float:
    """Deliberately corrupt row groups whose bucket range is not needed, and return the fraction of rows affected."""
    corrupted_rows = total_rows = 0
    for path in table_dir.rglob("part-*.parquet"):
        metadata = pq.read_metadata(path)
        content = bytearray(path.read_bytes())
        for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
            chunk = row_group.column(metadata.schema.names.index("bucket"))
            total_rows = total_rows + row_group.num_rows
            if not is_needed(chunk.statistics.min, chunk.statistics.max):
                content[chunk.data_page_offset : chunk.data_page_offset + 8] = bytes(8)
                corrupted_rows += row_group.num_rows
        path.write_bytes(content)
        path.with_name(f".{path.name}.crc").unlink()
    return corrupted_rows / total_rows


@pytest.fixture
def small_row_groups(spark):
    spark.conf.set("parquet.block.size", 1)
    yield
    spark.conf.unset("parquet.block.size")


def test_late_ticket_scans_only_its_customer_bucket(spark, tmp_path, small_row_groups):
    rows = add_row_numbers(
        {"ticket_id": f"T{n}", "customer_id": f"C{n % 8_000}", "created_at": at(n % 9)}
        for n in range(8_001)
    )
    harness = StreamHarness(spark, tmp_path, "stream_customer_bursts")
    harness.deliver(ticket_rows=rows[1:])
    customer_bucket = spark.sql(
        f"SELECT pmod(hash('C0'), {velocity.CUSTOMER_BUCKETS})"
    ).first()[0]
    assert (
        corrupt_unneeded_row_groups(
            tmp_path / "lake/signals", lambda low, high: low <= customer_bucket <= high
        )
        > 0.8
    )
    bursts_df = harness.deliver(ticket_rows=rows[:1])
    assert column(bursts_df, "customer_id") == ["C0"]


def test_ticket_update_scans_only_buckets_near_percentiles(
    spark, tmp_path, small_row_groups, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 1)
    versions = [(f"T{n}", n) for n in range(1, 2_002)] + [("T1", 3_000)]
    changes = add_row_numbers(
        (
            {"ticket_id": ticket_id, "created_at": at(0), "resolved_at": at(hours)}
            for ticket_id, hours in versions
        ),
        "change_id",
    )
    harness = StreamHarness(spark, tmp_path, "stream_current_metrics")
    harness.deliver(ticket_changes=changes[:-1])
    percentile_buckets = [
        math.floor(math.log1p(hours * 3.6e9) * 512) for hours in (1_002, 1_502, 1_802)
    ]
    assert (
        corrupt_unneeded_row_groups(
            tmp_path / "lake/metrics/times",
            lambda low, high: any(
                low <= bucket <= high for bucket in percentile_buckets
            ),
        )
        > 0.6
    )
    (metrics_row,) = harness.deliver(ticket_changes=changes[-1:]).collect()
    assert (metrics_row.volume, metrics_row.res_p50, metrics_row.res_p90) == (
        2_001,
        1_002 * 3600,
        1_802 * 3600,
    )
