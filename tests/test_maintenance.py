"""Tests for the ingest, check and analyze tasks: persisted layers, documents, audit events and restarts."""

import json
import math
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from deskspark.cli import main
from deskspark.plans.audit.runs import reconcile_counts, summarize_runs
from deskspark.plans.features.datasets import write_category_datasets
from deskspark.plans.ingest.layers import write_bronze, write_offline, write_online
from deskspark.plans.ingest.online import (
    online_slice_refresh,
    online_store,
    online_store_publish,
    publish,
    push_documents,
    refresh_slice,
)
from deskspark.plans.maintenance import run_maintenance, get_unfinished_tasks
from deskspark.schema import FIELD_NAMES, MissingColumnsError
from deskspark.settings import Settings
from deskspark.sources.audit import Event
from deskspark.sources.batched import KeyedTable
from deskspark.sources.lake import Lake, read_document
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_df,
    add_row_numbers,
    collect_records,
    run_sql,
    make_ticket,
    make_ticket_df,
    write_tables,
)


@pytest.fixture
def raw_file(tmp_path):
    cases = [
        make_ticket(
            ticket_id=f"T{n}", created_at=at(-n), priority="low" if n else "Low"
        )
        for n in range(4)
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/desk.json").write_text(
        json.dumps(cases, default=lambda timestamp: timestamp.isoformat())
    )


def test_full_run_writes_all_outputs_and_audit_counts_reconcile(
    spark, make_lake, raw_file, tmp_path
):
    lake = make_lake(online_size=2)
    run_maintenance(lake)

    assert column(lake.read(lake.layout.bronze), "ticket_id") == [
        "T0",
        "T1",
        "T2",
        "T3",
    ]
    assert column(lake.read(lake.layout.online), "ticket_id") == ["T0", "T1"]
    assert column(lake.read(lake.layout.cleaned), "ticket_id") == ["T1", "T2", "T3"]
    assert list(tmp_path.glob("offline/desk.parquet/*.snappy.parquet"))
    assert column(online_store(lake).read(), "ticket_id") == ["T0", "T1"]
    report = read_document(spark, lake.path(lake.layout.quality_report))
    assert (
        report["summary"]
        == "invalid_schema=1, invalid_timing=0, missing_row=0, invalid_business=0"
    )
    metrics = read_document(spark, lake.path(lake.layout.metrics))
    assert metrics["res_time_all"] == {
        "avg": "PT1H30M",
        "p50": "PT1H30M",
        "P75": "PT2H15M",
        "p90": "PT2H42M",
    }
    assert metrics["sat_score_by_senti"]["angry"]["volume"] == 4

    events_df = lake.audit.read()
    assert set(column(events_df, "event_type")) == set(Event) - {Event.METRICS_READ}
    assert column(reconcile_counts(events_df, online_size=2), "status") == ["balanced"]
    assert column(summarize_runs(events_df), "completed") == [True]
    assert get_unfinished_tasks(lake) == []


def test_cli_resumes_incomplete_run(make_lake, raw_file, tmp_path, monkeypatch, capsys):
    run_maintenance(make_lake("nightly"), ["ingest"])
    assert get_unfinished_tasks(make_lake("nightly")) == ["check", "analyze"]
    assert get_unfinished_tasks(make_lake("another")) == ["ingest", "check", "analyze"]

    monkeypatch.setenv("DESKSPARK__DATA__ROOT", str(tmp_path))
    monkeypatch.setenv("DESKSPARK__DATA__RAW", "raw/gone.json")
    main(["maintain", "--resume", "nightly"])
    assert "invalid_schema=1" in capsys.readouterr().out
    assert get_unfinished_tasks(make_lake("nightly")) == []


def test_unknown_tasks_and_missing_layers_raise(make_lake):
    with pytest.raises(ValueError, match="polish"):
        run_maintenance(make_lake(), ["ingest", "polish"])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_maintenance(make_lake(), ["check"])


def test_partially_written_layer_is_rejected_then_overwritten(
    spark, make_lake, tmp_path
):
    df = make_ticket_df(spark, {"created_at": None}, {"ticket_id": None}, {}, {})
    write_bronze(make_lake(), df)
    (tmp_path / "offline/desk.parquet/_temporary").mkdir(parents=True)
    (tmp_path / "offline/desk.parquet/part-0.parquet").write_text(
        "cut off, for the test"
    )
    with pytest.raises(FileNotFoundError, match="half-written"):
        write_online(make_lake())

    lake = make_lake(online_size=2)
    assert collect_records(
        write_offline(lake, df.limit(0)), "row_no"
    ) == collect_records(df, "row_no")
    assert column(write_online(lake), "row_no") == [2, 3]
    with pytest.raises(MissingColumnsError, match="created_at"):
        write_online(lake, df.drop("created_at"))


def test_overwriting_input_table_raises(spark, tmp_path):
    lake = Lake.over_tables(
        spark,
        write_tables(tmp_path, ticket_rows=add_row_numbers([make_ticket()])),
        offline="ticket_rows",
    )
    with pytest.raises(PermissionError):
        write_offline(lake, make_ticket_df(spark, {}, {}))


def test_publish_serializes_timestamps_and_nulls_and_counts_null_keys_as_failed(
    spark, make_lake, tmp_path
):
    overrides = {
        "ticket_id": "T1",
        "created_at": at(8.0001),
        "resolved_at": None,
        "resolution_time_hours": math.inf,
    }
    df = make_ticket_df(
        spark, {"ticket_id": "T1", "created_at": at(9)}, overrides, {"ticket_id": None}
    )
    for _ in range(2):
        with make_lake() as lake:
            store = publish(lake, df)

    (record,) = collect_records(store.read())
    timestamps = {
        "created_at": "2024-03-01T08:00:00+0000",
        "updated_at": "2024-03-01T00:00:00+0000",
    }
    assert json.loads(record["document"]) == make_ticket(**overrides) | timestamps | {
        "resolution_time_hours": None
    }
    event = collect_records(lake.audit.read())[0]
    assert (event["log_level"], json.loads(event["metadata_json"])) == (
        "WARNING",
        {"records_failed": 1},
    )
    assert json.loads(event["payload_json"])["value"] == "T1,T1"

    @contextmanager
    def connect():
        yield lambda batch: (tmp_path / f"{uuid4()}.pushed").write_text(
            json.dumps(batch)
        )

    push_documents(store.read(), connect)
    assert [json.loads(path.read_text()) for path in tmp_path.glob("*.pushed")] == [
        {"T1": record["document"]}
    ]


def test_published_store_matches_sql_when_input_exceeds_online_size(spark, data_root):
    published = online_store_publish(spark, str(data_root / "sf0.1")).toArrow()
    assert_same_rows(
        published.drop_columns("document"),
        run_sql("published_times", data_root / "sf0.1"),
    )
    assert all(
        tuple(json.loads(document)) == FIELD_NAMES
        for document in published["document"].to_pylist()
    )


def test_slice_refresh_matches_sql_when_input_exceeds_online_size(spark, data_root):
    actions = online_slice_refresh(spark, str(data_root / "sf0.1")).toArrow()
    assert set(actions["action"].to_pylist()) == {"add", "evict", "rewrite"}
    assert_same_rows(actions, run_sql("online_slice_refresh", data_root / "sf0.1"))


def make_change_df(spark, *changes):
    return make_df(
        spark,
        "ticket_changes",
        add_row_numbers(
            (make_ticket(received_at=at(0), **c) for c in changes), "change_id"
        ),
    )


def test_refresh_slice_applies_upserts_and_evictions(spark, tmp_path):
    df = make_ticket_df(
        spark,
        *({"ticket_id": key, "created_at": at(n)} for n, key in enumerate("ABCDE")),
    )
    changes_df = make_change_df(
        spark,
        {"ticket_id": "E", "created_at": None},
        {"ticket_id": "D", "created_at": at(3), "subject": "new"},
        {"ticket_id": "C", "created_at": at(9), "updated_at": None},
    )
    store = KeyedTable(spark, str(tmp_path), ["ticket_id"])
    actions_df = refresh_slice(store, df, changes_df.union(changes_df), size=3)
    assert sorted(actions_df.collect()) == [
        ("B", "add", None),
        ("D", "rewrite", 2),
        ("E", "evict", None),
    ]
    subjects = {
        row["ticket_id"]: json.loads(row["document"])["subject"]
        for row in collect_records(store.read())
    }
    assert subjects == {"B": "text", "C": "text", "D": "new"}


def test_category_datasets_overwrite_previous_output(spark, make_lake, tmp_path):
    write_category_datasets(
        make_lake(), make_ticket_df(spark, {"category": "Data Issue"})
    )
    df = make_ticket_df(
        spark, {"category": "Security"}, {"category": "security"}, {"category": None}
    )
    assert collect_records(write_category_datasets(make_lake(), df)) == collect_records(
        df.filter(F.col("row_no") == 1)
    )
    assert [path.name for path in tmp_path.glob("datasets/*/category=*")] == [
        "category=Security"
    ]


def test_env_vars_override_settings():
    env_vars = {
        "DESKSPARK__DATA__ROOT": "s3a://desk",
        "DESKSPARK__TUNING__DEPTH": "[2, 3]",
        "OTHER": "1",
    }
    settings = Settings.from_env(env_vars)
    assert (settings.data.root, settings.tuning.depth, settings.data.online_size) == (
        "s3a://desk",
        (2, 3),
        10_000,
    )
    with pytest.raises(ValueError, match="names no setting"):
        Settings.from_env({"DESKSPARK__DATA__COLOUR": "red"})


@pytest.mark.parametrize("size", ["0", "-1", "2.5", "true", "many"])
def test_online_size_must_be_positive_integer(size):
    with pytest.raises(ValueError, match="(?i)online_size"):
        Settings.from_env({"DESKSPARK__DATA__ONLINE_SIZE": size})


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    main(["list"])
    assert "timing_violations" in capsys.readouterr().out
    data_dir = write_tables(
        tmp_path,
        ticket_rows=add_row_numbers([make_ticket(), make_ticket(resolved_at=at(-1))]),
    )
    main(["run", "timing_violations", data_dir, "--output", f"{data_dir}/late.csv"])
    assert column(
        spark.read.csv(f"{data_dir}/late.csv", header=True), "worst_seconds"
    ) == ["3600.0"]
