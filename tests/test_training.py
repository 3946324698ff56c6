"""End-to-end tests for the training jobs, using synthetic tickets whose labels can be inferred from their text."""

import json
import math
from random import Random

import numpy as np
import pytest

from deskspark.cli import main
from deskspark.plans.evaluation.reports import classification_report
from deskspark.plans.training import baseline
from deskspark.schema import (
    ALL_FEATURES,
    CATEGORIES,
    SENTIMENTS,
    SUBCATEGORIES_BY_CATEGORY,
)
from deskspark.sources.tables import read_table
from deskspark.streaming.scoring import stream_triage_scoring
from tests.awkward import make_edge_case_tables
from tests.support import (
    at,
    column,
    add_row_numbers,
    collect_records,
    make_ticket,
    write_tables,
)

FAST_TRAINING_SETTINGS = {
    "BOOSTING__ROUNDS": "5",
    "BOOSTING__DEPTH": "2",
    "NETWORK__BATCH_SIZE": "32",
    "NETWORK__EPOCHS": "8",
    "TUNING__ROUNDS": "[2, 5]",
    "TUNING__DEPTH": "[1, 2]",
    "TUNING__ROW_SHARE": "[1.0]",
    "TUNING__SAMPLE_SIZE": "150",
    "TUNING__TRIALS": "7",
}
NULL_AND_NON_FINITE_FEATURES = [
    dict.fromkeys(ALL_FEATURES.columns),
    *({"resolution_time_hours": x} for x in (math.nan, math.inf)),
]
VALIDATION_ROWS = range(281, 341)


def make_labelled_ticket(rng: Random, row_no: int) -> dict:
    """Build a synthetic labelled ticket. The last category never occurs in the training split."""
    category = rng.choice(CATEGORIES[:4]) if row_no != 300 else CATEGORIES[4]
    sentiment = rng.choice(SENTIMENTS)
    subcategory = rng.choice(SUBCATEGORIES_BY_CATEGORY[category][:2])
    row = make_ticket(
        ticket_id=f"T{row_no}",
        created_at=at(row_no),
        category=category,
        subcategory=subcategory,
        customer_sentiment=sentiment,
        subject=f"{category} ",
        description=f"{subcategory} ",
        feedback_text=f" {sentiment}",
        previous_cases=rng.randrange(9),
    )
    if row_no % 41 == 0:
        return row | NULL_AND_NON_FINITE_FEATURES[row_no % 3]
    return (
        row | {"category": None, "customer_sentiment": "Angry"}
        if row_no % 53 == 0
        else row
    )


@pytest.fixture(scope="module")
def cases() -> list[dict]:
    rng = Random(0)
    return add_row_numbers(
        make_labelled_ticket(rng, row_no) for row_no in range(1, 401)
    )


@pytest.fixture
def folder(spark, cases, tmp_path, monkeypatch) -> str:
    for name, value in (FAST_TRAINING_SETTINGS | {"DATA__ROOT": str(tmp_path)}).items():
        monkeypatch.setenv(f"DESKSPARK__{name}", value)
    changes = [
        row | {"change_id": row["row_no"], "received_at": at(0), "channel": "fax"}
        for row in cases[:50]
    ]
    feedback = dict(
        feedback_id=1,
        ticket_id="T53",
        given_at=at(0),
        target_field="category",
        label="Security",
    )
    return write_tables(
        tmp_path / "in",
        ticket_rows=cases,
        ticket_changes=changes * 2,
        agent_feedback=[feedback] * 2,
    )


def accuracy(rows: list[dict]) -> float:
    return np.mean([row["true_label"] == row["predicted_label"] for row in rows])


def test_forest_baseline_learns_categories_from_shared_features(spark, folder):
    predictions = collect_records(baseline.train_category_forest(spark, folder))
    assert len(predictions) == 59 and accuracy(predictions) > 0.85


def test_cli_trains_single_model_on_layer_without_row_numbers(
    spark, folder, tmp_path, capsys
):
    read_table(spark, folder, "ticket_rows").drop("row_no").write.parquet(
        f"{tmp_path}/online/desk.parquet"
    )
    main(["train", "--no-boosted"])
    assert "neural" in capsys.readouterr().out
    assert [path.name for path in (tmp_path / "models").iterdir()] == [
        "category_neural"
    ]


def test_cli_tunes_before_training_and_audits_load_counts(
    spark, folder, tmp_path, make_lake
):
    read_table(spark, folder, "ticket_rows").write.parquet(
        f"{tmp_path}/online/desk.parquet"
    )
    main(["train", "--tune", "--no-neural"])
    assert len(list(tmp_path.glob("models/category_boosted/runs/*/trials.json"))) == 1
    assert get_training_load_counts(make_lake()) == {"online/desk.parquet": 400}


def get_training_load_counts(lake) -> dict[str, int]:
    payloads = map(json.loads, column(lake.audit.read(), "payload_json"))
    return {
        payload["entity_key"]: payload["records_loaded"]
        for payload in payloads
        if payload["feature_group"] == "train"
    }


def test_writes_classification_report_for_each_served_run(spark, folder, tmp_path):
    classification_report(
        spark, write_tables(tmp_path / "served", **make_edge_case_tables(seed=4))
    )
    (report_path,) = tmp_path.glob("reports/classification/run_id=1/part-*")
    report = json.loads(report_path.read_text())
    assert report["model_name"] == "m" and report["overall"].keys() == {
        "accuracy",
        "macro avg",
        "weighted avg",
    }
    assert report["per_label"]["Security"].keys() == {
        "precision",
        "recall",
        "f1",
        "support",
    }
