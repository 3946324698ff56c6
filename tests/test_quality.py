import json
import math

import pytest
from pyspark.sql import functions as F

from deskspark.plans.quality.checks import (
    CATEGORY_RULES,
    FLAGS,
    BlockingRuleError,
    RuleSet,
    check_rules,
    quarantine,
    run_checks,
    with_flags,
)
from deskspark.schema import ALL_FEATURES, FIELD_NAMES, TICKET_DDL
from deskspark.sources.tables import read_table
from tests.support import at, column, collect_records, make_ticket_df

# Each case is (field overrides applied to a valid ticket, checks expected to fail).
CASES = [
    ({}, set()),
    (
        {
            "subject": "",
            "tags": [],
            "transferred_count": 10,
            "resolution_time_hours": 0.0,
        },
        set(),
    ),
    ({"created_at": at(1)}, {"timing"}),
    ({"updated_at": at(-1)}, {"timing"}),
    ({"updated_at": at(1)}, {"timing"}),
    ({"resolved_at": None}, {"missing"}),
    ({"resolved_at": None, "updated_at": at(-1)}, {"missing", "timing"}),
    ({"escalation_reason": None}, {"missing"}),
    ({"subject": None}, {"schema", "missing"}),
    ({"customer_sentiment": "Angry"}, {"schema"}),
    ({"channel": "email "}, {"schema"}),
    ({"escalation_reason": ""}, {"schema"}),
    ({"satisfaction_score": 0}, {"schema"}),
    ({"attachments_count": 6}, {"schema"}),
    ({"transferred_count": 11}, {"schema"}),
    ({"resolution_attempts": 0}, {"schema"}),
    ({"resolution_time_hours": math.nan}, {"schema", "missing"}),
    ({"tags": ["a", None]}, {"schema"}),
    ({"category": "Security", "subcategory": "Billing"}, {"business"}),
    ({"category": "security", "subcategory": "Billing"}, {"schema"}),
]


def test_declared_schema_matches_source_table(spark, data_root):
    source_df = read_table(spark, str(data_root / "sf0.001"), "ticket_rows").drop(
        "row_no"
    )
    assert ", ".join(map(" ".join, source_df.dtypes)) == TICKET_DDL
    assert (len(FIELD_NAMES), len(ALL_FEATURES.columns)) == (60, 40)


def test_each_violation_sets_expected_flags(spark):
    flagged_rows = collect_records(
        with_flags(
            make_ticket_df(spark, *(overrides for overrides, _ in CASES)),
            CATEGORY_RULES,
        ),
        "row_no",
    )
    assert [
        {check for check, flag in FLAGS.items() if row[flag]} for row in flagged_rows
    ] == [failed_checks for _, failed_checks in CASES]


@pytest.mark.parametrize(
    "reshape", [lambda df: df.drop("resolved_at"), lambda df: df.selectExpr("*", "1 x")]
)
def test_missing_or_extra_column_fails_every_row(spark, make_lake, reshape):
    lake = make_lake()
    lake.save(reshape(make_ticket_df(spark, {}, {})), lake.layout.offline, "test")
    report = run_checks(lake)
    assert (
        report["summary"]
        == "invalid_schema=2, invalid_timing=0, missing_row=0, invalid_business=0"
    )
    assert (report["rows_removed"], report["rows_clean"]) == (2, 0)


def test_every_row_is_either_cleaned_or_quarantined(spark, make_lake):
    lake = make_lake()
    tickets_df = make_ticket_df(spark, *(overrides for overrides, _ in CASES))
    lake.save(tickets_df, lake.layout.offline, "test")
    quarantined_df = quarantine(lake)
    cleaned_df = lake.read(lake.layout.cleaned)
    assert column(cleaned_df, "row_no") == [1, 2, 8]
    assert (
        cleaned_df.union(quarantined_df.drop("reasons"))
        .intersectAll(tickets_df)
        .count()
        == quarantined_df.count() + 3
        == len(CASES)
    )


def test_blocking_rule_set_audits_failures_before_raising(spark, make_lake):
    rules = {
        "urgent": lambda: F.col("priority") == "critical",
        "crowded": lambda: F.col("affected_users") > 9,
    }
    tickets_df = make_ticket_df(spark, {"priority": "critical"}, {"priority": None})
    with make_lake() as lake, pytest.raises(BlockingRuleError, match="urgent"):
        check_rules(tickets_df, lake.audit, RuleSet("strict", rules, blocking=True))
    (payload,) = map(json.loads, column(lake.audit.read(), "payload_json"))
    assert payload == {"rule_set": "strict", "failures": ["urgent"], "blocking": True}
    assert column(
        check_rules(tickets_df, lake.audit, RuleSet("lenient", rules)), "row_no"
    ) == [1]
    assert check_rules(tickets_df, lake.audit).isEmpty()
