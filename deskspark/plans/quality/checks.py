"""The check task: flag schema, timing, business rule and missing-value violations, and write the valid rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskspark.functions import rules
from deskspark.operators.staging import spread
from deskspark.schema import FIELD_NAMES, FIELDS, REQUIRED_FIELDS, position_columns
from deskspark.session import run_concurrently
from deskspark.sources.audit import AuditLog, Event
from deskspark.sources.lake import Lake, write_document
from deskspark.sources.tables import read_table

TASK = "check"
MAX_SCHEMA_SAMPLES = 5
# Lineage columns in the merged table.
MERGE_METADATA_COLUMNS = {"action", "source_id"}
FLAGS = {
    "schema": "invalid_schema",
    "timing": "invalid_timing",
    "business": "invalid_business",
    "missing": "missing_row",
}
REPORTED_FLAGS = ("invalid_schema", "invalid_timing", "missing_row", "invalid_business")


@dataclass(frozen=True)
class RuleSet:
    """Named business rules, each returning a boolean column that is true for rows that violate it.

    If the set is ``blocking``, any failure stops the run once it has been reported.
    """

    name: str = "default_business_rules"
    rules: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    blocking: bool = False

    def breaks_any(self) -> Column:
        return F.coalesce(
            *(F.when(rule(), True) for rule in self.rules.values()), F.lit(False)
        )

    def failure_counts(self) -> list[Column]:
        return [
            F.count_if(rule()).alias(f"failed {name}")
            for name, rule in self.rules.items()
        ]


NO_RULES = RuleSet()
CATEGORY_RULES = RuleSet(
    "category_rules", {"subcategory_belongs_to_category": rules.breaks_category_pairing}
)


class BlockingRuleError(RuntimeError):
    """Raised when rows violate a rule in a blocking rule set."""


def _find_column_mismatches(df: DataFrame) -> list[str]:
    """Return the names of missing ticket fields and unexpected columns."""
    metadata_columns = (
        MERGE_METADATA_COLUMNS if MERGE_METADATA_COLUMNS <= set(df.columns) else set()
    )
    return sorted(
        set(FIELD_NAMES)
        ^ (set(df.columns) - set(position_columns(df)) - metadata_columns)
    )


def with_flags(
    df: DataFrame,
    rule_set: RuleSet = NO_RULES,
    missing_scope: Sequence[str] = FIELD_NAMES,
) -> DataFrame:
    """Add the four ``FLAGS`` columns. If a column is missing or unexpected, every row fails the schema check.

    By default a null in an optional field also counts as missing; pass ``REQUIRED_FIELDS`` to allow it.
    """
    missing_columns = {
        name: F.lit(None).cast(FIELDS[name].type)
        for name in set(FIELD_NAMES) - set(df.columns)
    }
    flags = {
        "invalid_schema": (
            F.lit(True) if _find_column_mismatches(df) else rules.violates_schema()
        ),
        "invalid_timing": rules.violates_any_timing_rule(),
        "invalid_business": rule_set.breaks_any(),
        "missing_row": rules.has_missing(
            name for name in missing_scope if name not in missing_columns
        ),
    }
    return (
        df.withColumns(missing_columns).withColumns(flags).drop(*missing_columns)
        if missing_columns
        else df.withColumns(flags)
    )


def is_flagged() -> Column:
    """Return whether a row from :func:`with_flags` failed any check."""
    return F.expr(" OR ".join(FLAGS.values()))


def _sample_schema_errors(df: DataFrame) -> list[str]:
    """Return audit log messages for mismatched columns or the first few rows with schema violations."""
    if mismatches := _find_column_mismatches(df):
        return [f"absent or extra columns: {', '.join(mismatches)}"]
    sort_columns = position_columns(df)
    samples = (
        df.filter(rules.violates_schema())
        .orderBy(*sort_columns)
        .limit(MAX_SCHEMA_SAMPLES)
    )
    return [
        f"row={':'.join(map(str, position))}: {', '.join(f'{name} ({violation})' for name, violation in violations)}"
        for *position, violations in samples.select(
            *sort_columns, rules.get_field_violations()
        ).collect()
    ]


def _record_rules(
    audit: AuditLog, rule_set: RuleSet, counts: Mapping[str, int]
) -> None:
    failures = [name for name in rule_set.rules if counts[f"failed {name}"]]
    audit.record(
        Event.RULES_CHECKED,
        {"rows_processed": counts["rows_evaluated"]},
        warn=bool(failures),
        rule_set=rule_set.name,
        failures=failures,
        blocking=rule_set.blocking,
    )
    if failures and rule_set.blocking:
        raise BlockingRuleError(
            f"Rows break these rules of {rule_set.name}: {', '.join(failures)}"
        )


def _record_checks(
    lake: Lake, report: Mapping, samples: list[str], rule_set: RuleSet
) -> None:
    audit = lake.audit
    total = report["rows_evaluated"]
    missing = report["missing_row"]
    audit.record(
        Event.SCHEMA_CHECKED,
        {"invalid_count": report["invalid_schema"]},
        violations=samples,
        records_processed=total,
    )
    audit.record(
        Event.TIMING_CHECKED,
        {"rows_flagged": report["invalid_timing"]},
        check_name="ticket_temporal_ordering",
        passed=report["invalid_timing"] == 0,
    )
    audit.record(
        Event.MISSING_CHECKED,
        {"missing_rows": missing},
        missing_value=missing,
        records_processed=total,
    )
    _record_rules(audit, rule_set, report)
    audit.record(
        Event.CLEANED,
        {"source_rows": total, "invalid_rows_removed": report["rows_removed"]},
        dataset_uri=lake.layout.cleaned,
        records_available=report["rows_clean"],
        cleaning_steps=list(FLAGS),
    )
    audit.record(
        Event.REPORTED,
        {"records_evaluated": total},
        report_uri=lake.layout.quality_report,
        summary=report["summary"],
    )


def run_checks(
    lake: Lake,
    rule_set: RuleSet = NO_RULES,
    missing_scope: Sequence[str] = FIELD_NAMES,
    source: str | None = None,
) -> dict:
    """Validate ``source`` (the offline layer by default), write the valid rows and a report, and return the report."""
    source_df = lake.load(source or lake.layout.offline, TASK)
    observation = Observation()
    flagged = with_flags(spread(source_df), rule_set, missing_scope).observe(
        observation,
        F.count("*").alias("rows_evaluated"),
        *(F.count_if(flag).alias(flag) for flag in REPORTED_FLAGS),
        F.count_if(is_flagged()).alias("rows_removed"),
        *rule_set.failure_counts(),
    )
    _, samples = run_concurrently(
        lake.spark,
        lambda: lake.save(
            flagged.filter(~is_flagged()).drop(*REPORTED_FLAGS),
            lake.layout.cleaned,
            TASK,
        ),
        lambda: _sample_schema_errors(source_df),
    )

    counts = observation.get
    report = {
        name: counts[name]
        for name in ("rows_evaluated", *REPORTED_FLAGS, "rows_removed")
    }
    report["rows_clean"] = lake.row_counts[lake.layout.cleaned]
    report["summary"] = ", ".join(f"{flag}={report[flag]}" for flag in REPORTED_FLAGS)
    write_document(lake.spark, report, lake.path(lake.layout.quality_report))
    _record_checks(
        lake, counts | report, samples if report["invalid_schema"] else [], rule_set
    )
    return report


def read_quality_report(lake: Lake) -> DataFrame:
    """Read the stored quality report as a single-row DataFrame."""
    counters = ("rows_evaluated", *REPORTED_FLAGS, "rows_removed", "rows_clean")
    schema = ", ".join([*(f"{name} bigint" for name in counters), "summary string"])
    return lake.spark.read.schema(schema).json(lake.path(lake.layout.quality_report))


def quality_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the snapshot, write the cleaned table, and return the stored quality report."""
    with Lake.over_tables(spark, data_dir, offline="ticket_rows") as lake:
        run_checks(lake)
    return read_quality_report(lake)


def cleaned_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that pass every default check, with all their fields."""
    return (
        with_flags(read_table(spark, data_dir, "ticket_rows"))
        .filter(~is_flagged())
        .drop(*FLAGS.values())
    )


def quarantine(lake: Lake, rule_set: RuleSet = CATEGORY_RULES) -> DataFrame:
    """Split the offline rows into cleaned and quarantine tables, and return the quarantined rows with ``reasons``.

    Unlike the default check, this allows nulls in optional fields.
    """
    source_df = lake.load(lake.layout.offline, TASK)
    flagged = with_flags(spread(source_df), rule_set, REQUIRED_FIELDS)
    reasons = F.array_compact(
        F.array(*(F.when(F.col(flag), reason) for reason, flag in FLAGS.items()))
    )
    valid_df = flagged.filter(~is_flagged()).drop(*FLAGS.values())
    quarantined_df = (
        flagged.filter(is_flagged())
        .withColumn("reasons", reasons)
        .drop(*FLAGS.values())
    )
    return run_concurrently(
        lake.spark,
        lambda: lake.save(quarantined_df, lake.layout.quarantine, TASK),
        lambda: lake.save(valid_df, lake.layout.cleaned, TASK),
    )[0]


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the snapshot into valid and quarantined rows, and return the quarantined rows with their reasons."""
    with Lake.over_tables(spark, data_dir, offline="ticket_rows") as lake:
        return quarantine(lake).select("row_no", "ticket_id", "reasons")


def check_rules(
    df: DataFrame, audit: AuditLog, rule_set: RuleSet = NO_RULES
) -> DataFrame:
    """Record failed rules in the audit log and return the rows that violate any rule."""
    counts = df.agg(
        F.count("*").alias("rows_evaluated"), *rule_set.failure_counts()
    ).first()
    _record_rules(audit, rule_set, counts.asDict())
    return df.filter(rule_set.breaks_any())


def category_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose subcategory belongs to a different category."""
    with Lake.over_tables(spark, data_dir, offline="ticket_rows") as lake:
        violations = check_rules(
            lake.read(lake.layout.offline), lake.audit, CATEGORY_RULES
        )
    expected_category = rules.get_parent_category().alias("expected_category")
    return violations.select(
        "row_no", "ticket_id", "category", "subcategory", expected_category
    )
