"""Data quality reports that break down violations by row, field and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions import rules
from deskspark.functions.times import seconds_between, utc_day
from deskspark.operators.ranking import top_k
from deskspark.operators.staging import materialize
from deskspark.plans.quality.checks import MAX_SCHEMA_SAMPLES, is_flagged, with_flags
from deskspark.schema import FIELD_NAMES, FIELDS, TIME_FIELDS
from deskspark.sources.tables import read_table

MAX_TIMING_SAMPLES = 3


def find_field_violations(df: DataFrame) -> DataFrame:
    """Return one row for each invalid field in each snapshot row."""
    return df.select(
        "row_no", "ticket_id", F.inline(rules.get_field_violations())
    ).select("row_no", "field", "ticket_id", "fault")


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field-level schema violation with its violation type."""
    return find_field_violations(read_table(spark, data_dir, "ticket_rows"))


def find_timing_violations(df: DataFrame) -> DataFrame:
    """Return the rows that violate a timing rule, with one flag per rule."""
    rule_flags = (
        rules.violates_timing_rule(rule).alias(rule) for rule in rules.TIMING_RULES
    )
    max_gap = F.greatest(
        *(
            seconds_between(time, lower_bound)
            for time, lower_bound in rules.TIMING_RULES.values()
        )
    )
    return df.filter(rules.violates_any_timing_rule()).select(
        "row_no", "ticket_id", *rule_flags, max_gap.alias("worst_seconds")
    )


def timing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with out-of-order timestamps, the rules they violate and the largest gap in seconds."""
    return find_timing_violations(read_table(spark, data_dir, "ticket_rows"))


def count_missing_by_field(df: DataFrame) -> DataFrame:
    """Count missing values per field, pre-aggregating rows by a bitmask of their missing fields."""
    bitmask_sql = " | ".join(
        f"if({rules.missing_sql(name)}, {1 << bit}L, 0L)"
        for bit, name in enumerate(FIELD_NAMES)
    )
    pattern_counts = df.groupBy(F.expr(bitmask_sql).alias("pattern")).agg(
        F.count("*").alias("rows")
    )
    # Add a zero-count pattern so that every field appears even when the table is empty.
    pattern_counts = pattern_counts.unionByName(
        df.sparkSession.sql("SELECT 0L AS pattern, 0L AS rows")
    )
    fields_sql = ", ".join(
        f"named_struct('field', '{name}', 'is_required', {FIELDS[name].required}, 'mask', {1 << bit}L)"
        for bit, name in enumerate(FIELD_NAMES)
    )
    missing_count_sql = "sum(if((pattern & mask) <> 0, rows, 0))"
    return (
        pattern_counts.selectExpr("*", f"inline(array({fields_sql}))")
        .groupBy("field", "is_required")
        .agg(
            F.expr(f"{missing_count_sql} AS missing_count"),
            F.expr(
                f"coalesce(try_divide({missing_count_sql}, sum(rows)), 0D) AS missing_share"
            ),
            F.expr("sum(if(pattern = mask, rows, 0)) AS sole_count"),
        )
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field, count the rows where it is missing and the rows where it is the only missing field."""
    return count_missing_by_field(read_table(spark, data_dir, "ticket_rows"))


def find_first_violations(df: DataFrame) -> DataFrame:
    """Return the first violations of each check by row number, scanning the wide table only once."""

    def get_field_if_violated(name: str) -> Column:
        rule_flags = [
            rules.violates_timing_rule(rule)
            for rule, pair in rules.TIMING_RULES.items()
            if name in pair
        ]
        return F.when(F.greatest(*rule_flags), name)

    fields_by_check = F.create_map(
        F.lit("schema"),
        rules.get_field_violations(sorted(FIELD_NAMES))["field"],
        F.lit("timing"),
        F.array_compact(F.array(*map(get_field_if_violated, sorted(TIME_FIELDS)))),
    )
    failed_checks = F.map_filter(
        fields_by_check, lambda _, fields: F.array_size(fields) > 0
    )
    violations = materialize(
        df.select("row_no", F.explode(failed_checks).alias("check_name", "fields"))
    )
    totals = violations.groupBy("check_name").agg(F.count("*").alias("flagged_total"))
    ranked = top_k(
        violations,
        ["check_name"],
        ["row_no"],
        max(MAX_SCHEMA_SAMPLES, MAX_TIMING_SAMPLES),
        "sample_no",
    )
    sample_limit = F.when(
        F.col("check_name") == "schema", MAX_SCHEMA_SAMPLES
    ).otherwise(MAX_TIMING_SAMPLES)
    samples = ranked.filter(F.col("sample_no") <= sample_limit).join(
        totals, "check_name"
    )
    return samples.select(
        "check_name", "sample_no", "row_no", "fields", "flagged_total"
    )


def violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five schema and three timing violations, with the total count for each check."""
    return find_first_violations(read_table(spark, data_dir, "ticket_rows"))


def compute_daily_quality(df: DataFrame) -> DataFrame:
    """Count violations per UTC creation date. Rows without a date are grouped under ``none``."""
    daily_metrics = (
        with_flags(df)
        .groupBy(utc_day("created_at").alias("created_day"))
        .agg(
            F.count("*").alias("rows_evaluated"),
            *(
                F.count_if(flag).alias(flag)
                for flag in ("invalid_schema", "invalid_timing", "missing_row")
            ),
            (F.count_if(~is_flagged()) / F.count("*")).alias("clean_share"),
        )
    )
    return daily_metrics.withColumn(
        "created_day", F.coalesce(F.col("created_day").cast("string"), F.lit("none"))
    )


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics by creation date to show when data quality issues began."""
    return compute_daily_quality(read_table(spark, data_dir, "ticket_rows"))
