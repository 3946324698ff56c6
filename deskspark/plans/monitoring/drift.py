"""Feature drift and model accuracy drift relative to the training data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskspark.functions.literals import literal_array, literal_list
from deskspark.functions.numeric import is_finite
from deskspark.functions.times import utc_day, utc_week
from deskspark.operators.ranking import compute_running_totals
from deskspark.operators.versions import deduplicate_changes
from deskspark.schema import ALL_FEATURES, CODED_FIELDS, FIELDS
from deskspark.sources.tables import read_table, create_local_df

SHARE_FLOOR = 0.0001
MIN_SCORED_PREDICTIONS = 20
MAX_ACCURACY_DROP = 0.1


def compute_psi(df: DataFrame, fields: Sequence[str] = CODED_FIELDS) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each coded field, with the first month as the baseline.

    Each valid value has its own bucket. Null and invalid values go into bucket 0.
    """
    buckets_sql = ", ".join(
        f"'{name}', coalesce(array_position(array({literal_list(FIELDS[name].domain)}), {name}), 0)"
        for name in fields
    )
    bucketed = df.filter(F.col("created_at").isNotNull()).select(
        F.trunc(utc_day("created_at"), "month").alias("month"),
        F.expr(f"stack({len(fields)}, {buckets_sql}) AS (field, bucket)"),
    )
    monthly = (
        bucketed.groupBy("field", "month", "bucket")
        .count()
        .groupBy("field", "month")
        .agg(
            F.sum("count").alias("volume"),
            F.expr("map_from_entries(collect_list((bucket, count))) AS counts"),
        )
        .withColumn(
            "shares",
            F.expr("transform_values(counts, (bucket, count) -> count / volume)"),
        )
    )
    by_month = Window.partitionBy("field").orderBy("month")
    with_baseline = monthly.withColumns(
        {
            "baseline": F.first("shares").over(by_month),
            "age": F.row_number().over(by_month),
        }
    )
    actual, expected = (
        f"greatest({share}, {SHARE_FLOOR}D)" for share in ("current", "first")
    )
    term_sql = f"({actual} - {expected}) * ln({actual} / {expected})"
    terms_sql = f"map_values(map_zip_with(shares, baseline, (bucket, current, first) -> {term_sql}))"
    return with_baseline.filter("age > 1").selectExpr(
        "left(CAST(month AS string), 7) AS created_month",
        "field",
        "volume",
        "coalesce(shares[0L], 0D) AS other_share",
        f"aggregate(sort_array({terms_sql}), 0D, (sum, term) -> sum + term) AS psi",
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each categorical feature and target."""
    return compute_psi(read_table(spark, data_dir, "ticket_rows"))


def compute_ks_distance(
    baseline: DataFrame,
    incoming: DataFrame,
    fields: Sequence[str] = ALL_FEATURES.numerics,
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance of each numeric field, using only finite values."""
    samples = {"baseline": baseline, "incoming": incoming}

    def unpivot_sample(side: str) -> DataFrame:
        casts_sql = ", ".join(f"CAST({name} AS double)" for name in fields)
        return samples[side].selectExpr(
            f"'{side}' AS side", f"posexplode(array({casts_sql})) AS (field_no, value)"
        )

    finite = (
        unpivot_sample("baseline")
        .unionByName(unpivot_sample("incoming"))
        .filter(is_finite(F.col("value")))
    )
    counts = finite.groupBy("field_no", "value").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in samples)
    )
    running_totals = compute_running_totals(
        counts, ["field_no", "value"], list(samples), ["field_no"]
    )

    # Running totals do not reset between fields, so each field is offset by the previous field's final total.
    final_totals = {
        row.field_no: row[1:]
        for row in running_totals.groupBy("field_no").max(*samples).collect()
    }
    boundaries = np.maximum.accumulate(
        [
            (0, 0),
            *(final_totals.get(field_no, (0, 0)) for field_no in range(len(fields))),
        ]
    )
    offsets = boundaries[:-1]
    sizes = np.diff(boundaries, axis=0)

    def compute_ecdf(index: int, side: str) -> Column:
        offset, size = (
            F.get(literal_array(arr[:, index].tolist(), "bigint"), "field_no")
            for arr in (offsets, sizes)
        )
        return F.try_divide(F.col(side) - offset, size)

    distances = running_totals.groupBy("field_no").agg(
        F.max(F.abs(compute_ecdf(0, "baseline") - compute_ecdf(1, "incoming"))).alias(
            "distance"
        )
    )
    field_counts = create_local_df(
        baseline.sparkSession,
        [
            (field_no, name, *sizes[field_no].tolist())
            for field_no, name in enumerate(fields)
        ],
        "field_no int, field string, baseline_count bigint, incoming_count bigint",
    )
    return field_counts.join(distances, "field_no", "left").drop("field_no")


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between the snapshot and the incoming changes."""
    incoming = deduplicate_changes(read_table(spark, data_dir, "ticket_changes"))
    return compute_ks_distance(read_table(spark, data_dir, "ticket_rows"), incoming)


def compute_weekly_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute each run's weekly accuracy and compare it with its cumulative accuracy over all prior weeks."""
    is_correct = F.col("true_label") == F.col("predicted_label")
    weekly = predictions.groupBy(
        "run_id", utc_week("predicted_at").alias("week_start")
    ).agg(
        F.count("*").alias("served"),
        F.count(is_correct).alias("scored"),
        F.count_if(is_correct).alias("right"),
        F.avg(F.when(F.col("confidence").between(0, 1), F.col("confidence"))).alias(
            "mean_confidence"
        ),
    )
    prior_weeks = (
        Window.partitionBy("run_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    metrics = weekly.select(
        "run_id",
        "week_start",
        "served",
        "scored",
        F.try_divide("right", "scored").alias("accuracy"),
        F.try_divide(
            F.sum("right").over(prior_weeks), F.sum("scored").over(prior_weeks)
        ).alias("earlier_accuracy"),
        "mean_confidence",
    )
    exceeds_max_drop = (
        F.round(F.col("earlier_accuracy") - F.col("accuracy"), 6) > MAX_ACCURACY_DROP
    )
    return metrics.withColumn(
        "degraded",
        F.coalesce(
            (F.col("scored") >= MIN_SCORED_PREDICTIONS) & exceeds_max_drop, F.lit(False)
        ),
    )


def weekly_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each serving model's weekly accuracy and flag weeks well below its historical accuracy."""
    return compute_weekly_accuracy(read_table(spark, data_dir, "predictions"))
