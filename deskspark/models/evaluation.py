"""Classification metrics for multiple models, computed from a table of ``true_label`` and ``predicted_label``.

``keys`` are the columns that identify a model. Only the first aggregation scans the predictions;
later steps work on counts aggregated by model and label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskspark.functions.numeric import safe_divide

METRICS = ("precision", "recall", "f1")
ROW_KINDS = LABEL, MACRO, WEIGHTED = "label", "macro avg", "weighted avg"


def count_label_pairs(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each (true label, predicted label) pair per model, dropping rows where either label is null."""
    valid_df = predictions.dropna(subset=["true_label", "predicted_label"])
    return valid_df.groupBy(*keys, "true_label", "predicted_label").agg(
        F.count("*").alias("pair_count")
    )


def compute_label_metrics(pair_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``support``, true positives (``right``), precision, recall and F1 for each true or predicted label."""
    unpivoted_df = pair_counts.selectExpr(
        *keys,
        """stack(2,
            true_label, pair_count, 0L, if(true_label = predicted_label, pair_count, 0L),
            predicted_label, 0L, pair_count, 0L
        ) AS (label, support, predicted, right)""",
    )
    totals_df = unpivoted_df.groupBy(*keys, "label").agg(
        *(F.sum(c).alias(c) for c in ("support", "predicted", "right"))
    )
    return totals_df.withColumns(
        {
            "precision": safe_divide("right", "predicted"),
            "recall": safe_divide("right", "support"),
            "f1": safe_divide(
                F.col("right") * 2, F.col("support") + F.col("predicted")
            ),
        }
    )


def compute_overall_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each model's number of ``scored`` predictions, ``accuracy`` and ``macro_f1``."""
    return (
        compute_label_metrics(count_label_pairs(predictions, keys), keys)
        .groupBy(*keys)
        .agg(
            F.sum("support").alias("scored"),
            (F.sum("right") / F.sum("support")).alias("accuracy"),
            F.avg("f1").alias("macro_f1"),
        )
    )


def build_classification_report(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build each model's report: one row per label, plus macro and support-weighted average rows."""
    metrics_df = compute_label_metrics(count_label_pairs(predictions, keys), keys)
    exploded_df = metrics_df.withColumn(
        "row_kind", F.explode(F.array(*map(F.lit, ROW_KINDS)))
    )
    weight = F.when(F.col("row_kind") == WEIGHTED, F.col("support")).otherwise(1)
    report_df = exploded_df.groupBy(
        *keys,
        "row_kind",
        F.when(F.col("row_kind") == LABEL, F.col("label")).alias("label"),
    ).agg(
        *(
            (F.sum(F.col(metric) * weight) / F.sum(weight)).alias(metric)
            for metric in METRICS
        ),
        F.sum("support").alias("support"),
        F.sum("right").alias("right"),
    )
    window = Window.partitionBy(*keys)
    return report_df.withColumn(
        "accuracy", F.sum("right").over(window) / F.sum("support").over(window)
    ).drop("right")


def build_report_documents(
    reports: DataFrame, keys: Sequence[str], model_name: Column
) -> DataFrame:
    """Reshape :func:`build_classification_report` output for JSON export.

    Returns one row per model with ``model_name``, ``per_label`` and ``overall``.
    """
    metrics_struct = F.struct(*METRICS, "support")

    def when_row_kind(kind: str, value: Column) -> Column:
        return F.when(F.col("row_kind") == kind, value)

    per_label = F.sort_array(
        F.collect_list(when_row_kind(LABEL, F.struct("label", metrics_struct)))
    )
    averages = (
        F.max(when_row_kind(kind, metrics_struct)).alias(kind)
        for kind in (MACRO, WEIGHTED)
    )
    return reports.groupBy(*keys).agg(
        F.max(model_name).alias("model_name"),
        F.map_from_entries(per_label).alias("per_label"),
        F.struct(F.max("accuracy").alias("accuracy"), *averages).alias("overall"),
    )


def build_confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each model's dense confusion matrix: one row per ordered label pair, with its share of the true label."""
    pair_counts_df = count_label_pairs(predictions, keys)
    labels_df = compute_label_metrics(pair_counts_df, keys)
    all_pairs_df = labels_df.selectExpr(*keys, "label AS true_label", "support").join(
        labels_df.selectExpr(*keys, "label AS predicted_label"), list(keys)
    )
    join_keys = [*keys, "true_label", "predicted_label"]
    matrix_df = all_pairs_df.join(pair_counts_df, join_keys, "left").fillna(
        {"pair_count": 0}
    )
    return matrix_df.select(
        *join_keys,
        "pair_count",
        safe_divide("pair_count", "support").alias("true_share"),
    )
