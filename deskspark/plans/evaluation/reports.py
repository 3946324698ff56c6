"""Evaluation reports for the predictions served by each recorded model run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskspark.functions.literals import literal_array
from deskspark.models import evaluation
from deskspark.operators.staging import materialize
from deskspark.sources.lake import Lake
from deskspark.sources.tables import read_table, read_tables


def build_run_reports(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Build each run's classification report, numbered in display order: its classes, other labels, the two averages."""
    reports = evaluation.build_classification_report(predictions, ["run_id"])
    joined_df = reports.join(
        runs.select("run_id", "model_name", "class_names"), "run_id", "left"
    )
    class_position = F.nullif(F.array_position("class_names", F.col("label")), F.lit(0))
    section_order = F.array_position(
        literal_array(evaluation.ROW_KINDS, "string"), F.col("row_kind")
    )
    window = Window.partitionBy("run_id").orderBy(
        section_order, class_position.asc_nulls_last(), "label"
    )
    return joined_df.select(
        "run_id",
        F.row_number().over(window).alias("row_order"),
        *reports.columns[1:],
        "model_name"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and label, and write each run's report as JSON."""
    predictions, runs = read_tables(spark, data_dir, "predictions", "model_runs")
    reports = materialize(build_run_reports(predictions, runs))
    documents = evaluation.build_report_documents(
        reports, ["run_id"], F.col("model_name")
    )
    path = Lake.over_tables(spark, data_dir).path("reports/classification")
    documents.write.partitionBy("run_id").json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return reports.drop("model_name")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each run, including label pairs with a zero count."""
    return evaluation.build_confusion_matrix(
        read_table(spark, data_dir, "predictions"), ["run_id"]
    )


def rank_runs(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank runs by macro F1 within each target. Ties go to the later run, and unscored runs have a null rank."""
    run_metrics = runs.join(
        evaluation.compute_overall_metrics(predictions, ["run_id"]), "run_id", "left"
    )
    window = Window.partitionBy("target_field").orderBy(
        F.round("macro_f1", 9).desc(), F.desc("started_at"), "run_id"
    )
    rank = F.when(F.col("macro_f1").isNotNull(), F.row_number().over(window))
    return run_metrics.fillna({"scored": 0}).select(
        "run_id",
        "model_name",
        "target_field",
        "scored",
        "accuracy",
        "macro_f1",
        rank.alias("target_rank"),
    )


def build_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the recorded runs of each target, to pick the model to serve."""
    return rank_runs(*read_tables(spark, data_dir, "predictions", "model_runs"))
