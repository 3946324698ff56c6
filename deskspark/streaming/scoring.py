"""Streaming jobs that score incoming cases for triage and join predictions with subsequent feedback."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.rules import is_valid
from deskspark.functions.times import MICROS_PER_HOUR, micros_between, seconds_between
from deskspark.models.classifier import Classifier
from deskspark.operators.versions import deduplicate_changes
from deskspark.plans.training.classifiers import Trainer, snapshot_trainer
from deskspark.schema import TRIAGE_FEATURES
from deskspark.sources import files
from deskspark.sources.lake import Lake
from deskspark.sources.tables import read_table, create_local_df, stream_table
from deskspark.streaming.job import StreamJob

TRIAGE_EXPERIMENT = "category_triage"
FEEDBACK_MICROS = 168 * MICROS_PER_HOUR


def _append_job(lake: Lake, name: str, stream_df: DataFrame) -> StreamJob:
    """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
    spark = lake.spark
    path = lake.path(f"predictions/{name}")

    def read_output() -> DataFrame:
        if not files.exists(spark, path):
            return create_local_df(spark, [], stream_df.schema)
        return spark.read.schema(stream_df.schema).parquet(path)

    return StreamJob(
        lake,
        name,
        stream_df.writeStream.format("parquet").option("path", path),
        read_output,
    )


def train_triage_model(trainer: Trainer) -> str:
    """Train and save a neural category classifier on features available at case creation; return the run name."""
    dataset = trainer.encode(
        trainer.split.rows.filter(is_valid("category")), "category", TRIAGE_FEATURES
    )
    settings = replace(trainer.settings.network, epochs=trainer.settings.serving.epochs)
    return trainer.registry.save(TRIAGE_EXPERIMENT, dataset.fit(settings))


def triage_job(lake: Lake, changes: DataFrame, classifier: Classifier) -> StreamJob:
    """Append one prediction per change. Deduplication runs after scoring, when the rows are narrow."""
    scored = classifier.predict(changes, "change_id", "ticket_id").drop(
        "logits", "probabilities"
    )
    return _append_job(lake, "triage", deduplicate_changes(scored))


def stream_triage_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a triage model on the snapshot, load it from the registry and score the change stream."""
    trainer = snapshot_trainer(spark, data_dir)
    classifier = trainer.registry.load(TRIAGE_EXPERIMENT, train_triage_model(trainer))
    return triage_job(
        trainer.lake, stream_table(spark, data_dir, "ticket_changes"), classifier
    ).catch_up()


def outcome_job(
    lake: Lake,
    predictions: DataFrame,
    feedback: DataFrame,
    runs: DataFrame,
    salts: int = 8,
) -> StreamJob:
    """Join predictions with feedback on the same ticket and target given up to a week later, and append the matches.

    The join key includes a weekly time bucket. Feedback is assigned to its own week and the previous one, so only
    rows close in time are compared. To reduce skew from hot tickets, predictions are salted across ``salts`` keys
    and feedback is replicated to each of them. ``salts`` must not change once the job has started.
    """

    def week_bucket(time_col: str) -> Column:
        return F.floor(F.unix_seconds(time_col) / (FEEDBACK_MICROS // 1_000_000))

    keyed_predictions = predictions.join(
        runs.select("run_id", "target_field"), "run_id"
    ).withColumn("week", week_bucket("predicted_at"))
    valid_feedback = feedback.dropna(
        subset=["ticket_id", "target_field", "label"]
    ).drop("agent_id")
    candidate_weeks = F.explode(
        F.array(week_bucket("given_at") - 1, week_bucket("given_at"))
    )
    keyed_feedback = valid_feedback.dropDuplicates(["feedback_id"]).withColumn(
        "week", candidate_weeks
    )
    keyed_predictions = keyed_predictions.withColumn(
        "salt", F.pmod(F.hash("prediction_id"), F.lit(salts))
    )
    keyed_feedback = keyed_feedback.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    outcomes = (
        keyed_predictions.join(
            keyed_feedback, ["ticket_id", "target_field", "week", "salt"]
        )
        .filter(micros_between("predicted_at", "given_at").between(0, FEEDBACK_MICROS))
        .select(
            "prediction_id",
            "feedback_id",
            "run_id",
            seconds_between("predicted_at", "given_at").alias("delay_seconds"),
            F.col("label").eqNullSafe(F.col("predicted_label")).alias("agrees"),
        )
    )
    return _append_job(lake, "outcomes", outcomes)


def stream_prediction_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction and agent feedback streams and return the outcomes for each model run."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("predictions", "agent_feedback")
    )
    runs = read_table(spark, data_dir, "model_runs")
    return outcome_job(Lake.over_tables(spark, data_dir), *streams, runs).catch_up()
