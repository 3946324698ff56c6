"""Decoding and evaluation of the logits that neural network runs logged after each epoch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.numeric import all_finite, argmax, shifted_exp_sum
from deskspark.models.stopping import MIN_IMPROVEMENT
from deskspark.settings import Settings
from deskspark.sources.tables import read_table, read_tables


def decode_logits(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each output's predicted class, label and softmax probability, or nulls if its logits are invalid."""
    cleaned_df = outputs.withColumn(
        "logits", F.when(all_finite("logits"), F.col("logits"))
    )
    decoded_df = cleaned_df.select(
        "output_id",
        "run_id",
        argmax("logits").alias("predicted_code"),
        (1 / shifted_exp_sum("logits")).alias("probability"),
    )
    joined_df = decoded_df.join(runs.select("run_id", "class_names"), "run_id", "left")
    label = F.get("class_names", "predicted_code").alias("predicted_label")
    return joined_df.select("output_id", "predicted_code", label, "probability")


def decode_logged_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged network outputs into predicted classes, label names and probabilities."""
    return decode_logits(*read_tables(spark, data_dir, "epoch_logits", "model_runs"))


def compute_validation_curve(outputs: DataFrame) -> DataFrame:
    """Compute cross-entropy loss and accuracy per run and epoch, skipping outputs with invalid logits or labels."""
    true_class_logit = F.get("logits", "label_code")
    loss = F.log(shifted_exp_sum("logits")) + (F.array_max("logits") - true_class_logit)
    return (
        outputs.filter(all_finite("logits") & true_class_logit.isNotNull())
        .groupBy("run_id", "epoch")
        .agg(
            F.count("*").alias("examples"),
            F.avg(loss).alias("val_loss"),
            F.avg((argmax("logits") == F.col("label_code")).cast("double")).alias(
                "val_accuracy"
            ),
        )
    )


def with_early_stopping(curve: DataFrame, patience: int) -> DataFrame:
    """Flag the epochs that would have run under early stopping (``reached``) and the best epoch (``kept``).

    Improvement is measured against the last improving epoch, so each run's curve is aggregated in epoch order.
    """
    early_stopping_sql = f"""aggregate(
        epochs,
        named_struct('loss', double(NULL), 'kept', int(NULL), 'last', int(NULL), 'idle', 0),
        (state, e) -> CASE
            WHEN state.idle >= {patience} THEN state
            WHEN state.kept IS NULL OR e.val_loss + {MIN_IMPROVEMENT}D < state.loss
            THEN named_struct('loss', e.val_loss, 'kept', e.epoch, 'last', e.epoch, 'idle', 0)
            ELSE named_struct('loss', state.loss, 'kept', state.kept, 'last', e.epoch, 'idle', state.idle + 1)
        END
    )"""
    epoch_cols = ["epoch", "examples", "val_loss", "val_accuracy"]
    runs = curve.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct(*epoch_cols))).alias("epochs")
    )
    epochs_df = runs.withColumn("walk", F.expr(early_stopping_sql)).selectExpr(
        "run_id", "walk", "inline(epochs)"
    )
    return epochs_df.selectExpr(
        "run_id",
        *epoch_cols,
        "epoch <= walk.last AS reached",
        "epoch = walk.kept AS kept",
    )


def epoch_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation loss and accuracy per epoch, with each run's early stopping point and best epoch."""
    curve = compute_validation_curve(read_table(spark, data_dir, "epoch_logits"))
    return with_early_stopping(curve, Settings.from_env().network.patience)
