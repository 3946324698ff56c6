"""An MLlib random forest baseline for the boosted and neural classifiers, trained on the same features."""

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.features.encoder import with_feature_vectors
from deskspark.functions.literals import literal_array
from deskspark.models.classifier import TrainingData
from deskspark.models.registry import generate_run_name
from deskspark.plans.training.classifiers import snapshot_trainer
from deskspark.sources.lake import write_document

_MAX_TASK_CELLS = 25_000_000


def fit_forest(
    data: TrainingData, num_trees: int = 40, max_depth: int = 12, seed: int = 42
) -> RandomForestClassificationModel:
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    return estimator.fit(
        with_feature_vectors(_limit_partition_size(data), data.encoder.width)
    )


def _limit_partition_size(data: TrainingData) -> DataFrame:
    """Repartition the training data to limit memory use per task.

    MLlib caches every feature of every row, which takes far more space than the sparse files that size input splits.
    """
    df = data.training
    min_partitions = math.ceil(
        data.training_size * data.encoder.width / _MAX_TASK_CELLS
    )
    if min_partitions <= 1:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        math.ceil(min_partitions / cores) * cores, "row_no"
    ).sortWithinPartitions("row_no")


def predict_with_forest(
    model: RandomForestClassificationModel, data: TrainingData
) -> DataFrame:
    """Return the random forest's predictions for the validation set."""
    return model.transform(
        with_feature_vectors(data.validation, data.encoder.width)
    ).select(
        "row_no",
        "true_label",
        F.get(
            literal_array(data.labels, "string"), F.col("prediction").cast("int")
        ).alias("predicted_label"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def train_category_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a baseline random forest category classifier, and return its validation predictions."""
    trainer = snapshot_trainer(spark, data_dir)
    data = trainer.development_data("category")
    model = fit_forest(data)
    run_dir = trainer.registry.folder("category_forest", generate_run_name())
    model.save(f"{run_dir}/model")
    data.encoder.save(spark, f"{run_dir}/encoder")
    write_document(spark, {"labels": data.labels}, f"{run_dir}/labels.json")
    return predict_with_forest(model, data)
