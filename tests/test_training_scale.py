"""Tests for driver result size and per-task memory use during training, using synthetic data."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from deskspark.features.tfidf import Vocabulary
from deskspark.settings import TextSettings

NUM_FEATURES = 40
FEATURE_MATRIX = (
    np.random.default_rng(0)
    .normal(size=(1200, NUM_FEATURES))
    .round(2)
    .astype(np.float32)
)
LABELS = FEATURE_MATRIX[:, :3].argmax(axis=1)


@pytest.fixture
def received(spark, monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each result that Python tasks send to the driver."""
    result_sizes = []
    for target_class, method_name in (
        (RDD, "collect"),
        (type(spark.sparkContext), "runJob"),
    ):

        def record_result_size(*args, action=getattr(target_class, method_name)):
            result_sizes.append(len(pickle.dumps(result := action(*args))))
            return result

        monkeypatch.setattr(target_class, method_name, record_result_size)
    return result_sizes


@pytest.fixture
def small_driver(spark):
    """Fail any stage whose tasks send more than 1 MB of results to the driver."""
    conf = spark.sparkContext._conf
    key = "spark.driver.maxResultSize"
    original_limit = conf.get(key, "1g")
    conf.set(key, "1m")
    yield
    conf.set(key, original_limit)


def test_vocabulary_fit_stays_within_max_result_size_with_many_partitions(
    spark, set_conf, small_driver
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 40)
    documents_df = spark.range(160_000).selectExpr(
        "array('printer', concat('order', id div 2)) AS words"
    )
    terms = Vocabulary.fit(documents_df, TextSettings(max_terms=50)).terms
    tied_words = sorted(f"order{i}" for i in range(80_000))[:49]
    counts = [(term.term, term.total_count, term.doc_count) for term in terms]
    assert counts == [
        *((word, 2, 2) for word in tied_words),
        ("printer", 160_000, 160_000),
    ]
