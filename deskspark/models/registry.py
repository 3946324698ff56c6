"""Model registry that stores models by experiment and run, and tracks which run is used for serving.

A run directory contains ``encoder/``, ``model.json``, any artifacts, and ``run.json`` with the parameters and
scores. ``run.json`` is written last, so its presence marks the run as complete.
"""

import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from deskspark.features.encoder import FeatureEncoder
from deskspark.session import run_concurrently
from deskspark.settings import BoostingSettings, NetworkSettings
from deskspark.sources import files
from deskspark.sources.batched import SnapshotTable
from deskspark.sources.lake import read_document, write_document
from deskspark.sources.tables import create_local_df

RUN_SCHEMA = (
    "experiment string, run string, saved_at timestamp, target string, labels array<string>, model string, "
    "parameters map<string, string>, scores map<string, double>, history array<map<string, double>>"
)
_ENCODER_CLASSES = {cls.__name__: cls for cls in (FeatureEncoder,)}
_MODELS = {}


class ModelNotFoundError(LookupError):
    """Raised when no trained model exists at the requested location."""


def generate_run_name() -> str:
    """Generate a unique run name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
