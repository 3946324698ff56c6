"""Tests for model training on small synthetic problems with known solutions."""

from dataclasses import replace

import numpy as np
import pytest
from deskspark.models.stopping import EarlyStopping
from deskspark.settings import BoostingSettings, NetworkSettings
from tests.support import column

WIDTH = 5
BOOSTING = BoostingSettings(rounds=30, depth=3, learning_rate=0.4, patience=4)
NETWORK = NetworkSettings(hidden=(32,), batch_size=64, epochs=25)


def make_sparse_points(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        (rng.normal(size=(count, WIDTH)) * (rng.random((count, WIDTH)) < 0.8))
        .round(2)
        .astype(np.float32)
    )


def test_early_stopping_resets_patience_only_on_significant_improvement():
    early_stopping = EarlyStopping(patience=2)
    assert [early_stopping.observe(loss) for loss in (1.0, 1.1, 0.5, 0.4999999)] == [
        True,
        False,
        True,
        False,
    ]
    assert not early_stopping.exhausted
    early_stopping.observe(0.6)
    assert early_stopping.exhausted and early_stopping.best_step == 3
