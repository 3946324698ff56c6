"""Typed, immutable settings, overridable with ``DESKSPARK__<SECTION>__<NAME>`` environment variables."""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Self

ENV_PREFIX = "DESKSPARK__"
MAX_TUNING_SAMPLE = 100_000


def require_positive_int(name: str, value: object) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{name} must be a positive integer, not {value!r}")


@dataclass(frozen=True)
class DataSettings:
    """Storage paths of the data lake layers, relative to ``root`` unless they are absolute or URIs.

    If ``root`` is empty, each run writes to a new folder under ``spark.checkpoint.dir``.
    """

    root: str = ""
    raw: str = "raw/desk.json"
    bronze: str = "bronze/desk.parquet"
    offline: str = "offline/desk.parquet"
    changes: str = "raw/changes.parquet"
    feedback: str = "raw/feedback.parquet"
    merged: str = "offline/merged"
    labels: str = "labels/merged.parquet"
    online: str = "online/desk.parquet"
    cleaned: str = "cleaned/desk.parquet"
    quarantine: str = "quarantine/desk.parquet"
    ledger: str = "ledger/files.parquet"
    unreadable_files: str = "quarantine/files.parquet"
    online_store: str = "store/desk"
    vector_store: str = "store/vectors"
    metrics: str = "offline/metrics.json"
    quality_report: str = "offline/quality_report.json"
    audit_log: str = "audit/events.parquet"
    models: str = "models"
    training_input: str = "online/desk.parquet"
    online_size: int = 10_000
    environment: str = "production"

    def __post_init__(self) -> None:
        require_positive_int("online_size", self.online_size)


@dataclass(frozen=True)
class SplitSettings:
    """Train and validation fractions for the chronological split. The remainder is the test set."""

    time_column: str = "created_at"
    train: float = 0.7
    validation: float = 0.15

    def __post_init__(self) -> None:
        if min(self.train, self.validation) <= 0 or self.train + self.validation >= 1:
            raise ValueError(
                "The train and validation shares must be positive and leave room for a test set"
            )


@dataclass(frozen=True)
class TextSettings:
    """TF-IDF settings. The vocabulary is the ``max_terms`` most frequent n-grams of up to ``max_words`` words."""

    max_terms: int = 200
    max_words: int = 3
    min_documents: int = 2
    sublinear: bool = True


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting settings. Each round adds one tree per class; early stopping requires a validation set."""

    rounds: int = 1000
    depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.9
    column_share: float = 0.9
    l2: float = 1.0
    patience: int = 10
    bins: int = 32
    overlap: bool = True
    seed: int = 42

    def __post_init__(self) -> None:
        for name in ("rounds", "depth", "patience"):
            require_positive_int(name, getattr(self, name))
        if not 2 <= self.bins <= 250:
            raise ValueError("bins must lie between 2 and 250")

    def shaped_after(self, round_index: int) -> int:
        """Return how many completed rounds contribute to the gradients used to choose this round's splits."""
        return max(round_index - self.depth, 0) if self.overlap else round_index


@dataclass(frozen=True)
class TuningSettings:
    """Cross-validated search over boosting hyperparameters, on a sample of the training set.

    ``recurring`` enables tuning for the recurring training job; other jobs tune only if ``before_training`` is set.
    """

    recurring: bool = True
    before_training: bool = False
    sample_size: int = 5000
    folds: int = 3
    seed: int = 42
    rounds: tuple[int, ...] = (500, 1000)
    depth: tuple[int, ...] = (4, 6, 8)
    learning_rate: tuple[float, ...] = (0.05, 0.1)
    row_share: tuple[float, ...] = (0.8, 0.9, 1.0)
    column_share: tuple[float, ...] = (0.7, 0.9)
    l2: tuple[float, ...] = (0.5, 1.0)
    trials: int = 20
    trials_per_wave: int = 5

    def __post_init__(self) -> None:
        for name in ("sample_size", "trials", "trials_per_wave"):
            require_positive_int(name, getattr(self, name))
        if self.sample_size > MAX_TUNING_SAMPLE:
            raise ValueError(
                f"The tuning sample is sent to every executor, and may have {MAX_TUNING_SAMPLE} rows at most"
            )
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds")


@dataclass(frozen=True)
class NetworkSettings:
    """Feed-forward ReLU network settings. The learning rate (``step_size``) is multiplied by ``decay`` each epoch.

    Up to ``shards`` model replicas train in parallel for about ``local_steps`` batches each and are then averaged.
    """

    hidden: tuple[int, ...] = (128,)
    dropout: float = 0.1
    batch_size: int = 1024
    step_size: float = 0.01
    decay: float = 1.0
    epochs: int = 100
    patience: int = 5
    shards: int = 32
    local_steps: int = 8
    seed: int = 42

    def step_at(self, epoch: int) -> float:
        return self.step_size * self.decay**epoch


@dataclass(frozen=True)
class ServingSettings:
    """Training length for models fitted on all labelled rows, which leaves no validation set for early stopping."""

    rounds: int = 50
    epochs: int = 15


@dataclass(frozen=True)
class RetrievalSettings:
    """Outside models: each is a folder with ``model.onnx`` and ``tokenizer.json``, or a name in ``text_models``.

    With an empty ``generator``, drafts quote their evidence.
    """

    sentence_encoder: str = "sentence_encoder"
    encoder_window: int = 256
    generator: str = "draft_generator"
    draft_tokens: int = 64
    end_token: int = 2


@dataclass(frozen=True)
class Settings:
    """All settings, grouped by section."""

    data: DataSettings = DataSettings()
    split: SplitSettings = SplitSettings()
    text: TextSettings = TextSettings()
    boosting: BoostingSettings = BoostingSettings()
    tuning: TuningSettings = TuningSettings()
    network: NetworkSettings = NetworkSettings()
    serving: ServingSettings = ServingSettings()
    retrieval: RetrievalSettings = RetrievalSettings()

    @classmethod
    def from_env(cls, environ: Mapping[str, str] = os.environ) -> Self:
        """Build settings from the defaults and environment overrides such as ``DESKSPARK__DATA__ONLINE_SIZE=500``.

        String values are used as is; numbers, booleans and lists are parsed as JSON.
        """
        defaults = cls()
        overrides: dict[str, dict] = {section.name: {} for section in fields(cls)}
        for env_var, raw_value in environ.items():
            if not env_var.startswith(ENV_PREFIX):
                continue
            section, _, name = env_var.removeprefix(ENV_PREFIX).lower().partition("__")
            if section not in overrides or name not in vars(getattr(defaults, section)):
                raise ValueError(f"{env_var} names no setting")
            default = getattr(getattr(defaults, section), name)
            overrides[section][name] = (
                raw_value
                if isinstance(default, str)
                else _parse_env_value(env_var, raw_value)
            )
        return cls(
            **{
                name: replace(getattr(defaults, name), **values)
                for name, values in overrides.items()
            }
        )

    def with_data(self, **changes: object) -> Self:
        return replace(self, data=replace(self.data, **changes))


def _parse_env_value(env_var: str, raw_value: str) -> object:
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError as error:
        raise ValueError(
            f"{env_var} must hold a number, true, false or a list, not {raw_value!r}"
        ) from error
    return tuple(value) if isinstance(value, list) else value
