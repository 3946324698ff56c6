"""Early stopping on validation loss."""

import math
from dataclasses import dataclass

MIN_IMPROVEMENT = 1e-6


@dataclass
class EarlyStopping:
    """Tracks the best step and signals a stop after ``patience`` consecutive steps without improvement."""

    patience: int
    best_loss: float = math.inf
    best_step: int = 0
    steps: int = 0

    def observe(self, loss: float) -> bool:
        """Record a step's loss and return whether it improves on the best so far."""
        self.steps += 1
        improved = self.steps == 1 or loss + MIN_IMPROVEMENT < self.best_loss
        if improved:
            self.best_loss, self.best_step = loss, self.steps
        return improved

    @property
    def exhausted(self) -> bool:
        return self.steps - self.best_step >= self.patience
