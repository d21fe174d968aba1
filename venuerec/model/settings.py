"""Model training hyperparameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for explicit-feedback ALS without mean or bias terms. Training is deterministic per seed."""

    rank: int = 5
    iterations: int = 10
    regularization: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not self.regularization > 0:
            raise ValueError("rank, iterations and regularization must all be positive")
