"""Isolation Forest hyperparameters and contamination rate validation."""

from dataclasses import dataclass

DEFAULT_CONTAMINATION = 0.01
MAX_CONTAMINATION = 0.5

# Caps a forest at about 50 MB regardless of input size, so it can be serialized with every task.
MAX_SAMPLED_ROWS = 2**20


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: number of trees, sample size per tree, and random seed."""

    trees: int = 100
    sample_size: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 1:
            raise ValueError("trees and sample_size must be positive")
        if self.trees * self.sample_size > MAX_SAMPLED_ROWS:
            raise ValueError(f"trees * sample_size must be at most {MAX_SAMPLED_ROWS}")
        if not 0 <= self.seed < 2**62:
            raise ValueError("seed must be at least 0 and below 2^62")


DEFAULT_FOREST = ForestSettings()


def validate_contamination(contamination: float) -> float:
    """Return `contamination` (the fraction of rows to flag), or raise ValueError if out of range."""
    if not 0 < contamination <= MAX_CONTAMINATION:
        raise ValueError(
            f"contamination must be above 0 and at most {MAX_CONTAMINATION}, not {contamination}"
        )
    return contamination
