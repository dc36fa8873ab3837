"""Calibrate a model's raw scores to probabilities using a histogram of all held-out scores."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from tillwatch.llm.fitting import minimize, sigmoid

_BINS = 10_000


@dataclass(frozen=True)
class ScoreHistogram:
    """The score, example count and positive count of each non-empty bin, in ascending score order."""

    scores: np.ndarray
    examples: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame, low: float, high: float) -> "ScoreHistogram":
        """Build a histogram from ``score`` and ``label`` columns, clipping scores to ``[low, high]``."""
        bin_width = (high - low) / _BINS
        clipped = least(greatest("score", lit(low)), lit(high))
        bins = scored.groupBy(F.round(clipped / bin_width) * bin_width).agg(
            count("*"), F.sum("label")
        )
        return cls(*np.array(sorted(bins.collect()), float).reshape(-1, 3).T)

    def isotonic(self) -> tuple[np.ndarray, np.ndarray]:
        """Return isotonic regression knots (pool adjacent violators), or the identity mapping if empty."""
        pools: list[np.ndarray] = []
        for pool in np.column_stack(
            [self.scores * self.examples, self.positives, self.examples]
        ):
            while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
                pool = pool + pools.pop()
            pools.append(pool)
        if not pools:
            return np.array([0.0, 1.0]), np.array([0.0, 1.0])
        score_sums, positives, examples = np.transpose(pools)
        return score_sums / examples, positives / examples

    def logistic(self) -> tuple[float, float]:
        """Fit Platt scaling and return the slope and intercept of the log-odds, or zeros if empty.

        Smoothed targets keep both finite when the scores perfectly separate the classes.
        """
        negatives = self.examples - self.positives
        positive_total = self.positives.sum()
        negative_total = negatives.sum()
        targets = self.positives * (positive_total + 1) / (positive_total + 2)
        targets += negatives / (negative_total + 2)
        design_matrix = np.column_stack([self.scores, np.ones_like(self.scores)])
        l2_reg, scale = 1e-3, max(self.examples.sum(), 1)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = design_matrix @ params
            loss = self.examples @ np.logaddexp(log_odds, 0) - targets @ log_odds
            gradient = (self.examples * sigmoid(log_odds) - targets) @ design_matrix
            return (loss + l2_reg * params @ params / 2) / scale, (
                gradient + l2_reg * params
            ) / scale

        slope, intercept = minimize(objective, np.zeros(2))
        return float(slope), float(intercept)
