"""Lightweight models shared by the filters: a weak-supervision label model and a sparse linear scorer."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rollwright.llm.arrays import flatten_list_array, sizes_to_segment_ids

# Prior on each labeller's accuracy, and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 5.0


def votes_expr(labellers: Mapping[str, tuple[str, str]]) -> str:
    """Build a SQL expression for the array of votes. Each labeller is a (positive, negative) pair of conditions."""
    votes = (
        f"CASE WHEN {negative} THEN -1 WHEN {positive} THEN 1 ELSE 0 END"
        for positive, negative in labellers.values()
    )
    return f"array({', '.join(votes)})"


@dataclass(frozen=True)
class LabelModel:
    """Accuracy model for labellers that vote 1, -1 or 0 (abstain), fitted without ground-truth labels.

    ``right[y, j]`` is the probability that labeller j votes correctly on class y (Dawid and Skene, 1979). ``share`` is
    the positive class prior among rows with a vote. Abstentions are uninformative, and rows without votes are negative.
    """

    share: float
    right: np.ndarray

    @classmethod
    def from_votes(cls, df: DataFrame, n_labellers: int, by_class: bool) -> LabelModel:
        """Fit on the full ``votes`` column. Only distinct patterns are collected, at most 3 ** n_labellers."""
        pattern_counts = df.groupBy("votes").count().toArrow()
        patterns = flatten_list_array(pattern_counts["votes"])[0].reshape(
            -1, n_labellers
        )
        order = np.lexsort(patterns.T)
        return cls.fit(
            patterns[order], pattern_counts["count"].to_numpy()[order], by_class
        )

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        by_class: bool,
        iterations: int = 200,
    ) -> LabelModel:
        """Run expectation-maximisation on distinct vote patterns and their counts, initialised by majority vote.

        ``by_class`` requires labellers that vote often and for both classes. Otherwise each labeller has one accuracy
        and the class prior is uniform, since sparse one-sided votes cannot identify more parameters.
        """
        counts = counts * patterns.any(axis=1)
        posterior = sigmoid(2.0 * patterns.sum(axis=1))
        for _ in range(iterations):
            mass = np.stack([1 - posterior, posterior]) * counts
            n_correct = np.stack([mass[0] @ (patterns < 0), mass[1] @ (patterns > 0)])
            n_votes = mass @ (patterns != 0)
            class_prior = (mass[1].sum() + 1) / (counts.sum() + 2)
            if not by_class:
                n_correct = n_correct + n_correct[::-1]
                n_votes = n_votes + n_votes[::-1]
                class_prior = 0.5
            model = cls(
                class_prior,
                (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (n_votes + _PRIOR_VOTES),
            )
            posterior = model.posterior(patterns)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of votes."""
        neg_weights, pos_weights = np.log(self.right / (1 - self.right[::-1]))
        log_odds = (
            np.log(self.share / (1 - self.share))
            + (votes > 0) @ pos_weights
            - (votes < 0) @ neg_weights
        )
        return sigmoid(log_odds) * votes.any(axis=1)

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labeller's votes."""
        return np.array([1 - self.share, self.share]) @ self.right


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows of hashed features: flat feature indices (``slots``) and ``values``, with per-row ``sizes``."""

    slots: np.ndarray
    values: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class LinearScorer:
    """Logistic regression on hashed features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        n_features: int,
        ridge: float,
        steps: int = 120,
    ) -> LinearScorer:
        """Minimise the cross-entropy against ``targets``, which may be soft labels between 0 and 1."""
        row_ids = sizes_to_segment_ids(rows.sizes)

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            sums = np.bincount(row_ids, weights[rows.slots] * rows.values, len(targets))
            errors = sigmoid(sums + weights[-1]) - targets
            gradient = (
                np.bincount(rows.slots, errors[row_ids] * rows.values, n_features)
                + ridge * weights[:-1]
            )
            return np.append(gradient, errors.sum())

        weights = minimize_adam(
            compute_gradient, np.zeros(n_features + 1), steps, rate=0.5
        )
        return cls(weights[:-1].astype(np.float32), float(weights[-1]))

    def score(self, rows: SparseRows) -> np.ndarray:
        """Return the positive class probability for each row."""
        sums = np.bincount(
            sizes_to_segment_ids(rows.sizes),
            self.weights[rows.slots] * rows.values,
            len(rows.sizes),
        )
        return sigmoid(sums + self.bias)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    limits: tuple[float, float] = (-np.inf, np.inf),
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015) and linear learning rate decay, clipping parameters to ``limits``."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.clip(params - rate * (1 - (step - 1) / steps) * direction, *limits)
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
