"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(score - threshold[k])."""

import numpy as np

from riskframe.llm.batches import enumerate_runs

TRAINING_STEPS = 600
LEARNING_RATE = 0.2


def exceedance_probability(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the element-wise probability that a score's grade exceeds the threshold."""
    return 0.5 + 0.5 * np.tanh((scores - thresholds) / 2)


class SparseExamples:
    """A sparse binary feature matrix in which each row represents ``counts`` identical examples."""

    def __init__(
        self,
        row_lengths: np.ndarray,
        columns: np.ndarray,
        counts: np.ndarray,
        n_features: int,
    ):
        self.rows = enumerate_runs(row_lengths)[0]
        self.columns = columns
        self.counts, self.width = counts, n_features

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.counts))

    def sum_by_feature(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.width)


def gradients(
    examples: SparseExamples,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the weights and thresholds."""
    scores = examples.scores(weights)
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gap_term = 1 / np.expm1(np.diff(bounds))[grades]
    grad_lower = examples.counts * (
        1 - exceedance_probability(scores, bounds[grades]) + gap_term
    )
    grad_upper = examples.counts * (
        -exceedance_probability(scores, bounds[grades + 1]) - gap_term
    )
    grad_bounds = np.bincount(grades, grad_lower, len(bounds)) + np.bincount(
        grades + 1, grad_upper, len(bounds)
    )
    return -examples.sum_by_feature(grad_lower + grad_upper), grad_bounds[1:-1]


def fit_ordinal_regression(
    examples: SparseExamples,
    grades: np.ndarray,
    l1_penalty: float,
    l2_penalty: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one non-negative weight per feature and ascending thresholds to zero-based grades.

    Projected Adam minimises the negative log-likelihood plus ``l1_penalty * w + l2_penalty * w * w / 2``
    for each weight. The L2 term spreads weight across co-occurring features, so each is also predictive
    on its own. Thresholds are parameterised as a first value and positive gaps, which keeps them ordered.
    """
    n_features = examples.width
    n_thresholds = grades.max(initial=0)
    lower_bounds = np.concatenate(
        [np.zeros(n_features), np.where(np.arange(n_thresholds), 1e-3, -np.inf)]
    )
    params = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        grad_weights, grad_thresholds = gradients(
            examples, grades, params[:n_features], np.cumsum(params[n_features:])
        )
        grad_weights = grad_weights + l1_penalty + l2_penalty * params[:n_features]
        grad = np.concatenate([grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction,
            lower_bounds,
        )
    return params[:n_features], np.cumsum(params[n_features:])
