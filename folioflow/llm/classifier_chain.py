"""A chain of sparse logistic models, each using the earlier models' probabilities as features.

See Read et al., "Classifier Chains for Multi-label Classification" (2009). Each model is trained
on out-of-fold predictions of the earlier ones. In-sample predictions would leak the labels and
make it rely on the earlier models too heavily on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Zero coefficients usually stay zero, so they are only revisited once every this many sweeps.
_FULL_SWEEP_INTERVAL = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for each model in the chain.

    Feature selection requires an odds ratio above `min_odds_ratio` and a G-statistic of at least
    `min_evidence`, and keeps the top `candidates` features by G-statistic. Their coefficients are
    fitted in `sweeps` passes of coordinate descent with `l1` and `l2` regularization.
    """

    folds: int = 4
    candidates: int = 1_000
    min_odds_ratio: float = 4.0
    min_evidence: float = 12.0
    l1: float = 0.1
    l2: float = 0.003
    sweeps: int = 20


class SparseFeatureMatrix(NamedTuple):
    """A binary matrix stored as an inverted index from sorted `features` to slices of `row`."""

    count: int
    features: np.ndarray
    starts: (
        np.ndarray
    )  # start offset of each slice, followed by the end offset of the last
    row: np.ndarray

    @classmethod
    def of(cls, features: Sequence[np.ndarray]) -> Self:
        """Build the matrix from one array of distinct feature ids per row."""
        packed = [ids.astype(np.int64) << 32 | row for row, ids in enumerate(features)]
        pairs = np.sort(np.concatenate([np.empty(0, np.int64), *packed]))
        feature_ids = (pairs >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(feature_ids, prepend=-1, append=-2))
        return cls(
            len(features), feature_ids[starts[:-1]], starts, pairs.astype(np.int32)
        )

    def having(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the indices of the rows containing each of the given features."""
        first, end = (
            self.features.searchsorted(features, side) for side in ("left", "right")
        )
        return [self.row[a:b] for a, b in zip(self.starts[first], self.starts[end])]

    def counts_among(self, row_mask: np.ndarray) -> np.ndarray:
        """Count the rows selected by `row_mask` that contain each of `features`."""
        return np.add.reduceat(
            row_mask.take(self.row), self.starts[:-1], dtype=np.int32
        )


class LogisticModel(NamedTuple):
    """A binary logistic regression model for one label in the chain."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    earlier_weights: np.ndarray

    def predict(
        self, matrix: SparseFeatureMatrix, earlier_probs: np.ndarray
    ) -> np.ndarray:
        """Predict each row's probability from its features and the earlier models' outputs."""
        log_odds = self.bias + earlier_probs @ self.earlier_weights
        for row_indices, weight in zip(matrix.having(self.features), self.weights):
            log_odds[row_indices] += weight
        return _sigmoid(log_odds)


@dataclass(frozen=True)
class ClassifierChain:
    """A multi-label classifier with one logistic model per label, in prediction order."""

    links: list[LogisticModel]

    @classmethod
    def fit(
        cls,
        matrix: SparseFeatureMatrix,
        labels: np.ndarray,
        weights: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Fit one model per column of `labels`, whose values are 1, 0, or NaN if unlabelled."""
        fold_ids = np.arange(matrix.count) % config.folds
        models = []
        earlier_probs = np.empty((matrix.count, 0))
        for target in labels.T:
            sample_weights = np.where(np.isnan(target), 0, weights)
            models.append(
                _fit_logistic_model(
                    matrix, earlier_probs, target == 1, sample_weights, config
                )
            )
            if len(models) == labels.shape[1]:
                break
            out_of_fold = np.zeros(matrix.count)
            for held_out in (fold_ids == fold for fold in range(config.folds)):
                model = _fit_logistic_model(
                    matrix,
                    earlier_probs,
                    target == 1,
                    sample_weights * ~held_out,
                    config,
                )
                out_of_fold[held_out] = model.predict(matrix, earlier_probs)[held_out]
            earlier_probs = np.column_stack([earlier_probs, out_of_fold])
        return cls(models)

    def predict(self, matrix: SparseFeatureMatrix) -> np.ndarray:
        """Predict the probabilities for each row, with one column per label."""
        probs = np.empty((matrix.count, 0))
        for model in self.links:
            probs = np.column_stack([probs, model.predict(matrix, probs)])
        return probs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_model(
    matrix: SparseFeatureMatrix,
    earlier_probs: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
) -> LogisticModel:
    """Fit on rows with nonzero weight. If none is positive, the model always predicts zero."""
    features = _select_features(
        matrix, is_positive & (weights > 0), weights > 0, config
    )
    if not weights[is_positive].any():
        return LogisticModel(
            features, np.zeros(len(features)), -np.inf, np.zeros(earlier_probs.shape[1])
        )
    all_rows = slice(None)
    columns = [
        (all_rows, 1.0),
        *((row_indices, 1.0) for row_indices in matrix.having(features)),
    ]
    columns += [(all_rows, probs) for probs in earlier_probs.T]
    coefs = _coordinate_descent(columns, is_positive, weights, config)
    (bias,), feature_coefs, earlier_coefs = np.split(coefs, [1, 1 + len(features)])
    return LogisticModel(
        features[feature_coefs != 0],
        feature_coefs[feature_coefs != 0],
        bias,
        earlier_coefs,
    )


def _select_features(
    matrix: SparseFeatureMatrix,
    is_positive: np.ndarray,
    is_labelled: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the sorted ids of the features most associated with the positive class."""
    positives = matrix.counts_among(is_positive)
    total = matrix.counts_among(is_labelled)
    base_rate = is_positive.sum() / max(is_labelled.sum(), 1)
    is_candidate = (
        positives * (1 - base_rate)
        > config.min_odds_ratio * (total - positives) * base_rate
    )
    candidates = matrix.features[is_candidate]
    positives = positives[is_candidate]
    total = total[is_candidate]
    negatives = total - positives
    g_statistic = 2 * (
        positives * np.log(positives / (total * base_rate))
        + negatives * np.log(np.maximum(negatives, 1) / (total * (1 - base_rate)))
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[: config.candidates]
    return np.sort(
        candidates[top_indices[g_statistic[top_indices] >= config.min_evidence]]
    )


def _coordinate_descent(
    columns: list[tuple],
    is_positive: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit elastic-net logistic coefficients to (rows, values) columns, unpenalized bias first."""
    coefs = np.zeros(len(columns))
    coefs[0] = np.log(
        (weights[is_positive].sum() + 0.5) / (weights[~is_positive].sum() + 0.5)
    )
    log_odds = np.full(len(is_positive), coefs[0])
    for sweep in range(config.sweeps):
        for j in (
            np.flatnonzero(coefs)
            if sweep % _FULL_SWEEP_INTERVAL
            else range(len(columns))
        ):
            row_indices, values = columns[j]
            l1, l2 = (config.l1, config.l2) if j else (0.0, 1e-9)
            probs = _sigmoid(log_odds[row_indices])
            weighted_values = weights[row_indices] * values
            gradient = (
                weighted_values @ (probs - is_positive[row_indices]) + l2 * coefs[j]
            )
            hessian = (weighted_values * values) @ (probs * (1 - probs)) + l2
            newton_estimate = coefs[j] - gradient / hessian
            thresholded = np.sign(newton_estimate) * max(
                abs(newton_estimate) - l1 / hessian, 0
            )
            # Clip the step: Newton steps on a logistic loss overshoot far from the optimum.
            if step := min(max(thresholded - coefs[j], -1), 1):
                coefs[j] += step
                log_odds[row_indices] += step * values
    return coefs
