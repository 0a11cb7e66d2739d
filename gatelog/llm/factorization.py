"""A second-order factorization machine on sparse rows (Rendle, ICDM 2010).

The model is a single matrix with one column per feature. The first row holds the linear weights.
The remaining rows hold the latent factors, whose dot products weight pairwise feature interactions.
"""

from dataclasses import dataclass

import numpy as np

from gatelog.llm.words import counts_to_offsets, concat_ranges

_BATCH_ROWS = 32
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class SparseRows:
    """Non-empty rows in compressed sparse row (CSR) format.

    Row `i` has the `features` and `values` at `bounds[i]:bounds[i + 1]`.
    """

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        counts = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], counts)
        return SparseRows(
            self.features[entries], self.values[entries], counts_to_offsets(counts)
        )


def initialize_parameters(num_features: int, rank: int, seed: int) -> np.ndarray:
    """Initialize the linear weights to zero and the factors to small random values."""
    factors = np.random.default_rng(seed).normal(0, 0.01, (rank, num_features))
    return np.vstack([np.zeros(num_features), factors]).astype(np.float32)


def predict(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the probability of label 1 for each row."""
    return _forward(parameters, rows)[0]


def train_adagrad(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    learning_rates: np.ndarray,
    epochs: int,
) -> np.ndarray:
    """Return parameters trained with AdaGrad on the log loss, using per-feature learning rates."""
    parameters, grad_sq_sums = parameters.copy(), np.full_like(parameters, 1e-3)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for batch_indices in np.split(
            order, range(_BATCH_ROWS, len(order), _BATCH_ROWS)
        ):
            feature_ids, grads = compute_gradient(
                parameters, rows.take(batch_indices), labels[batch_indices]
            )
            grads += _WEIGHT_DECAY * parameters[:, feature_ids]
            grad_sq_sums[:, feature_ids] += grads**2
            parameters[:, feature_ids] -= (
                learning_rates[feature_ids]
                * grads
                / np.sqrt(grad_sq_sums[:, feature_ids])
            )
    return parameters


def compute_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features present in `rows` and the gradient of the summed log loss for each."""
    probabilities, terms, sums = _forward(parameters, rows)
    counts = np.diff(rows.bounds)
    term_grads = np.repeat(sums, counts, axis=1) - terms
    term_grads[0] = 1
    grads = term_grads * (np.repeat(probabilities - labels, counts) * rows.values)
    feature_ids, inverse = np.unique(rows.features, return_inverse=True)
    return feature_ids, np.array(
        [np.bincount(inverse, row) for row in grads], parameters.dtype
    )


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass, returning probabilities, weighted terms and their per-row sums.

    Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2.
    """
    terms = parameters.take(rows.features, axis=1) * rows.values
    sums = np.add.reduceat(terms, rows.bounds[:-1], axis=1)
    sum_of_squares = np.add.reduceat(terms[1:] ** 2, rows.bounds[:-1], axis=1)
    logits = sums[0] + 0.5 * sum(sums[1:] ** 2 - sum_of_squares)
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2), terms, sums
