"""Linear support vector machines over sparse vectors, with one-vs-one multiclass voting."""

from dataclasses import dataclass

import numpy as np

# The indices and values of a vector's non-zero entries.
SparseVector = tuple[np.ndarray, np.ndarray]

_COST, _TOLERANCE, _MAX_EPOCHS = 2.0, 0.05, 60
# Sigmoid slope that maps a decision value to a confidence, which is 0.98 on the margin.
_CONFIDENCE_SLOPE = 4.0


def fit_svm(
    vectors: list[SparseVector], labels: list[int], num_features: int
) -> np.ndarray:
    """Fit weights for labels 1 and -1 with squared hinge loss, using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(vectors)
    diagonal_term = 0.5 / _COST
    curvatures = [float(values @ values) + diagonal_term for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[row]
            gradient = (
                labels[row] * float(weights[indices] @ values)
                - 1
                + diagonal_term * duals[row]
            )
            if step := max(-duals[row], -gradient / curvatures[row]):
                duals[row] += step
                weights[indices] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """A multiclass classifier with one binary SVM per pair of classes.

    Column ``n`` of ``weights`` scores positive for class ``pairs[n][0]`` and negative for ``pairs[n][1]``.
    """

    classes: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def vote(self, vector: SparseVector) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its lowest margin, which also breaks ties."""
        if not self.pairs:
            return self.classes[0], 1.0
        indices, values = vector
        margins: dict[str, list[float]] = {label: [] for label in self.classes}
        for (positive, negative), margin in zip(
            self.pairs,
            (values @ self.weights.take(indices, axis=0)).tolist(),
            strict=True,
        ):
            margins[positive].append(margin)
            margins[negative].append(-margin)
        winner = max(
            margins,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return winner, 0.5 + 0.5 * float(
            np.tanh(0.5 * _CONFIDENCE_SLOPE * min(margins[winner]))
        )
