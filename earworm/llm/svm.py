"""Linear support vector machine for training the classifiers on bounded-size samples."""

from collections.abc import Sequence

import numpy as np

# A training example: feature indices (an array or a slice) and the corresponding values.
Example = tuple[np.ndarray | slice, np.ndarray]


def fit_linear_svm(
    examples: Sequence[Example],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus `cost` times the total hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008): each step optimises one example's dual variable within
    [0, `cost`]. A shrinking heuristic skips examples well beyond the margin until the active set converges.
    """
    signs = np.where(labels == 1, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    all_rows = list(range(len(examples)))
    active = all_rows
    for _ in range(max_passes):
        max_violation, next_active = 0.0, []
        for row in rng.permutation(active).tolist():
            (features, values), old_alpha = examples[row], alphas[row]
            gradient = signs[row] * (float(weights[features] @ values) + bias) - 1
            alphas[row] = new_alpha = min(
                max(old_alpha - gradient / hessian_diag[row], 0.0), cost
            )
            if new_alpha != old_alpha:
                weights[features] += (new_alpha - old_alpha) * signs[row] * values
                bias += (new_alpha - old_alpha) * signs[row]
                max_violation = max(max_violation, abs(gradient))
            if new_alpha > 0 or gradient < 2 * tolerance:
                next_active.append(row)
        if max_violation < tolerance and active is all_rows:
            break
        active = all_rows if max_violation < tolerance else next_active
    return weights, bias


def margins_to_predictions(margins: np.ndarray) -> dict[str, np.ndarray]:
    """Convert margins to a `predicted` label and a `score` in [0, 1] (0.5 on the boundary, 0.95 on the margin)."""
    scores = (1 + np.tanh(1.5 * margins)) / 2
    return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
