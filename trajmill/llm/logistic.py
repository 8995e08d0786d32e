"""L2-regularized logistic regression for the small, bounded samples used to train the classifiers."""

import numpy as np

MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_regression(
    examples: np.ndarray, sample_weights: np.ndarray, prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the w that minimizes ``sample_weights @ log(1 + exp(-examples @ w)) + ridge / 2 * |w - prior|**2``.

    Examples must be signed so that a positive margin is correct: either winner features minus loser features,
    or features times the class sign. The loss is strictly convex and is minimized by Newton's method with
    step halving.
    """

    def loss(weights: np.ndarray) -> float:
        return sample_weights @ np.logaddexp(
            0, -examples @ weights
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(np.float64)
    for _ in range(MAX_ITERATIONS):
        error_prob = sigmoid(-examples @ weights)
        gradient = ridge * (weights - prior) - (sample_weights * error_prob) @ examples
        hessian = (
            examples.T * (sample_weights * error_prob * (1 - error_prob))
        ) @ examples + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
