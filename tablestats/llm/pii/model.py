"""Fit the label model and classifier from votes alone, using distinct vote patterns weighted by span count."""

import numpy as np

PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20.0

# Assume that labelers are better than random but imperfect, and that no kind is PII without evidence.
# Without these bounds, the model could learn the opposite from a corpus containing only false positives.
ACCURACY_RANGE = (0.6, 0.99)
PREVALENCE_RANGE = (0.2, 0.49)

RIDGE = 0.05
TOLERANCE = 1e-9


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the label model by expectation-maximization, assuming independent labeler errors (Dawid and Skene, 1979).

    `kinds` is one-hot encoded. Returns the prevalence of true PII for each kind, each labeler's accuracy when it does
    not abstain, and each pattern's posterior probability of being PII.
    """
    prevalence = np.full(kinds.shape[1], np.mean(PREVALENCE_RANGE))
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    posterior = np.full(len(counts), np.inf)
    while True:
        prev_posterior = posterior
        posterior = _sigmoid(kinds @ log_odds(prevalence) + votes @ log_odds(accuracy))
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            return prevalence, accuracy, posterior
        positive_counts = counts * posterior
        negative_counts = counts * (1 - posterior)
        correct_votes = (
            positive_counts @ (votes > 0)
            + negative_counts @ (votes < 0)
            + PRIOR_VOTES * PRIOR_ACCURACY
        )
        accuracy = np.clip(
            correct_votes / (counts @ (votes != 0) + PRIOR_VOTES), *ACCURACY_RANGE
        )
        positives_by_kind = positive_counts @ kinds + PRIOR_VOTES * np.mean(
            PREVALENCE_RANGE
        )
        prevalence = np.clip(
            positives_by_kind / (counts @ kinds + PRIOR_VOTES), *PREVALENCE_RANGE
        )


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels by damped Newton steps, with L2 regularization toward `prior` weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - soft_labels * logits
        ) + RIDGE / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    while True:
        predictions = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predictions - soft_labels)) + RIDGE * (
            weights - prior
        )
        hessian = (
            features.T * counts * predictions * (1 - predictions)
        ) @ features + RIDGE * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        new_weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(weights) - loss(new_weights) <= TOLERANCE * (1 + loss(weights)):
            return new_weights
        weights = new_weights
