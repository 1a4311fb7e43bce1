"""Weak supervision: combines noisy labeler votes into probabilistic labels without ground truth (Ratner et al., 2016).

Each labeler votes 1, -1 or 0 (abstain). It has its own accuracy when it votes, and its errors are independent of other
labelers. Expectation-maximisation (EM) estimates these accuracies from how often the labelers agree.
"""

import numpy as np

PRIOR_VOTES = 50
ACCURACY_RANGE = (0.51, 0.995)
MAX_STEPS, TOLERANCE = 100_000, 1e-7


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that the true label is 1 for each row of votes, assuming a uniform class prior."""
    return 1 / (1 + np.exp(-votes @ np.log(accuracies / (1 - accuracies))))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy from the distinct rows of `votes` and their `counts`.

    The prior accuracies in `priors` initialise EM and carry the weight of `PRIOR_VOTES` votes. A labeler that never
    overlaps with another cannot be evaluated and keeps its prior. All labelers are assumed to be better than chance.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    accuracies = priors
    for _ in range(MAX_STEPS):
        p_positive = posterior(votes, accuracies)[:, None]
        n_correct = counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        updated = np.clip(
            (n_correct + PRIOR_VOTES * priors) / (counts @ np.abs(votes) + PRIOR_VOTES),
            *ACCURACY_RANGE,
        )
        if np.abs(updated - accuracies).max() < TOLERANCE:
            return updated
        accuracies = updated
    raise ArithmeticError(
        f"The labelers' accuracies did not settle in {MAX_STEPS} steps."
    )
