"""Exchange clustering of words into Brown classes (Kneser and Ney, 1993).

With class bigram counts N, the log-likelihood of a class-based model is, up to a constant,
sum N(c,d) log N(c,d) - 2 sum N(c) log N(c). Each word in turn is reassigned to the class that
maximises this objective, until the improvement over a full pass is within the tolerance.
"""

import numpy as np


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, tolerance: float = 1e-4
) -> np.ndarray:
    """Assign each word to a class using the exchange algorithm.

    Args:
        bigrams: square count matrix in which each word's row and column have the same sum.
        tolerance: convergence threshold on the log-likelihood gain of a pass, in nats per token.
    """
    counts = bigrams.sum(axis=1)
    order = np.argsort(-counts, kind="stable")
    classes = np.argsort(order) % n_classes
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    min_gain = 1e-10 * counts.sum()
    while True:
        total_gain = 0.0
        for word in order[counts[order] > 0]:
            current_class = classes[word]
            self_count = bigrams[word, word]
            next_counts = np.bincount(classes, bigrams[word], n_classes)
            prev_counts = np.bincount(classes, bigrams[:, word], n_classes)
            next_counts[current_class] -= self_count
            prev_counts[current_class] -= self_count
            _add_word(
                class_bigrams, current_class, -next_counts, -prev_counts, -self_count
            )
            gains = _likelihood_gains(
                class_bigrams, next_counts, prev_counts, self_count
            )
            if (gain := gains.max() - gains[current_class]) > min_gain:
                classes[word] = gains.argmax()
                total_gain += gain
            _add_word(
                class_bigrams, classes[word], next_counts, prev_counts, self_count
            )
        if total_gain <= tolerance * counts.sum():
            return classes


def neighbour_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Approximate the log-likelihood gain per neighbour from adding a word to each class.

    Assumes the word has a negligible effect on the class counts. Columns index the target class.
    Rows index the next word's class in the first half and the previous word's in the second.
    """
    smoothed = class_bigrams + 1
    class_totals = smoothed.sum(axis=1)
    affinity = np.log(smoothed / np.outer(class_totals, class_totals))
    return np.vstack([affinity.T, affinity])


def _add_word(
    class_bigrams: np.ndarray,
    target: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[target] += next_counts
    class_bigrams[:, target] += prev_counts
    class_bigrams[target, target] += self_count


def _likelihood_gains(
    class_bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding a word to each class, given its bigram counts."""
    baseline = _xlogx(class_bigrams)
    diagonal = class_bigrams.diagonal()
    # Removing the word also removed its preceding tokens from each class's row, so add them back.
    class_totals = class_bigrams.sum(axis=1) + prev_counts
    cross_gains = (
        _xlogx(class_bigrams + next_counts)
        - baseline
        + (_xlogx(class_bigrams.T + prev_counts) - baseline.T)
    )
    diagonal_gains = _xlogx(diagonal + next_counts + prev_counts + self_count) - _xlogx(
        diagonal
    )
    unigram_delta = _xlogx(class_totals + next_counts.sum() + self_count) - _xlogx(
        class_totals
    )
    return (
        cross_gains.sum(axis=1)
        - cross_gains.diagonal()
        + diagonal_gains
        - 2 * unigram_delta
    )


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
