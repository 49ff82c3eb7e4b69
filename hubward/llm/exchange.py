"""Exchange clustering of words (Kneser and Ney, 1993) over a bounded matrix of bigram counts.

The objective is that of Brown et al. (1992): maximize the likelihood of the corpus under a
class-based bigram model.
"""

import numpy as np


def exchange_classes(
    pair_counts: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign each unit a class, where ``pair_counts[a, b]`` is how often ``b`` follows ``a``.

    Class 0 is reserved for unit 0, the text boundary. The other units are assigned round-robin, in
    frequency order, to ``n_classes`` further classes. Each sweep then moves every unit to the
    class that most improves the likelihood, until convergence or ``max_sweeps``. Empty classes are
    dropped and the rest are renumbered.
    """
    unit_counts = pair_counts.sum(axis=0)
    sorted_units = 1 + np.argsort(-unit_counts[1:], kind="stable")
    classes = np.zeros(len(pair_counts), np.intp)
    classes[sorted_units] = 1 + np.arange(len(sorted_units)) % n_classes
    class_pairs = aggregate_class_pairs(pair_counts, classes, n_classes + 1)
    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for unit in sorted_units[unit_counts[sorted_units] > 0]:
            classes[unit] = _reassign_unit(unit, pair_counts, classes, class_pairs)
        if (classes == prev_classes).all():
            break
    return np.unique(classes, return_inverse=True)[1]


def aggregate_class_pairs(
    pair_counts: np.ndarray, classes: np.ndarray, size: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    class_pairs = np.zeros((size, size))
    for class_id, row in zip(classes, pair_counts, strict=True):
        class_pairs[class_id] += np.bincount(classes, row, size)
    return class_pairs


def _reassign_unit(
    unit: int, pair_counts: np.ndarray, classes: np.ndarray, class_pairs: np.ndarray
) -> int:
    """Return the class with the highest likelihood gain, updating ``class_pairs`` in place."""
    current_class = classes[unit]
    self_count = pair_counts[unit, unit]
    outgoing, incoming = (
        np.bincount(classes, n, len(class_pairs))
        for n in (pair_counts[unit], pair_counts[:, unit])
    )
    outgoing[current_class] -= self_count
    incoming[current_class] -= self_count

    def update_counts(class_id: int, sign: int) -> None:
        class_pairs[class_id] += sign * outgoing
        class_pairs[:, class_id] += sign * incoming
        class_pairs[class_id, class_id] += sign * self_count

    update_counts(current_class, -1)
    baseline = _n_log_n(class_pairs)
    intra_class_counts = class_pairs.diagonal()
    inter_class_gains = (
        _n_log_n(class_pairs + outgoing)
        - baseline
        + (_n_log_n(class_pairs + incoming[:, None]) - baseline).T
    )
    class_totals = class_pairs.sum(axis=0) + outgoing
    gains = (
        inter_class_gains.sum(axis=1)
        - inter_class_gains.diagonal()
        + (
            _n_log_n(intra_class_counts + outgoing + incoming + self_count)
            - baseline.diagonal()
        )
        - 2
        * (
            _n_log_n(class_totals + outgoing.sum() + self_count)
            - _n_log_n(class_totals)
        )
    )
    best_class = 1 + int(gains[1:].argmax())
    best_class = (
        best_class if gains[best_class] > gains[current_class] + 1e-6 else current_class
    )
    update_counts(best_class, 1)
    return best_class


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
