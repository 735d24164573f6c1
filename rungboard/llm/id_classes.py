"""Partition a vocabulary into classes for the language model's class-based softmax."""

import numpy as np

# A token's context is the previous token id modulo this value.
NUM_CONTEXTS = 64
CLUSTERING_ITERATIONS = 20


def assign_frequency_classes(counts: np.ndarray, max_classes: int) -> np.ndarray:
    """Bin token ids by descending frequency, splitting the remaining mass evenly at each step."""
    order = np.argsort(-counts, kind="stable")
    cumsum = np.cumsum(counts[order] + 1.0)
    classes = np.zeros(len(counts), np.int64)
    start = 0
    for remaining in range(max_classes, 1, -1):
        used = cumsum[start - 1] if start else 0.0
        start = max(
            start + 1,
            int(cumsum.searchsorted(used + (cumsum[-1] - used) / remaining, "right")),
        )
        if start >= len(cumsum):
            break
        classes[start:] += 1
    return classes[np.argsort(order)]


def assign_context_classes(
    counts_by_context: np.ndarray, max_classes: int
) -> np.ndarray:
    """Cluster token ids by context distribution, so that classes capture the effect of context.

    Starting from frequency classes, each iteration reassigns every observed id to the class that
    maximises the likelihood of its context counts.
    """
    classes = assign_frequency_classes(counts_by_context.sum(axis=1), max_classes)
    observed = counts_by_context.any(axis=1)
    token_counts = counts_by_context[observed]
    for _ in range(CLUSTERING_ITERATIONS if token_counts.shape[1] > 1 else 0):
        class_counts = np.ones((max_classes, token_counts.shape[1]))
        np.add.at(class_counts, classes[observed], token_counts)
        classes[observed] = (
            token_counts @ np.log(class_counts.T / class_counts.sum(axis=1))
        ).argmax(axis=1)
    return np.unique(classes, return_inverse=True)[1]
