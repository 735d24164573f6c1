"""SuperMinHash signatures (Ertl, 2017) and LSH band keys.

Each element generates its own permutation of the slots and assigns the candidate value `j + r` to
the slot at rank `j`, where `r` is uniform in [0, 1). Each slot keeps its minimum. As with MinHash,
two sets match in a slot with probability equal to their Jaccard similarity. However, an element
that sets the minimum of one slot is less likely to set another, which lowers the variance. Values
increase with `j`, so a signature is final once all its slots are filled, and a large set needs only
one candidate per element.
"""

import numpy as np

from rungboard.llm.batches import Ragged
from rungboard.llm.words import mix

EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """Return a signature of `size` values per hash set, each `j + r` with 32 fractional bits."""
    signatures = np.full((len(sets), size), EMPTY_SLOT)
    elements, set_ids = sets.values, sets.owners()

    def update_slots(
        rank: int, active: np.ndarray, slots: np.ndarray, fractions: np.ndarray
    ) -> np.ndarray:
        """Update slot minima and return a mask of active elements whose sets have empty slots."""
        np.minimum.at(
            signatures.ravel(),
            set_ids[active] * size + slots,
            fractions + np.uint64(rank << 32),
        )
        return (signatures.max(axis=1) == EMPTY_SLOT)[set_ids[active]]

    # Only elements that are still active after the first update need a stored permutation.
    swap_indices, fractions = draw_permutation_step(elements, 0, size)
    is_active = update_slots(0, slice(None), swap_indices, fractions)
    elements, set_ids, active = (
        elements[is_active],
        set_ids[is_active],
        np.arange(is_active.sum()),
    )
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), (len(active), 1)
    )
    permutations[active, swap_indices[is_active]] = 0
    for rank in range(1, size):
        if not len(active):
            break
        swap_indices, fractions = draw_permutation_step(elements[active], rank, size)
        slots, permutations[active, swap_indices] = (
            permutations[active, swap_indices],
            permutations[active, rank],
        )
        active = active[update_slots(rank, active, slots, fractions)]
    return signatures


def draw_permutation_step(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index in `[rank, size)` and its random fraction."""
    bits = mix(elements, stream=rank)
    return (
        rank + ((bits >> 32) * np.uint64(size - rank) >> 32).view(np.int64),
        bits & 0xFFFFFFFF,
    )


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> Ragged:
    """Hash each band of `rows_per_band` slots into an LSH key, seeded by the band index."""
    n_signatures = len(signatures)
    n_bands = signatures.shape[1] // rows_per_band
    keys = mix(np.arange(n_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix(keys ^ signatures[:, row::rows_per_band])
    return Ragged(keys.view(np.int64).ravel(), np.arange(n_signatures + 1) * n_bands)
