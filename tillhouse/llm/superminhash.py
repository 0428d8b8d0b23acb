"""Word shingles and their SuperMinHash signatures (Ertl, 2017).

Each element generates its own permutation of the signature slots and a candidate value between j
and j + 1 for the slot at rank j. As in MinHash, two signatures match in a slot with probability
equal to the Jaccard similarity, but variance is lower because one element rarely supplies the
minimum for many slots. Iteration stops once every slot is below j, as later ranks cannot lower it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tillhouse.llm.hashing import BASE, mix64, ngram_hashes

_FRACTION_BITS = 48
_EMPTY_SLOT = np.iinfo(np.uint64).max
_ELEMENT_BATCH_SIZE = 1 << 16


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all word shingles of length `words`.

    A shorter, non-blank text forms a single shingle. Words are split on ASCII whitespace, and only
    ASCII letters are lowercased.
    """
    hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(hashes):
        return hashes
    shingles = np.sort(ngram_hashes(hashes, min(words, len(hashes)))[-1])
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _update_minima(
    minima: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update `minima` in place, advancing every element's Fisher-Yates shuffle rank by rank."""
    num_slots = minima.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    for rank, salt in enumerate(np.arange(1, num_slots + 1, dtype=np.uint64) * BASE):
        hashes = mix64(elements + salt)
        swap_indices = (
            offsets + rank + (hashes % np.uint64(num_slots - rank)).view(np.int64)
        )
        target_slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        values = np.uint64(rank << _FRACTION_BITS) | (
            hashes >> np.uint64(64 - _FRACTION_BITS)
        )
        np.minimum.at(minima.reshape(-1), set_ids * num_slots + target_slots, values)
        is_active = (minima.max(axis=1) >> np.uint64(_FRACTION_BITS) > rank)[set_ids]
        if not is_active.any():
            return
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return a signature of `num_slots` fixed-point minima for each set of 64-bit elements."""
    minima = np.full((len(sets), num_slots), _EMPTY_SLOT)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        first, last = set_ids[batch][[0, -1]]
        _update_minima(
            minima[first : last + 1], elements[batch], set_ids[batch] - first
        )
    return minima


def compute_band_keys(
    sets: Sequence[np.ndarray], num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH key per band for each set, salted by band to avoid cross-band collisions."""
    signatures = compute_signatures(sets, num_bands * rows_per_band).reshape(
        len(sets), num_bands, rows_per_band
    )
    keys = np.tile(mix64(np.arange(num_bands, dtype=np.uint64)), (len(sets), 1))
    for row in range(rows_per_band):
        keys = mix64(keys + signatures[..., row])
    return keys.view(np.int64)
