"""Word-level spaced seeds (Ma et al., 2002) and verification of candidate alignments.

A mask selects which positions in a short word sequence are hashed. A masked hash shared by two
texts gives a candidate alignment, which is then verified word by word.

Words are lowercased runs of letters and digits, so punctuation and formatting are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tillhouse.llm.hashing import (
    BASE,
    WordSpans,
    hash_to_buckets,
    lower_case,
    find_true_runs,
)

SeedFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than every mask are
    too short to distinguish from chance matches. The masks (1: compared, 0: ignored) are validated
    against every placement of the substitutions, so seeding produces no false negatives.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11110011",
        "101010111",
        "1101001011",
        "110010001011",
    )

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"No mask survives substitutions at {mismatches}.")

    @property
    def surroundings(self) -> range:
        """The word offsets, relative to a seed, that a window containing it can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)

    def seeds(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per mask with the seed hash at each valid start position."""
        for mask_index, mask in enumerate(self.masks):
            count = max(len(words) - len(mask) + 1, 0)
            hashes = np.full(count, mask_index, np.uint64)
            for offset, bit in enumerate(mask):
                if bit == "1":
                    hashes *= BASE
                    hashes += words[offset : offset + count]
            yield hashes

    def stretches(self, is_match: np.ndarray, item_length: int) -> Iterator[np.ndarray]:
        """Yield the positions of matching words in each run of windows that satisfy the rule."""
        width = min(self.window, item_length)
        if len(is_match) < width:
            return
        min_matches = width - (self.substitutions if width == self.window else 0)
        kernel = np.ones(width, np.int32)
        valid_windows = np.convolve(is_match, kernel, "valid") >= min_matches
        for start, end in zip(*find_true_runs(np.convolve(valid_windows, kernel) > 0)):
            yield start + np.flatnonzero(is_match[start:end])


def probes(
    texts: pa.Array, rule: OverlapRule, wanted: SeedFilter | None = None
) -> pa.Array:
    """Return each text's seeds and their context, optionally filtered by `wanted`.

    `around` holds a one-byte fingerprint per context word, or null for out-of-bounds positions.
    """
    seeds = [np.empty(0, np.uint64)]
    contexts = [np.empty(0, np.uint8)]
    bounds = [0]
    offsets = np.arange(len(rule.surroundings))
    for text in texts.to_pylist():
        words = WordSpans(lower_case(text)).hashes()
        count = 0
        fingerprints = np.pad(
            (words % 255 + 1).astype(np.uint8), (-rule.surroundings.start, rule.window)
        )
        for hashes in rule.seeds(words):
            positions = (
                np.flatnonzero(wanted(hashes)) if wanted else np.arange(len(hashes))
            )
            seeds.append(hashes[positions])
            contexts.append(fingerprints[positions[:, None] + offsets].ravel())
            count += len(positions)
        bounds.append(bounds[-1] + count)
    flat = np.concatenate(contexts)
    context_lists = pa.ListArray.from_arrays(
        np.arange(bounds[-1] + 1) * len(offsets),
        pa.array(flat.view(np.int8), mask=flat == 0),
    )
    fields = [np.concatenate(seeds).view(np.int64), context_lists]
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, ["seed", "around"])
    )


class SeedIndex:
    """A sorted index mapping seed hashes to benchmark items and word positions."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], rule: OverlapRule
    ) -> None:
        self._rule = rule
        self._ids = [item_id for item_id, _ in items]
        self._words = [WordSpans(lower_case(text)).hashes() for _, text in items]
        seed_arrays = [seeds for words in self._words for seeds in rule.seeds(words)]
        seeds = np.concatenate([np.empty(0, np.uint64), *seed_arrays])
        order = np.argsort(seeds)
        bounds = np.cumsum([0, *map(len, seed_arrays)])
        array_indices = np.searchsorted(bounds, order, "right") - 1
        self._seeds = seeds[order]
        self._items = (array_indices // len(rule.masks)).astype(np.int32)
        self._positions = (order - bounds[array_indices]).astype(np.int32)
        # Prefilter: one lookup in this table skips the binary search for most document seeds.
        self._bits = min(len(seeds).bit_length() + 5, 25)
        self._occupied = np.zeros(1 << self._bits, bool)
        self._occupied[hash_to_buckets(seeds, self._bits)] = True

    def _alignments(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Return (item index, item's word offset in the document) pairs for all shared seeds."""
        alignments = set()
        for seeds in self._rule.seeds(words):
            positions = np.flatnonzero(
                self._occupied.take(hash_to_buckets(seeds, self._bits))
            )
            starts = self._seeds.searchsorted(seeds[positions])
            ends = self._seeds.searchsorted(seeds[positions], "right")
            for hit in np.flatnonzero(ends > starts):
                matches = slice(starts[hit], ends[hit])
                shifts = positions[hit] - self._positions[matches]
                alignments.update(zip(self._items[matches].tolist(), shifts.tolist()))
        return alignments

    def overlaps(self, text: str) -> list[tuple]:
        """Return the verified overlaps between a text and the indexed items."""
        words = WordSpans(lower_case(text))
        hashes, results = words.hashes(), []
        for item, shift in sorted(self._alignments(hashes)):
            item_hashes = self._words[item]
            low = max(shift, 0)
            high = min(shift + len(item_hashes), len(hashes))
            is_match = hashes[low:high] == item_hashes[low - shift : high - shift]
            for positions in self._rule.stretches(is_match, len(item_hashes)):
                first = low + positions[0]
                last = low + positions[-1]
                span = words.starts[first], words.ends[last]
                results.append(
                    (self._ids[item], *span, last - first + 1, len(positions))
                )
        return results
