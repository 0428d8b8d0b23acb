"""A size-bounded Bloom filter, built with Spark and queried in Python tasks.

All bits for a key fall in one 64-bit word (Putze et al., 2007), so one aggregation builds it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import bit_mask

MAX_WORDS = 1 << 23
_KEYS_PER_WORD = 2
# The key's six-bit fields at these offsets each select a bit; the higher bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set with possible false positives but no false negatives."""

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each unsigned 64-bit hash for membership. False means definitely absent."""
        words = self.words[(keys >> _WORD_SHIFT) % len(self.words)]
        return np.all(
            [words >> (keys >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
        )


def build_bloom_filter(
    df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter from a materialized column of 64-bit hashes.

    Once the size reaches `max_words`, additional keys only increase the false positive rate.
    """
    n_words = min(df.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = (F.shiftrightunsigned(key, _WORD_SHIFT) % n_words).alias("word")
    mask = reduce(
        Column.bitwiseOR, (bit_mask(F.shiftright(key, shift)) for shift in _BIT_SHIFTS)
    )
    word_masks = (
        df.dropna(subset=key)
        .groupBy(word_index)
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64))
