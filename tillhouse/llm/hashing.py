"""Vectorised 64-bit hashing of the words and n-grams in a text."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import regex

_BASE = 0x9E3779B97F4A7C15
BASE = np.uint64(_BASE)
_INVERSE_BASE = np.uint64(pow(_BASE, -1, 1 << 64))

LETTER = r"\p{L}"
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_to_buckets(hashes: np.ndarray, bits: int, family: int = 0) -> np.ndarray:
    """Map hashes to bucket indices in [0, 2**bits).

    Each feature family has its own multiplier, so equal hashes rarely collide across families.
    """
    multiplier = np.uint64(0xD6E8FEB86659FD93 * (2 * family + 1) % (1 << 64))
    return ((hashes * multiplier) >> np.uint64(64 - bits)).view(np.int64)


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lower_case(text: str) -> str:
    """Lowercase the text while preserving character offsets.

    The dotted capital I (U+0130) is the only character that expands when lowercased.
    """
    return text.replace("İ", "i").lower()


def split_passages(text: str, max_chars: int = 100_000) -> Iterator[str]:
    """Split text into passages of at most `max_chars`, breaking before a space where possible.

    Hashing uses dozens of bytes per character, so long texts are counted one passage at a time.
    """
    start = 0
    while len(text) - start > max_chars:
        last_space = text.rfind(" ", start + 1, start + max_chars)
        end = last_space if last_space > 0 else start + max_chars
        yield text[start:end]
        start = end
    yield text[start:]


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a single-character pattern."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(
        f"{pattern}+", all_code_points.decode("utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def ngram_hashes(symbols: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return an array of rolling n-gram hashes for each n from 1 to `max_n`."""
    hashes = [symbols.astype(np.uint64, copy=False)]
    for size in range(1, max_n):
        hashes.append(hashes[-1][:-1] * BASE + hashes[0][size:])
    return hashes


@cache
def _precompute_powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.full(1 << 17, base))


def _get_powers(base: np.uint64, count: int) -> np.ndarray:
    cached = _precompute_powers(base)
    return cached[:count] if count <= len(cached) else np.cumprod(np.full(count, base))


class WordSpans:
    """Code point offsets of the words in a text, where a word is a run of one character class."""

    def __init__(self, text: str, pattern: str = WORD_CHARACTER) -> None:
        self.points = to_code_points(text)
        self.inside = character_class(pattern).take(self.points)
        self.starts, self.ends = find_true_runs(self.inside)
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.points * _get_powers(BASE, len(text)), out=self._sums[1:])
        self._shifts = _get_powers(_INVERSE_BASE, len(text))[self.starts]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, truncated to `prefix_length` characters if given."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return mix64((self._sums[ends] - self._sums[self.starts]) * self._shifts)
