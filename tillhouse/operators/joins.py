"""Helpers for null-safe and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

MAX_BROADCAST_KEYS = 2_000_000

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner and left (outer, semi, anti) joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def allow_skew_join(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate grouped by the join key so that skew join optimization can apply.

    Spark splits a skewed join only if both sides come directly from a shuffle. The aggregate is
    already partitioned by the key, so it would not otherwise be shuffled again.
    """
    return aggregate.hint("rebalance")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Count `df` and broadcast it if it has at most `max_rows` rows.

    `df` should be materialized and have only a few fixed-width columns. Broadcasting avoids
    shuffling the wide side of the join. Above the limit, `df` is returned without a hint.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


class KeyBloomFilter:
    """A Bloom filter over `keys`, used to avoid shuffling rows that cannot match.

    At most `max_words` 64-bit words are broadcast, regardless of the number of keys. A saturated
    filter passes more false positives to the exact join, but never produces false negatives.
    """

    def __init__(self, keys: DataFrame, max_words: int = _MAX_WORDS) -> None:
        n_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
        key_hash = F.xxhash64(*keys.columns)
        one = F.lit(1).cast("long")
        bit_a, bit_b, bit_c = (
            F.call_function(
                "shiftleft",
                one,
                F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (0, 6, 12)
        )
        self._mask = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
        self._word = F.shiftrightunsigned(key_hash, 18) % n_words
        words = keys.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._mask).alias("_bits")
        )
        self._words = F.broadcast(materialize(words))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and non-matches. Key types must match the filter's."""
        probed = df.join(self._words, self._word == F.col("_word"), "left")
        may_match = F.col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return tuple(
            probed.where(condition).drop("_word", "_bits")
            for condition in (may_match, ~may_match)
        )
