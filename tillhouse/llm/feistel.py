"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

The symbols at even and odd indices form the two halves of a Feistel network. Each round shifts
every symbol in one half, modulo its radix, by a value derived with SHA-256 from the key and the
other half. This is a bijection for any list of radices, so no cycle walking is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let

NUM_ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, backwards: bool = False
) -> Column:
    """Apply the keyed permutation to an array of symbols, or its inverse if `backwards` is set.

    Each symbol must be in the range [0, radix).
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws(":", seed, index), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                symbol - shift if backwards else symbol + shift, radices[index]
            )
            return F.when(index % 2 == round_num % 2, shifted).otherwise(symbol)

        fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2)
        hash_input = F.concat_ws(
            ":", key, round_num, F.size(state), fixed_half.cast("array<string>")
        )
        return let(
            F.sha2(hash_input, 256),
            lambda seed: F.transform(
                state, lambda symbol, index: shift_symbol(seed, symbol, index)
            ),
        )

    rounds = sorted(range(NUM_ROUNDS), reverse=backwards)
    return F.aggregate(F.lit(rounds), symbols.cast("array<long>"), apply_round)
