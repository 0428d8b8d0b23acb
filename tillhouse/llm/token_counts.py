"""Byte-level BPE token counting, using a heap and a linked list to apply merges.

Each merge combines two symbols, so the token count is the initial symbol count minus the number
of merges. This avoids vocabulary lookups and never materializes token IDs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.segments import (
    SEGMENTED_BYTES,
    SegmentCache,
    read_tokenizer,
    split_segments,
)
from tillhouse.llm.tasks import make_batch_udf


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in `word`, applying the lowest rank first and the leftmost on ties."""
    # Empty strings act as sentinels at both ends and as tombstones for merged symbols.
    symbols = ["", *word, ""]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols) - 1))
    get_rank = ranks.get
    initial_ranks = enumerate(map(get_rank, zip(word, word[1:])), 1)
    heap = [(rank, left) for left, rank in initial_ranks if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    bpe_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    boundary_flags = ("lstrip", "rstrip", "single_word")
    return (
        model["type"] == "BPE"
        and not any(map(model.get, bpe_options))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag] for token in config["added_tokens"] for flag in boundary_flags
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


class TokenCounter:
    """Counts tokens using the merge ranks from a byte-level BPE tokenizer's JSON config."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "Only byte-level BPE without a normalizer or affixes can be counted."
            )
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._memo = SegmentCache(pa.int32())

    def _count_segment(self, segment: str) -> int:
        parts = self._special.split(segment)
        count = len(parts) - 1
        for part in parts:
            for word, _ in self._splitter.pre_tokenize_str(part):
                count += len(word) - count_merges(word, self._ranks)
        return count

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments, offsets = split_segments(texts)
        counts = self._memo.values(
            segments, lambda uncached: list(map(self._count_segment, uncached))
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(counts.to_numpy(), dtype=np.int64)]
        )
        return np.diff(prefix_sums[offsets])


def count_tokens(docs: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns computed over the full `text`.

    A special token in the text counts as one token; none are inserted. Null or empty text counts
    as 0. All rows are kept, including duplicates. Existing columns with these names are replaced.
    """
    counter = TokenCounter(read_tokenizer(tokenizer_file))
    count_udf = make_batch_udf(
        docs.sparkSession, counter.count, "bigint", SEGMENTED_BYTES
    )
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_udf("text")})
