"""Pack documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. The rest become the items of the next level, where each
group merges several from the previous level, until one group is left. Packing uses only the
lengths; the tokens are joined to their assigned positions once at the end.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from tillhouse.llm.segments import (
    SEGMENTED_BYTES,
    SegmentCache,
    batch_joinable_segments,
    read_tokenizer,
    split_segments,
)
from tillhouse.llm.tasks import make_batch_udf, ship_library
from tillhouse.session import materialize

ID_BYTES = 4
_ITEM_COL = "_packed_item"


class TokenChunker:
    """Tokenizes texts into little-endian uint32 ids and splits long texts into pieces."""

    def __init__(self, tokenizer_json: str, capacity: int, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._piece_bytes = capacity * ID_BYTES
        self._end = end_id.to_bytes(ID_BYTES, "little")
        self._memo = SegmentCache(pa.list_(pa.uint32()))
        sample_words = ["One", " of", " the", "  few.", "\n\nIt's", "\t12"]
        per_word_ids = [
            token for word in sample_words for token in self._encode(word).ids
        ]
        if self._encode("".join(sample_words)).ids != per_word_ids:
            raise ValueError(
                "The tokenizer must treat each word apart from the one before it."
            )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_segments(self, segments: list[str]) -> pa.Array:
        """Return the token ids of each segment.

        Segments are batched because the overhead of a call costs as much as encoding a word.
        """
        ids, offsets = [], [0]
        for batch in batch_joinable_segments(segments):
            encoding = self._encode("".join(batch))
            starts, base = [start for start, _ in encoding.offsets], len(ids)
            offsets += [
                base + bisect_left(starts, end)
                for end in accumulate(map(len, batch[:-1]))
            ]
            ids += encoding.ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))

    def cut(self, texts: pa.Array) -> list[list[bytes]]:
        """Tokenize each text, append the end token and split the result into pieces."""
        segments, offsets = split_segments(texts)
        segment_tokens = self._memo.values(segments, self._encode_segments)
        ids = segment_tokens.values.to_numpy().astype("<u4", copy=False)
        offsets = segment_tokens.offsets.to_numpy()[offsets]
        encoded = (
            ids[start:end].tobytes() + self._end
            for start, end in zip(offsets, offsets[1:])
        )
        size = self._piece_bytes
        return [
            [doc[i : i + size] for i in range(0, len(doc), size)] for doc in encoded
        ]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | os.PathLike, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text` into rows (`doc_id`, `piece`, `start`, `length`, `ids`).

    Each text is tokenized in full and terminated with `end_id`. Only documents longer than
    `capacity` tokens are split, into full pieces plus a remainder. A null or empty text yields one
    piece containing `end_id`. Every row yields its own pieces, including duplicates and rows with
    a null `doc_id`. Other columns are ignored.
    """
    chunker = TokenChunker(read_tokenizer(tokenizer_file), capacity, end_id)
    chunk_udf = make_batch_udf(
        docs.sparkSession, chunker.cut, "array<binary>", SEGMENTED_BYTES
    )
    return docs.select(
        "doc_id", F.posexplode_outer(chunk_udf("text")).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item in order to the fullest bin that fits it, with ties going to the oldest bin.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for index, length in enumerate(lengths):
        pos = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, index)
        )
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, offsets


def _pack_level(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each group and return every item's `bin`, its `offset` and the bin's total `fill`.

    A bin is identified by the id of its first item.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_pylist()
        bin_ids, offsets = pack_best_fit(lengths, capacity)
        fills = np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]
        columns = [
            group["group"],
            group["item"],
            group["item"].take(bin_ids),
            offsets,
            fills,
        ]
        return pa.table(columns, ["group", "item", "bin", "offset", "fill"])

    schema = "group long, item long, bin long, offset long, fill long"
    return materialize(items.groupBy("group").applyInArrow(pack_group, schema))


def _assign_bins(
    items: DataFrame, num_groups: int, capacity: int, min_fill: int, group_size: int
) -> DataFrame:
    """Pack items and recursively merge underfull bins, returning rows (`item`, `bin`, `offset`)."""
    packed = _pack_level(
        items.withColumn("group", F.pmod("group", F.lit(num_groups))), capacity
    )
    underfull = packed.where(
        (F.col("item") == F.col("bin")) & (F.col("fill") < min_fill)
    )
    next_num_groups = math.ceil(underfull.count() / group_size) if num_groups > 1 else 0
    # Stop if the group count does not shrink, since the bins are no longer merging.
    if not 0 < next_num_groups < num_groups:
        return packed.select("item", "bin", "offset")
    next_items = underfull.select("group", "item", F.col("fill").alias("length"))
    merged_bins = _assign_bins(
        next_items, next_num_groups, capacity, min_fill, group_size
    ).toDF("bin", "merged", "shift")
    return packed.join(merged_bins, "bin", "left").select(
        "item",
        F.coalesce("merged", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    nearly_full: float = 0.999,
    group_size: int = 10_000,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset`.

    Each task packs about `group_size` items at a time, and a bin is final once its fill ratio
    reaches `nearly_full`. Every row is assigned exactly once, including duplicates, and rows of
    equal length are packed in read order. Existing `sequence_id` and `offset` columns are replaced.
    Empty input gives an empty result.

    Raises ValueError if any length is null or outside [1, `capacity`].
    """
    ship_library(pieces.sparkSession)
    with_ids = pieces.withColumn(_ITEM_COL, F.monotonically_increasing_id())
    materialized = materialize(with_ids.drop("sequence_id", "offset"))
    total_count, valid_count = materialized.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}."
        )
    items = materialized.select(
        F.xxhash64(_ITEM_COL).alias("group"), F.col(_ITEM_COL).alias("item"), "length"
    )
    num_groups = max(1, math.ceil(total_count / group_size))
    min_fill = math.ceil(nearly_full * capacity)
    assignments = _assign_bins(items, num_groups, capacity, min_fill, group_size).toDF(
        _ITEM_COL, "sequence_id", "offset"
    )
    return materialized.join(assignments, _ITEM_COL).drop(_ITEM_COL)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
